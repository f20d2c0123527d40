"""Near-duplicate document clustering without enumerating all pairs in a bucket.

Two documents are connected by an edge if they share a MinHash bucket and their full shingle sets meet the similarity
threshold. Only the connected components are needed, so pairs already in the same component can be skipped:

1. Documents with identical shingle sets are connected directly, and only one representative goes to the next step.
2. The most central document in each bucket becomes its leader and is compared with all other members. This connects
   most of a near-duplicate cluster with one comparison per document.
3. Documents in buckets that still span multiple components are paired using prefix and positional filtering
   (Xiao et al., 2008). The filter is exact, and prunes pairs that share only boilerplate without enumerating them.

No step drops an edge that would merge two components.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from trendmart.llm.minhash import CirculantMinHash
from trendmart.llm.tables import pack_row, select_id_and_text, unpack_row
from trendmart.operators.graphs import connected_components
from trendmart.operators.joins import lookup_join
from trendmart.operators.ranking import first_per_group
from trendmart.sources.scratch import materialize

# Pair generation is partitioned over a grid. Each cell joins about this many documents from each side.
_CELL_SIDE = 512


def near_duplicate_groups(
    documents: DataFrame,
    percent: int = 80,
    hasher: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row, based on its full ``text``.

    Documents are connected if the Jaccard similarity of their shingle sets is at least ``percent``. ``component_id``
    is the smallest ``doc_id`` in the connected component, and only that document is marked as ``kept``.

    Text that is null or has no words has no shingles and matches nothing. A row with a null ``doc_id`` also matches
    nothing; it is kept and has a null component. Rows sharing a ``doc_id`` are all returned and count as one document,
    which can match on any of its texts. Other columns are ignored.
    """
    texts = select_id_and_text(documents)
    sketches = materialize(hasher.sketches(texts))
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    representatives = materialize(
        first_per_group(valid_sketches, ["digest"], ["doc_id"])
    )
    exact_edges = _exact_duplicate_edges(valid_sketches)

    members = _find_colliding_buckets(representatives)
    candidate_ids = materialize(members.select("doc_id").distinct())
    sets = materialize(
        hasher.shingle_sets(
            lookup_join(texts, candidate_ids, "doc_id", how="left_semi")
        )
    )
    followers = _assign_bucket_leaders(members)
    size_cols = "leader_shingles", "n_shingles"
    size_filtered = followers.filter(
        100 * least(*size_cols) >= percent * greatest(*size_cols)
    )
    components = _label_components(
        exact_edges.union(
            _confirmed(size_filtered.select("doc_id", "leader"), sets, percent)
        )
    )

    cross_edges = materialize(
        _confirmed(
            _cross_component_candidates(followers, components, sets, percent),
            sets,
            percent,
        )
    )
    if not cross_edges.isEmpty():
        components = _label_components(components.union(cross_edges))

    component = coalesce("component", "doc_id")
    return lookup_join(sketches, components, "doc_id", how="left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Return the rows that :func:`near_duplicate_groups` marks as ``kept``, with all their columns."""
    duplicate_ids = materialize(
        near_duplicate_groups(documents, percent)
        .filter(~col("kept"))
        .select("doc_id")
        .distinct()
    )
    return unpack_row(
        lookup_join(
            pack_row(documents, doc_id=col("doc_id")),
            duplicate_ids,
            "doc_id",
            how="left_anti",
        )
    )


def _exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    id_ranges = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_digests = materialize(
        id_ranges.filter(col("first") < col("last")).drop("last")
    )
    return lookup_join(sketches, duplicate_digests, "digest").select("doc_id", "first")


def _find_colliding_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id``, ``n_shingles`` and the member ``count`` for buckets with more than one member."""
    members = sketches.select(
        explode("buckets").alias("bucket"), "doc_id", "n_shingles"
    )
    colliding_buckets = materialize(
        members.groupBy("bucket").count().filter(col("count") > 1)
    )
    return materialize(lookup_join(members, colliding_buckets, "bucket"))


def _assign_bucket_leaders(members: DataFrame) -> DataFrame:
    """Return the non-leader members of each bucket with its ``leader`` and ``leader_shingles``.

    The leader is the member with the largest total size across its buckets, a proxy for centrality in its cluster.
    """
    with_centrality = members.withColumn(
        "company", F.sum("count").over(Window.partitionBy("doc_id"))
    )
    leaders = first_per_group(
        with_centrality, ["bucket"], [desc("company"), "doc_id", "n_shingles"]
    )
    leaders = leaders.selectExpr(
        "bucket", "doc_id AS leader", "n_shingles AS leader_shingles"
    )
    is_follower = (col("doc_id") != col("leader")) | (
        col("n_shingles") != col("leader_shingles")
    )
    return materialize(
        lookup_join(members, materialize(leaders), "bucket").filter(is_follower)
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the id pairs whose full shingle sets have a Jaccard similarity of at least ``percent``."""
    pairs = materialize(pairs.toDF("a", "b").distinct())
    with_first = lookup_join(pairs, sets.toDF("a", "first"), "a")
    with_both = lookup_join(with_first, sets.toDF("b", "second"), "b", keys_of=pairs)
    total_size = F.size("first").cast("bigint") + F.size("second")
    overlap = F.size(array_intersect("first", "second")).cast("bigint")
    return with_both.filter((100 + percent) * overlap >= percent * total_size).select(
        "a", "b"
    )


def _label_components(pairs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and its connected ``component`` for each document in ``pairs``, ignoring self-loops."""
    edges = materialize(pairs.toDF("a", "b").filter(col("a") != col("b")))
    nodes = edges.select(explode(array("a", "b")).alias("node"))
    return connected_components(nodes, edges).toDF("doc_id", "component")


def _cross_component_candidates(
    followers: DataFrame, components: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Generate cross-component candidate pairs from buckets whose followers span multiple components."""
    labelled = lookup_join(followers, components, "doc_id", how="left").withColumn(
        "part", coalesce("component", "doc_id")
    )
    mixed_buckets = materialize(
        labelled.groupBy("bucket").agg(_spans_multiple_components()).filter("is_mixed")
    )
    unresolved_docs = (
        lookup_join(labelled, mixed_buckets, "bucket", keys_of=followers)
        .select("doc_id", "part")
        .distinct()
    )
    prefixes = materialize(
        _build_prefix_tokens(
            materialize(lookup_join(sets, materialize(unresolved_docs), "doc_id")),
            percent,
        )
    )
    component_counts = prefixes.groupBy("token", "part").count()
    tokens = component_counts.groupBy("token").agg(
        _spans_multiple_components(), max_by("part", "count").alias("largest")
    )
    return _generate_grid_pairs(
        lookup_join(prefixes, materialize(tokens.filter("is_mixed")), "token")
    )


def _spans_multiple_components() -> Column:
    """Return an aggregate expression that is true if the group's rows come from more than one component."""
    return (F.min("part") < F.max("part")).alias("is_mixed")


def _build_prefix_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """Return each ``token`` that could be the rarest one a document shares with a match in another component.

    A token represents all shingles that occur in the same set of documents. If it is the rarest token a pair shares,
    their overlap is bounded by it and the more frequent tokens, which caps the match's shingle count at ``room``.
    """
    size = F.size("shingles").cast("bigint").alias("n_shingles")
    shingles = sets.select("doc_id", "part", size, explode("shingles").alias("shingle"))
    doc_set_hash = bit_xor(xxhash64("doc_id")).alias("token")
    tokens = (
        shingles.groupBy("shingle")
        .agg(count("*").alias("uses"), doc_set_hash, _spans_multiple_components())
        .filter("is_mixed")
    )
    doc_tokens = lookup_join(shingles, materialize(tokens), "shingle").groupBy(
        "doc_id", "part", "n_shingles", "uses", "token"
    )
    frequency_window = Window.partitionBy("doc_id", "n_shingles").orderBy(
        desc("uses"), "token"
    )
    overlap_bounds = doc_tokens.count().withColumn(
        "overlap", least(F.sum("count").over(frequency_window), "n_shingles")
    )
    max_match_size = floor((100 + percent) * col("overlap") / percent) - col(
        "n_shingles"
    )
    prefixes = overlap_bounds.filter(
        100 * col("overlap") >= percent * col("n_shingles")
    )
    return prefixes.select(
        "token", "doc_id", "part", "n_shingles", max_match_size.alias("room")
    )


def _generate_grid_pairs(prefixes: DataFrame) -> DataFrame:
    """Self-join prefixes on token, pairing documents that could be the smaller and larger sides of a match.

    Smaller-side documents inside and outside the token's ``largest`` component go to separate grids. That component's
    larger-side documents join only the outside grid, so pairs within it are never enumerated.
    """
    in_largest = col("part") == col("largest")
    size = col("n_shingles")
    smaller = prefixes.filter(size <= col("room")).withColumn("inside", in_largest)
    target_grids = when(in_largest, lit([False])).otherwise(lit([False, True]))
    larger = prefixes.withColumn("inside", explode(target_grids))

    sides = smaller.withColumn("is_small", lit(True)).union(
        larger.withColumn("is_small", lit(False))
    )
    grid_shapes = sides.groupBy("token", "inside").agg(
        ceil(count_if("is_small") / _CELL_SIDE).alias("height"),
        ceil(count_if(~col("is_small")) / _CELL_SIDE).alias("width"),
    )
    grid_shapes = materialize(
        grid_shapes.filter((col("height") > 0) & (col("width") > 0))
    )

    def assign_cells(
        side: DataFrame, alias: str, row: Column, column: Column
    ) -> DataFrame:
        document = struct("doc_id", "n_shingles", "room", "part").alias(alias)
        cells = lookup_join(side, grid_shapes, "token", "inside")
        return cells.select(
            "token", "inside", row.alias("row"), column.alias("column"), document
        )

    def hash_to_index(size_col: str) -> Column:
        return pmod(xxhash64("doc_id"), col(size_col))

    def explode_indices(size_col: str) -> Column:
        return explode(sequence(lit(0), col(size_col) - 1))

    pairs = assign_cells(
        smaller, "x", hash_to_index("height"), explode_indices("width")
    ).join(
        assign_cells(larger, "y", explode_indices("height"), hash_to_index("width")),
        ["token", "inside", "row", "column"],
    )
    is_candidate = "x.part != y.part AND y.n_shingles BETWEEN x.n_shingles AND x.room AND x.n_shingles <= y.room"
    return pairs.filter(is_candidate).select(
        col("y.doc_id").alias("larger"), col("x.doc_id").alias("smaller")
    )
