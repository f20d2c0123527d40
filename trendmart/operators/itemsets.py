"""Co-occurrence counting over itemsets, such as the topics of a video or a viewer.

Identical sets are aggregated first, so cost scales with the number of *distinct* sets rather than the number of
videos, articles or viewers. Sets are stored in the ``items`` column as sorted arrays without duplicates.
"""

from fractions import Fraction
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_join,
    array_remove,
    col,
    collect_list,
    count,
    desc,
    explode,
    posexplode,
    sha2,
    size,
    sort_array,
    to_json,
)

from trendmart.operators.joins import lookup_join
from trendmart.sources.scratch import materialize


def count_distinct_sets(itemsets: DataFrame) -> DataFrame:
    """Return each distinct ``items`` array with its row count as ``weight``."""
    return materialize(itemsets.groupBy("items").agg(count("*").alias("weight")))


def total_weight(itemsets: DataFrame) -> int:
    return itemsets.agg(F.sum("weight")).first()[0] or 0


def item_counts(itemsets: DataFrame) -> DataFrame:
    """Return each ``item`` with its support count (the total weight of the sets containing it) as ``holders``."""
    return (
        itemsets.select(explode("items").alias("item"), "weight")
        .groupBy("item")
        .agg(F.sum("weight").alias("holders"))
    )


def _split_head_tail(itemsets: DataFrame, head_col: str) -> DataFrame:
    """Split each set at every item into that item (``head_col``) and the ``items`` after it, then aggregate duplicates.

    The shuffle also distributes the suffixes of a large set across tasks.
    """
    prefix_cols = [name for name in itemsets.columns if name not in ("items", "weight")]
    return (
        itemsets.select("*", posexplode("items").alias("place", head_col))
        .filter(col("place") < size("items") - 1)
        .withColumn("items", F.slice("items", col("place") + 2, size("items")))
        .groupBy(*prefix_cols, head_col, "items")
        .agg(F.sum("weight").alias("weight"))
    )


def _count_tail_items(tails: DataFrame, item_col: str) -> DataFrame:
    prefix_cols = [name for name in tails.columns if name not in ("items", "weight")]
    return (
        tails.withColumn(item_col, explode("items"))
        .groupBy(*prefix_cols, item_col)
        .agg(F.sum("weight").alias("shared"))
    )


def pair_counts(itemsets: DataFrame) -> DataFrame:
    """Return co-occurring items ``a`` < ``b`` with joint (``shared``) and individual (``holders_*``) support counts."""
    item_support = materialize(item_counts(itemsets))
    return (
        _count_tail_items(_split_head_tail(itemsets, "a"), "b")
        .join(item_support.toDF("a", "holders_a"), "a")
        .join(item_support.toDF("b", "holders_b"), "b")
    )


def association_rules(
    itemsets: DataFrame, min_count: int, min_support: Fraction, min_confidence: Fraction
) -> DataFrame:
    """Mine association rules with one or two antecedent items, using Apriori's level-wise pruning.

    Infrequent items are removed before pairs are counted, and only frequent pairs are extended to triples.
    FP-growth cannot be limited to triples: three identical sets of sixty items would produce 2**60 patterns.
    """
    itemsets = itemsets.filter(size("items") > 0)
    total = total_weight(itemsets)
    threshold = max(min_count, ceil(min_support * total))

    frequent_items = materialize(
        item_counts(itemsets).filter(col("holders") >= threshold)
    )
    exploded = itemsets.select(
        sha2(to_json("items"), 256).alias("set_id"),
        "weight",
        explode("items").alias("item"),
    )
    pruned = (
        lookup_join(exploded, frequent_items, "item", how="left_semi")
        .groupBy("set_id", "weight")
        .agg(sort_array(collect_list("item")).alias("items"))
    )
    tails = materialize(_split_head_tail(pruned.drop("set_id"), "a"))
    pairs = materialize(
        _count_tail_items(tails, "b").filter(col("shared") >= threshold)
    )
    extensions = materialize(
        pairs.groupBy("a").agg(collect_list("b").alias("partners"))
    )
    candidates = lookup_join(tails, extensions, "a").withColumn(
        "items", array_intersect("items", "partners")
    )
    triples = _count_tail_items(
        _split_head_tail(candidates.drop("partners"), "b"), "c"
    ).filter(col("shared") >= threshold)

    frequent_pairs = pairs.select(array("a", "b").alias("items"), "shared")
    frequent_itemsets = frequent_pairs.union(
        triples.select(array("a", "b", "c"), "shared")
    )
    antecedents = frequent_pairs.union(
        frequent_items.select(array("item"), "holders")
    ).toDF("antecedent", "antecedents")
    confidence = col("shared") / col("antecedents")
    return (
        frequent_itemsets.withColumn("consequent", explode("items"))
        .withColumn("antecedent", array_remove("items", col("consequent")))
        .join(antecedents, "antecedent")
        .filter(
            col("shared") * min_confidence.denominator
            >= col("antecedents") * min_confidence.numerator
        )
        .join(frequent_items.toDF("consequent", "holders"), "consequent")
        .select(
            array_join("antecedent", ";").alias("antecedent"),
            "consequent",
            col("shared").alias("support_count"),
            confidence.alias("confidence"),
            (confidence / (col("holders") / total)).alias("lift"),
        )
    )


class CoverItem(NamedTuple):
    """A selected item and its marginal gain: the weight it covers that no earlier selection did."""

    item: str
    gained: int


def greedy_max_coverage(itemsets: DataFrame, max_items: int) -> list[CoverItem]:
    """Greedily select up to ``max_items`` items by largest marginal coverage. Runs one job per selection."""
    selected = []
    while len(selected) < max_items and (
        best := item_counts(itemsets).orderBy(desc("holders"), "item").first()
    ):
        selected.append(CoverItem(*best))
        itemsets = itemsets.filter(~array_contains("items", best.item))
    return selected
