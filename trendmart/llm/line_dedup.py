"""Incremental cross-document line deduplication, backed by an LSM-style index of sorted runs.

A line's key is the line with leading and trailing ASCII whitespace trimmed and A to Z lower-cased. Keys are compared
by a 128-bit hash. The first document containing a key owns it and keeps all its lines with that key; matching lines
are removed from every other document. Within a batch, the smallest ``doc_id`` counts as first.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    xxhash64,
)

from trendmart.llm.tables import ascii_lower, pack_row, select_id_and_text, unpack_row
from trendmart.operators.joins import lookup_join
from trendmart.session import parallelism
from trendmart.sources.scratch import materialize, new_scratch_path
from trendmart.sources.versions import VersionLog

MIN_KEY_CHARS = 10

_WHITE_SPACE = " \t\n\x0b\x0c\r"


class LineHashIndex:
    """Index of all line hashes seen so far and their owning documents, persisted under ``root`` across sessions.

    A run is a Parquet table bucketed and sorted by hash. All runs use the same number of ``buckets``, so a batch is
    shuffled once and merge-joined with each run without shuffling the run. Each batch adds a run at level 0, and
    ``fan_in`` runs at one level are compacted into one at the next, keeping the run count logarithmic in the batch count.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int | None = None,
        fan_in: int = 3,
    ):
        if fan_in < 2:
            raise ValueError("A compaction needs at least two runs")
        self.spark = spark
        self._versions = VersionLog(spark, root)
        self._fan_in = fan_in
        initial_state = {
            "buckets": buckets or parallelism(spark),
            "levels": [],
            "batches": {},
        }
        self._state = self._versions.current() or initial_state

    def runs_per_level(self) -> list[int]:
        return [len(runs) for runs in self._state["levels"]]

    def add(self, lines: DataFrame, batch_id: str) -> DataFrame:
        """Index rows of ``line_hash`` and ``doc_id``, and return the new hashes with the ``doc_id`` of their owners.

        The update is committed atomically at the end and is idempotent: a repeated ``batch_id`` returns the same result.
        """
        if batch_id not in self._state["batches"]:
            new_hashes = self._bucketed(
                lines.groupBy("line_hash").agg(F.min("doc_id").alias("doc_id"))
            )
            for runs in self._state["levels"]:
                for run in runs:
                    new_hashes = new_hashes.join(
                        self._read(run).select("line_hash").hint("merge"),
                        "line_hash",
                        "left_anti",
                    )
            run = self._write(new_hashes)
            state = self._state | {
                "levels": self._levels_with(run),
                "batches": self._state["batches"] | {batch_id: run},
            }
            self._versions.commit(state)
            self._state = state
        return self._read(self._state["batches"][batch_id])

    def _levels_with(self, run: str) -> list[list[str]]:
        levels = [list(runs) for runs in self._state["levels"]]
        for runs in levels:
            runs.append(run)
            if len(runs) < self._fan_in:
                return levels
            run = self._write(
                self._bucketed(reduce(DataFrame.union, map(self._read, runs)))
            )
            runs.clear()
        return [*levels, [run]]

    def _bucketed(self, owners: DataFrame) -> DataFrame:
        return owners.repartition(self._state["buckets"], "line_hash")

    def _write(self, owners: DataFrame) -> str:
        run = self._versions.new_folder()
        writer = owners.write.bucketBy(self._state["buckets"], "line_hash").sortBy(
            "line_hash"
        )
        with self._table_name() as name:
            writer.saveAsTable(name, "parquet", path=f"{self._versions.root}/{run}")
        return run

    def _read(self, run: str) -> DataFrame:
        location = f"{self._versions.root}/{run}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with self._table_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} (line_hash binary, doc_id bigint) USING parquet CLUSTERED BY (line_hash) "
                f"SORTED BY (line_hash) INTO {self._state['buckets']} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a name for a temporary external table, since Spark only tracks bucketing through its catalog."""
        name = f"line_run_{uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def deduplicate_lines_incremental(
    documents: DataFrame,
    index: LineHashIndex,
    batch_id: str,
    min_chars: int = MIN_KEY_CHARS,
) -> DataFrame:
    """Deduplicate the lines of a new batch against ``index``, and add them to the index under ``batch_id``.

    The result matches :func:`deduplicate_lines`, except that earlier batches take precedence regardless of ``doc_id``.
    """
    lines = materialize(_hash_eligible_lines(documents, min_chars))
    return _remove_duplicate_lines(documents, lines, index.add(lines, batch_id))


def deduplicate_lines(
    documents: DataFrame, num_batches: int = 4, min_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Deduplicate lines across a corpus, loading a new index in ``num_batches`` batches of ascending ``doc_id``.

    Every row is returned with its remaining lines as ``text``, plus ``n_lines`` (the original count) and ``n_dropped``.
    Lines with keys shorter than ``min_chars`` code points are always kept. ``num_batches`` does not affect the result.

    Null or empty text counts as one empty line. Rows sharing a ``doc_id`` count as one document and are all returned.
    Rows with a null ``doc_id`` are excluded from deduplication. Existing columns with the output names are overwritten.
    """
    spark = documents.sparkSession
    doc_ids = documents.select(col("doc_id").cast("bigint"))
    probabilities = [i / num_batches for i in range(num_batches)]
    bounds = sorted(set(doc_ids.approxQuantile("doc_id", probabilities, 0.01)[1:]))
    batch_no = sum(((col("doc_id") > bound).cast("int") for bound in bounds), lit(0))
    lines = materialize(
        _hash_eligible_lines(documents, min_chars).withColumn("batch", batch_no),
        partition_by="batch",
    )
    index = LineHashIndex(spark, new_scratch_path(spark, "line-index"))
    owners = [
        index.add(lines.filter(col("batch") == i), str(i))
        for i in range(len(bounds) + 1)
    ]
    return _remove_duplicate_lines(documents, lines, reduce(DataFrame.union, owners))


def _hash_eligible_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Hash the lines eligible for deduplication. ``text_hash`` distinguishes texts that share a ``doc_id``."""
    texts = (
        select_id_and_text(documents)
        .filter(col("doc_id").isNotNull())
        .withColumn("text_hash", xxhash64("text"))
    )
    lines = texts.select(
        "doc_id", "text_hash", posexplode(_lines(col("text"))).alias("line_no", "line")
    )
    trimmed = btrim("line", lit(_WHITE_SPACE))
    line_hash = unhex(md5(ascii_lower(trimmed))).alias("line_hash")
    return lines.filter(length(trimmed) >= min_chars).select(
        "doc_id", "text_hash", "line_no", line_hash
    )


def _remove_duplicate_lines(
    documents: DataFrame, lines: DataFrame, owners: DataFrame
) -> DataFrame:
    # Including doc_id in the join key avoids skew from lines that appear in most documents.
    duplicate_lines = lines.join(
        owners.repartition("doc_id", "line_hash"), ["doc_id", "line_hash"], "left_anti"
    )
    dropped_by_doc = materialize(
        duplicate_lines.groupBy("doc_id", "text_hash").agg(
            collect_set("line_no").alias("dropped")
        )
    )
    text = coalesce("text", lit(""))
    rows = pack_row(
        documents, doc_id=col("doc_id").cast("bigint"), text_hash=xxhash64(text)
    )
    rows = lookup_join(
        rows, dropped_by_doc, "doc_id", "text_hash", how="left"
    ).withColumns(
        {"lines": _lines(col("row.text")), "dropped": coalesce("dropped", array())}
    )
    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return unpack_row(
        rows,
        text=array_join(
            transform(retained_line_nos, lambda line_no: col("lines")[line_no]), "\n"
        ),
        n_lines=size("lines").cast("bigint"),
        n_dropped=size("dropped").cast("bigint"),
    )


def _lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")
