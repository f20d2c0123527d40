"""Surrogate keys for channels, topics and videos that stay stable across loads, unlike those each build reassigns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from trendmart.functions.times import utc_date, week_start
from trendmart.operators.quality import union_all
from trendmart.operators.ranking import with_row_number
from trendmart.session import run_concurrently
from trendmart.sources.scratch import materialize
from trendmart.sources.versions import VersionedTable

# The observation column that holds each dimension's natural key.
NATURAL_KEYS = {"channel": "channel_id", "topic": "topic_name", "video": "video_id"}


class StableKeys:
    """Maintains a key mapping table of ``natural_key``, ``surrogate_key`` and ``first_batch`` for each dimension."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._tables = {
            dimension: VersionedTable(spark, f"{root}/{dimension}")
            for dimension in NATURAL_KEYS
        }

    def add_batch(self, observations: DataFrame, batch_date: date) -> None:
        """Assign sequential surrogate keys to new natural keys, in code point order.

        Each append is atomic and adds only missing keys, so an interrupted batch is safe to retry.
        """

        def append_new_keys(dimension: str) -> None:
            existing = self._stored(dimension)
            natural_keys = observations.select(
                col(NATURAL_KEYS[dimension]).alias("natural_key")
            ).distinct()
            new_keys = with_row_number(
                natural_keys.join(existing, "natural_key", "left_anti"),
                ["natural_key"],
                "number",
            )
            surrogate_key = (col("number") + existing.count()).alias("surrogate_key")
            self._tables[dimension].append(
                new_keys.select(
                    "natural_key", surrogate_key, lit(batch_date).alias("first_batch")
                )
            )

        run_concurrently(self.spark, append_new_keys, NATURAL_KEYS)

    def add_by_week(self, observations: DataFrame) -> None:
        """Assign keys in one batch per UTC week of ``landed_at``, using the week's Monday as the batch date."""
        week = week_start(utc_date("landed_at")).alias("week")
        batches = materialize(
            observations.select(*NATURAL_KEYS.values(), week), partition_by="week"
        )
        for batch_date in sorted(
            row.week for row in batches.select("week").distinct().collect()
        ):
            self.add_batch(batches.filter(col("week") == batch_date), batch_date)

    def keys(self) -> DataFrame:
        """Return the key mappings of all three dimensions, labelled with ``dimension_name``."""
        return union_all(
            self._stored(name).select(lit(name).alias("dimension_name"), "*")
            for name in NATURAL_KEYS
        )

    def _stored(self, dimension: str) -> DataFrame:
        columns = (
            "string(NULL) AS natural_key",
            "id AS surrogate_key",
            "date(NULL) AS first_batch",
        )
        return self._tables[dimension].read(
            like=self.spark.range(0).selectExpr(*columns)
        )
