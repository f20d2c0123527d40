"""Stream-stream join of search hits and video detail records."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from trendmart.functions.numbers import parse_counter
from trendmart.operators.searches import extract_top_hits
from trendmart.session import parallelism, temporary_settings
from trendmart.sources.feeds import stream_feed

_PAIR_SCHEMA = "response_id bigint, detail_id bigint, hit_pos int, video_id string, wait_seconds bigint, view_count bigint"
_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class SearchDetailJoin:
    """Joins search hits to detail records fetched by the same run within an hour of its start.

    Each pair is appended exactly once. Either side may arrive arbitrarily late, so both are buffered on disk in
    the RocksDB state store. If lateness is bounded, set ``max_lateness`` (such as "10 days") to add a watermark
    that evicts older state.
    """

    def __init__(self, spark: SparkSession, root: str, max_lateness: str | None = None):
        self.spark = spark
        self.root = root
        self.max_lateness = max_lateness

    def run(self, response_dir: str, detail_dir: str) -> None:
        """Ingest the unprocessed files in both input directories."""
        responses = stream_feed(self.spark, response_dir, "search_responses")
        details = stream_feed(self.spark, detail_dir, "video_details")
        writer = self._pairs(responses, details).writeStream.option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        # The state store provider and the number of state partitions are fixed when the query first starts.
        settings = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.shuffle.partitions": str(parallelism(self.spark)),
        }
        with temporary_settings(self.spark, settings):
            query = writer.trigger(availableNow=True).start(
                f"{self.root}/pairs", "parquet"
            )
        query.awaitTermination()

    def result(self) -> DataFrame:
        return self.spark.read.schema(_PAIR_SCHEMA).parquet(f"{self.root}/pairs")

    def _pairs(self, responses: DataFrame, details: DataFrame) -> DataFrame:
        hits = extract_top_hits(
            responses.select("response_id", "run_id", "run_at", "hits")
        )
        valid_details = details.filter(col("video_id") != "").select(
            "detail_id",
            "run_id",
            "video_id",
            "fetched_at",
            parse_counter("statistics.view_count").alias("view_count"),
        )
        hits = self._once(hits, ["response_id", "hit_pos"], "run_at").alias("hit")
        valid_details = self._once(valid_details, ["detail_id"], "fetched_at").alias(
            "detail"
        )
        join_condition = expr(
            "hit.run_id = detail.run_id AND hit.video_id = detail.video_id "
            "AND fetched_at >= run_at AND fetched_at <= run_at + INTERVAL 1 HOUR"
        )
        wait_seconds = expr(
            "(unix_micros(fetched_at) - unix_micros(run_at)) div 1000000"
        ).alias("wait_seconds")
        return hits.join(valid_details, join_condition).select(
            "response_id",
            "detail_id",
            "hit_pos",
            "hit.video_id",
            wait_seconds,
            "view_count",
        )

    def _once(
        self, df: DataFrame, key_columns: list[str], event_time_column: str
    ) -> DataFrame:
        """Deduplicate redelivered rows by key and event time.

        Streaming deduplication shuffles all duplicates of a row to one task. Deduplicating within each Arrow
        batch first limits the skew caused by heavily duplicated rows.
        """

        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from pa.table(batch).group_by(
                    batch.schema.names, use_threads=False
                ).aggregate([]).to_batches()

        locally_deduplicated = df.mapInArrow(
            deduplicate_batches, df.schema.toNullable()
        )
        if self.max_lateness:
            locally_deduplicated = locally_deduplicated.withWatermark(
                event_time_column, self.max_lateness
            )
        return locally_deduplicated.dropDuplicates([*key_columns, event_time_column])
