"""Helpers for running streaming jobs on the available data and replaying stored feeds."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from trendmart.sources.scratch import new_scratch_path


def run_available_batches(
    stream: DataFrame, root: str, apply_batch: Callable[[DataFrame, int], None]
) -> None:
    """Process all micro-batches available since the last checkpoint under ``root``, then stop."""
    writer = stream.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    writer.trigger(availableNow=True).start().awaitTermination()


def split_into_batches(
    df: DataFrame, arrival_column: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` roughly equal batches, ordered by the non-null ``arrival_column``."""
    arrival_order = col(arrival_column).cast("double")
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.agg(percentile_approx(arrival_order, quantiles, 1_000)).first()[0]
        if quantiles
        else []
    )
    batch_index = sum(
        ((arrival_order > boundary).cast("int") for boundary in boundaries or ()),
        lit(0),
    )
    return [df.filter(batch_index == i) for i in range(num_batches)]


def replay_feed(
    feed: DataFrame,
    arrival_column: str,
    run_job: Callable[[str], None],
    num_batches: int = 3,
) -> None:
    """Write a stored feed to a new input directory in batches, calling ``run_job`` on that directory after each.

    This backfills a streaming job's tables. The job stops between batches and resumes from its checkpoint,
    as it does between scheduled runs.
    """
    input_dir = new_scratch_path(feed.sparkSession, "inbox")
    for batch in split_into_batches(feed, arrival_column, num_batches):
        batch.write.mode("append").parquet(input_dir)
        run_job(input_dir)
