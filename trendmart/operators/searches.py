"""Operators that extract search hits and join them to the detail records fetched in the same run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, desc, posexplode

from trendmart.operators.joins import can_broadcast, find_hot_keys, salted_join
from trendmart.operators.ranking import first_per_group

# Number of results requested per search. Any results beyond this limit are ignored.
RESULTS_PER_SEARCH = 10


def extract_top_hits(
    responses: DataFrame, max_results: int = RESULTS_PER_SEARCH
) -> DataFrame:
    """Return one row per response and distinct ``video_id``, at its first ``hit_pos``. Supports batch and streaming."""
    passthrough_cols = [name for name in responses.columns if name != "hits"]
    return (
        responses.withColumn("ids", F.slice("hits.id.video_id", 1, max_results))
        .select(
            *passthrough_cols, "ids", posexplode("ids").alias("hit_pos", "video_id")
        )
        .filter(
            (col("video_id") != "")
            & (array_position("ids", col("video_id")) == col("hit_pos") + 1)
        )
        .drop("ids")
    )


def join_hit_details(
    responses: DataFrame, details: DataFrame, max_results: int = RESULTS_PER_SEARCH
) -> DataFrame:
    """Deduplicate responses and join each hit to the latest detail record from its run. Unmatched hits are dropped."""
    hits = extract_top_hits(
        first_per_group(responses, ["response_id"], ["run_at"]), max_results
    )
    latest_details = first_per_group(
        details, ["run_id", "video_id"], [desc("fetched_at"), desc("detail_id")]
    )
    # The size of the stored details is known and is an upper bound on the deduplicated size.
    hot_keys = (
        {} if can_broadcast(details) else find_hot_keys(hits, "run_id", "video_id")
    )
    return salted_join(hits, latest_details, "run_id", "video_id", hot=hot_keys)
