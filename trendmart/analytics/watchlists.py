"""Greedy selection of the highest-scoring videos that fit each persona's daily time budget.

Whether a video fits depends on all earlier selections, so the last step is a sequential scan of each candidate
list. The lists are pruned first without changing the result: once a video of d seconds is skipped, so is every
later video of that duration, and at most budget / d of them can be selected. That leaves about
budget * ln(budget) candidates per list, regardless of input size.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from trendmart.operators.ranking import SortOrder
from trendmart.operators.recommendations import select_candidates, score_for_personas
from trendmart.session import parallelism

_WATCHLIST_KEY = ("date_key", "profile_key")
_MAX_BUDGET_MINUTES = (2**63 - 1) // 60


def build_watchlists(video_days: DataFrame, personas: DataFrame) -> DataFrame:
    """Select videos in descending score order per date and persona, with the ``seconds_left`` after each pick.

    ``video_days`` must be enriched by ``with_video_attributes``. Videos of unknown duration are never selected.
    """
    budget = (
        greatest(least("available_time_minutes", lit(_MAX_BUDGET_MINUTES)), lit(0)) * 60
    )
    max_budget = lit(personas.agg(F.max(budget)).first()[0] or 0)

    # Videos with the same topic and duration rank in the same order for every persona, so prune them before scoring.
    # Run a salted pass first to handle skew, in case one such group holds a large share of a day's videos.
    pruning_keys = ["duration_seconds", "date_key", "video_topic", "rounds_by_sign"]
    salt = pmod(xxhash64("video_id"), lit(parallelism(personas.sparkSession)))
    videos = select_candidates(video_days, "video_id", "duration_seconds").filter(
        col("duration_seconds") > 0
    )
    for partition_by in ([*pruning_keys, salt], pruning_keys):
        videos = _limit_to_budget(
            videos, partition_by, [desc("reach"), "video_id"], max_budget
        )

    score_order = [desc("recommendation_score"), "video_id"]
    scored = score_for_personas(videos, personas).select(
        *_WATCHLIST_KEY,
        "video_id",
        "duration_seconds",
        "recommendation_score",
        budget.alias("budget")
    )
    pruned = _limit_to_budget(
        scored, ["duration_seconds", *_WATCHLIST_KEY], score_order, col("budget")
    )
    return _fill_watchlists_greedily(
        pruned.repartition(*_WATCHLIST_KEY).sortWithinPartitions(
            *_WATCHLIST_KEY, *score_order
        )
    ).select(
        *_WATCHLIST_KEY,
        "pick_no",
        "video_id",
        "duration_seconds",
        "recommendation_score",
        "seconds_left"
    )


def _limit_to_budget(
    videos: DataFrame, partition_by: SortOrder, order_by: SortOrder, budget: Column
) -> DataFrame:
    """Keep the top rows of each group of equal-duration videos whose cumulative duration fits within ``budget``."""
    ranked = videos.filter(col("duration_seconds") <= budget).withColumn(
        "place", row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    )
    return ranked.filter(
        col("place").cast("bigint") * col("duration_seconds") <= budget
    ).drop("place")


def _fill_watchlists_greedily(sorted_candidates: DataFrame) -> DataFrame:
    """Select each video that fits the remaining budget, streaming rows and keeping state only for the current watchlist."""

    def select_within_budget(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, remaining, pick_no = None, 0, 0
        for batch in batches:
            selected_indices = []
            pick_nos = []
            seconds_left = []
            columns = (
                batch["date_key"].cast(pa.int32()),
                batch["profile_key"],
                batch["duration_seconds"],
            )
            for index, (day, profile, duration) in enumerate(
                zip(*(column.to_numpy().tolist() for column in columns))
            ):
                if (day, profile) != current_key:
                    current_key = (day, profile)
                    remaining = batch["budget"][index].as_py()
                    pick_no = 0
                if duration <= remaining:
                    remaining = remaining - duration
                    pick_no = pick_no + 1
                    selected_indices.append(index)
                    pick_nos.append(pick_no)
                    seconds_left.append(remaining)
            picks = batch.take(pa.array(selected_indices, pa.int64())).append_column(
                "pick_no", pa.array(pick_nos, pa.int32())
            )
            yield picks.append_column(
                "seconds_left", pa.array(seconds_left, pa.int64())
            )

    schema = (
        sorted_candidates.schema.toNullable()
        .add("pick_no", "integer")
        .add("seconds_left", "long")
    )
    return sorted_candidates.mapInArrow(select_within_budget, schema)
