"""Recommendation scoring and ranking of video-days for each persona.

Every video-day is scored for every persona, which suits a small, fixed set of personas. For an
audience that grows with the data, see :mod:`trendmart.analytics.audience_picks`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from trendmart.functions.scores import (
    OTHER_TOPIC_AFFINITY,
    PREFERENCE_COMBINATIONS,
    fits_budget,
    minutes_needed,
    base_score_columns,
    recommendation_score,
    encode_preference_match,
    decode_preference_match,
)
from trendmart.functions.text import split_list_tokens
from trendmart.operators.joins import lookup_join
from trendmart.operators.ranking import rank_distinct_values, with_rank
from trendmart.session import estimate_num_partitions
from trendmart.sources.scratch import materialize

_RANK_PARTITION_KEYS = ("date_key", "profile_key")
_CANDIDATE_CLASS_KEYS = ("date_key", "budgets_missed", "rounds_by_sign")
_REACH_KEYS = ("date_key", "reach", "rounds_by_sign")


def select_candidates(video_days: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the scoring inputs and ``extra_cols`` from video-days enriched by ``with_video_attributes``.

    Views and engagement rate come from the video-day. Duration and topic come from the video's best observation.
    """
    base_scores = base_score_columns(col("view_count"), col("engagement_rate"))
    minutes = minutes_needed(col("duration_seconds")).alias("minutes_needed")
    return video_days.withColumns(base_scores).select(
        "date_key", "video_topic", minutes, *base_scores, *extra_cols
    )


def score_for_personas(candidates: DataFrame, personas: DataFrame) -> DataFrame:
    """Return one row per candidate and persona, with ``topical_affinity`` and ``recommendation_score``.

    ``personas`` is the profile dimension. Preference lists are split and matched once per topic rather than per
    video, and the resulting affinities are equi-joined to the candidates. Both sides are materialized, so the much
    larger result is cheap to recompute. The partition count is based on the output row count, not the input size.
    """
    spark = candidates.sparkSession
    candidates = materialize(candidates)
    num_partitions = estimate_num_partitions(
        spark, candidates.count() * personas.count()
    )
    partitioned = (
        candidates.repartition(num_partitions)
        if num_partitions > spark.sparkContext.defaultParallelism
        else candidates
    )
    return _compute_scores(partitioned, candidates, personas)


def _compute_scores(
    candidates: DataFrame, topics: DataFrame, personas: DataFrame
) -> DataFrame:
    affinities = materialize(
        _compute_topic_affinities(topics.select("video_topic").distinct(), personas)
    )
    return lookup_join(candidates, affinities, "video_topic").select(
        *candidates.columns,
        "profile_key",
        "available_time_minutes",
        col("affinity").alias("topical_affinity"),
        recommendation_score(col("points")).alias("recommendation_score"),
    )


def _compute_topic_affinities(topics: DataFrame, personas: DataFrame) -> DataFrame:
    """Return the preference match code, affinity and points for each topic-persona pair (a small Cartesian product)."""
    preferences = personas.select(
        "profile_key",
        "available_time_minutes",
        split_list_tokens("preferred_topics").alias("preferred"),
        split_list_tokens("interests").alias("interests"),
    )
    return (
        topics.withColumn(
            "profile_key",
            explode(sequence(lit(1), lit(personas.count()).cast("bigint"))),
        )
        .join(preferences, "profile_key")
        .withColumn(
            "kind",
            encode_preference_match(
                col("video_topic"), col("preferred"), col("interests")
            ),
        )
        .withColumn("taste", decode_preference_match(col("kind")))
        .select(
            "video_topic", "profile_key", "available_time_minutes", "kind", "taste.*"
        )
    )


def rank_for_personas(
    candidates: DataFrame, personas: DataFrame, top: int | None = None
) -> DataFrame:
    """Score candidates as in :func:`score_for_personas` and add ``recommendation_rank`` per date and persona.

    If ``top`` is set, only ranks up to ``top`` are kept, including ties.
    """
    if top is None:
        return _with_all_ranks(materialize(candidates), personas)

    classified, top_reaches = _find_top_candidates(candidates, personas, top)
    scores = _compute_scores(
        lookup_join(
            classified, top_reaches, *_CANDIDATE_CLASS_KEYS, "video_topic", "reach"
        ),
        top_reaches,
        personas,
    )
    # A video with no topic bonus can only qualify if it is also a top candidate across all topics.
    eligible = scores.filter(
        col("leads_all_topics") | (col("topical_affinity") > OTHER_TOPIC_AFFINITY)
    )
    return materialize(
        with_rank(
            eligible,
            _RANK_PARTITION_KEYS,
            "recommendation_score",
            "recommendation_rank",
            top=top,
        )
    )


def _find_top_candidates(
    candidates: DataFrame, personas: DataFrame, top: int
) -> tuple[DataFrame, DataFrame]:
    """Return the classified candidates and each class's ``reach`` values that can rank within ``top`` for some persona.

    Videos that share a date and topic and fit the same time budgets have the same relative order for every persona.
    Only the top candidates of each such class can qualify, so the rest can be pruned before scoring.
    """
    budgets = personas.agg(collect_set("available_time_minutes")).first()[0]
    budgets_exceeded = size(
        F.filter(
            lit(budgets).cast("array<bigint>"),
            lambda budget: budget < col("minutes_needed"),
        )
    )
    classified = materialize(candidates.withColumn("budgets_missed", budgets_exceeded))
    overall_rank = dense_rank().over(
        Window.partitionBy(*_CANDIDATE_CLASS_KEYS).orderBy(desc("reach"))
    )
    top_reaches = rank_distinct_values(
        classified, ["video_topic", *_CANDIDATE_CLASS_KEYS], "reach", top=top
    ).drop("ties", "rank")
    return classified, materialize(
        top_reaches.withColumn("leads_all_topics", overall_rank <= top)
    )


def _with_all_ranks(candidates: DataFrame, personas: DataFrame) -> DataFrame:
    """Rank all candidates, joining match codes and ranks before exploding by persona to avoid shuffling the scores.

    Each persona adds one of only eight possible bonuses to ``reach``, so the ranks fit in one small map per date
    and reach, regardless of the number of videos.
    """
    match_codes = sort_array(collect_list(struct("profile_key", "kind")))["kind"].alias(
        "kinds"
    )
    topic_matches = (
        _compute_topic_affinities(candidates.select("video_topic").distinct(), personas)
        .groupBy("video_topic")
        .agg(match_codes)
    )
    matched = lookup_join(candidates, materialize(topic_matches), "video_topic")
    budgets = [
        minutes
        for _, minutes in sorted(
            personas.select("profile_key", "available_time_minutes").collect()
        )
    ]
    ranked = lookup_join(
        matched,
        materialize(_ranks_by_reach(matched, budgets)),
        *_REACH_KEYS,
        keys_of=candidates,
    )
    return _score_per_persona(ranked, budgets).select(
        *candidates.columns,
        "profile_key",
        "available_time_minutes",
        "topical_affinity",
        "recommendation_score",
        col("ranks")[col("bonus_no")].alias("recommendation_rank"),
    )


def _ranks_by_reach(candidates: DataFrame, budgets: list[int]) -> DataFrame:
    """Build a ``ranks`` map per date and reach, from each observed ``bonus_no`` to the rank of its score."""
    grouped = candidates.groupBy(*_REACH_KEYS, "kinds", "minutes_needed").agg(
        count("*").alias("ties")
    )
    # Repartition by reach first so the exploded scores are aggregated without another shuffle.
    scores = _score_per_persona(grouped.repartition(*_REACH_KEYS), budgets)
    counts = scores.groupBy(
        *_REACH_KEYS, "profile_key", "bonus_no", "recommendation_score"
    ).agg(F.sum("ties").alias("ties"))
    window = Window.partitionBy(*_RANK_PARTITION_KEYS).orderBy(
        desc("recommendation_score")
    )
    rows_above = F.sum("ties").over(window) - F.sum("ties").over(
        window.rangeBetween(0, 0)
    )
    rank_map = map_from_entries(collect_list(struct("bonus_no", "rank"))).alias("ranks")
    return counts.withColumn("rank", rows_above + 1).groupBy(*_REACH_KEYS).agg(rank_map)


def _score_per_persona(candidates: DataFrame, budgets: list[int]) -> DataFrame:
    """Explode each row by persona and score it. ``kinds`` and ``budgets`` must both be ordered by ``profile_key``.

    ``bonus_no`` encodes the persona, the preference match code and whether the video fits the time budget.
    """
    persona_index = col("place")
    match_code = col("kind")
    return (
        candidates.select("*", posexplode("kinds").alias("place", "kind"))
        .withColumn("profile_key", (persona_index + 1).cast("bigint"))
        .withColumn(
            "available_time_minutes", lit(budgets).cast("array<bigint>")[persona_index]
        )
        .withColumn("topical_affinity", decode_preference_match(match_code)["affinity"])
        .withColumn(
            "recommendation_score",
            recommendation_score(decode_preference_match(match_code)["points"]),
        )
        .withColumn(
            "bonus_no",
            (persona_index * len(PREFERENCE_COMBINATIONS) + match_code) * 2
            + when(fits_budget(), 1).otherwise(0),
        )
    )
