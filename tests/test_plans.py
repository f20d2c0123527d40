"""Tests for the physical plan properties that let queries scale to large, skewed input."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    nullif,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.support import assert_tables_equal, executed_plans, explain_plan
from trendmart.operators import joins
from trendmart.operators.graphs import page_rank
from trendmart.operators.ranking import COUNTER_BUCKET_WIDTH, with_rank
from trendmart.operators.recommendations import (
    select_candidates,
    rank_for_personas,
    score_for_personas,
)
from trendmart.operators.searches import join_hit_details
from trendmart.plans.views import evaluate_view
from trendmart.queries import cleaning, inputs, insights, reports, star
from trendmart.queries.audience import audience_top3_today
from trendmart.schemas import STAR_TABLES
from trendmart.session import temporary_settings
from trendmart.sources.scratch import materialize

# Disable automatic broadcast joins and adaptive query execution (AQE) so that neither can mask skew.
NO_BROADCAST_OR_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "64",
}


def collect_query_plans(query, spark, data_dir) -> str:
    """Run a query and return all of its executed plans, including those of intermediate steps."""
    with executed_plans() as plans:
        query(spark, data_dir).toArrow()
    return "\n".join(plans)


def test_scans_prune_unused_columns(spark, data_dir):
    assert (
        "ReadSchema: struct<run_timestamp_utc:string,video_id:string>"
        in explain_plan(star.dim_date(spark, data_dir))
    )
    assert "snippet:struct<channel_id:string>" in explain_plan(
        reports.daily_load_summary(spark, data_dir)
    )
    assert "description" not in explain_plan(
        cleaning.search_hit_details(spark, data_dir)
    )


def test_deduplication_runs_map_side_before_single_shuffle(spark, data_dir):
    plan_steps = re.findall(
        r"Exchange|Partial|Final",
        explain_plan(inputs.video_days(spark, data_dir), "simple").split("\n", 2)[2],
    )
    assert plan_steps == ["Final", "Exchange", "Partial"]


def test_cleaning_codegen_stays_under_jit_method_size_limit(spark, data_dir):
    (max_method_size,) = re.findall(
        r"maxMethodCodeSize:(\d+)",
        explain_plan(inputs.observations(spark, data_dir), "codegen"),
    )
    assert int(max_method_size) < 8_000


def test_topic_matching_evaluates_udf_once_without_shuffle(spark, data_dir):
    plan = explain_plan(star.article_topic_matches(spark, data_dir), "simple")
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_documents_are_parsed_once(spark, data_dir):
    assert (
        collect_query_plans(cleaning.unnest_video_documents, spark, data_dir).count(
            "parseJson"
        )
        == 1
    )


def test_scores_are_ranked_without_shuffle(spark, data_dir):
    assert "hashpartitioning" not in explain_plan(
        reports.profile_recommendations(spark, data_dir)
    )


def test_scores_use_single_sort_key(spark, odd_dir):
    plans = collect_query_plans(star.fact_profile_video_recommendations, spark, odd_dir)
    (sort_order,) = re.findall(r"Sort (.*)\n.*Exchange.*\n.*topical_affinity", plans)
    assert sort_order.count("NULLS") == 1


@pytest.fixture
def hot_ids(spark):
    """Return a skewed DataFrame in which a third of the rows share the same ``key``."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return materialize(
        spark.range(60_000, numPartitions=8).select(
            xxhash64("id").alias("id"), key.alias("key")
        )
    )


@pytest.fixture
def unaided(spark, monkeypatch):
    monkeypatch.setattr(joins, "parallelism", lambda _: 8)
    with temporary_settings(spark, NO_BROADCAST_OR_AQE_CONF):
        yield


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_salts_hot_key_and_preserves_rows(spark, hot_ids, unaided, how):
    skewed_df = hot_ids.withColumn("key", nullif("key", lit(1)))
    lookup_df = spark.range(80_000).selectExpr("int(id % 40000) AS key", "id AS value")
    unsalted_df = skewed_df.join(lookup_df, "key", how)
    salted_df = joins.lookup_join(skewed_df, lookup_df, "key", how=how)
    assert_tables_equal(salted_df, unsalted_df)
    assert largest_task_share(salted_df) < 0.15 < 0.33 < largest_task_share(unsalted_df)


def test_with_rank_distributes_tied_values_across_tasks(hot_ids, unaided):
    skewed_df = hot_ids.withColumn("day", col("key") % 2)
    assert (
        largest_task_share(
            with_rank(skewed_df, ["day"], "key", "rank", COUNTER_BUCKET_WIDTH)
        )
        < 0.15
    )


def test_join_hit_details_distributes_hot_video_across_tasks(spark, hot_ids, unaided):
    responses_df = hot_ids.selectExpr(
        "id AS response_id",
        "key % 2 AS run_id",
        "id AS run_at",
        "array(struct(struct(hex(key) AS video_id) AS id)) AS hits",
    )
    details_df = spark.range(60_000).selectExpr(
        "id AS detail_id", "id % 2 AS run_id", "id AS fetched_at", "hex(id) AS video_id"
    )
    assert largest_task_share(join_hit_details(responses_df, details_df)) < 0.15


@pytest.mark.parametrize(
    "query",
    [
        reports.top_videos,
        reports.topic_trends,
        insights.engagement_rollup,
        insights.topic_overlap,
    ],
)
def test_reports_avoid_cartesian_joins_and_single_partition_windows(
    spark, odd_dir, query
):
    plans = collect_query_plans(query, spark, odd_dir)
    assert "Join" in plans and not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", plans
    )
    # Only partial results of a global aggregation (one row per task) may be shuffled to a single partition.
    assert all(
        "Aggregate(keys=[]" in child
        for child in re.findall(r"SinglePartition.*\n(.*)", plans)
    )


def test_candidates_are_materialized_once(spark, odd_dir):
    with executed_plans() as plans:
        reports.profile_recommendations(spark, odd_dir)
    assert sum("video_title" in plan for plan in plans) == 1


def test_page_rank_detects_hot_keys_once(spark, hot_ids, unaided):
    edges_df = hot_ids.limit(300).selectExpr(
        "key AS source", "key + 1 AS target", "1 AS weight"
    )
    with executed_plans() as plans:
        page_rank(spark.range(300).toDF("node"), materialize(edges_df), 3, 0.85)
    assert (
        sum(bool(re.search(r"approx_top_k\(xxhash64\(node", plan)) for plan in plans)
        == 1
    )


def get_shuffle_partition_sizes(node) -> list[list[int]]:
    """Return the per-partition row counts of each shuffle in a physical plan."""
    children = [node.children().apply(i) for i in range(node.children().size())]
    child_sizes = [
        sizes for child in children for sizes in get_shuffle_partition_sizes(child)
    ]
    if node.nodeName() != "Exchange":
        return child_sizes
    return [
        [partition.size() for partition in node.execute().toJavaRDD().glom().collect()],
        *child_sizes,
    ]


@pytest.mark.parametrize("view", ["vw_top_videos", "vw_profile_recommendations"])
def test_view_shuffles_are_balanced_with_skewed_channel_view_count_and_score(
    spark, unaided, view
):
    num_videos = 6_000
    skewed_expr = "if(id % 3 = 0, 0, id)"
    column_exprs = {
        "date_key": "DATE '2026-03-15'",
        "topic_key": "id % 240",
        "profile_key": "id % 50",
    }
    column_exprs |= {
        "channel_key": skewed_expr,
        "view_count": f"{skewed_expr} * 1000",
        "recommendation_score": f"{skewed_expr} % 50",
    }

    def build_table(table):
        columns = (
            f"{'id' if name == table.key else column_exprs.get(name, 'id')} AS {name}"
            for name in table.columns
        )
        return materialize(
            table.conform(spark.range(num_videos, numPartitions=2).selectExpr(*columns))
        )

    result_df = evaluate_view(
        spark, view, {table.name: build_table(table) for table in STAR_TABLES[1:]}
    )
    shuffle_sizes = get_shuffle_partition_sizes(
        result_df._jdf.queryExecution().executedPlan()
    )
    assert (
        result_df.count() == num_videos and max(map(sum, shuffle_sizes)) == num_videos
    )
    assert max(map(max, shuffle_sizes)) < 0.15 * num_videos


def test_scores_are_not_shuffled_when_ranks_cannot_be_broadcast(spark):
    video_days_df = spark.range(600).selectExpr(
        "id AS video_id",
        "DATE '2026-03-15' + int(id % 2) AS date_key",
        "array('tea', 'oak', 'teak')[id % 3] AS video_topic",
        "id % 7 * 200 AS duration_seconds",
        "(id % 11 - 5) * 35000 + id % 5 * 100 AS view_count",
        "0.000000 AS engagement_rate",
    )
    personas_df = spark.range(1, 9).selectExpr(
        "id AS profile_key",
        "id * 2 AS available_time_minutes",
        "array('tea', 'oak;teak', '')[id % 3] AS preferred_topics",
        "array('ak', 'te')[id % 2] AS interests",
    )
    score_window = Window.partitionBy("date_key", "profile_key").orderBy(
        desc("recommendation_score")
    )
    rank = F.rank().over(score_window).cast("long")
    expected_df = score_for_personas(
        select_candidates(video_days_df, "video_id"), personas_df
    ).withColumn("recommendation_rank", rank)
    with temporary_settings(
        spark, NO_BROADCAST_OR_AQE_CONF | {"spark.sql.shuffle.partitions": "4"}
    ):
        ranked_df = rank_for_personas(
            select_candidates(video_days_df, "video_id"), personas_df
        )
        assert_tables_equal(ranked_df, expected_df)
        assert (
            max(
                map(
                    sum,
                    get_shuffle_partition_sizes(
                        ranked_df._jdf.queryExecution().executedPlan()
                    ),
                )
            )
            == 600
        )
