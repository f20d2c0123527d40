"""Check that each data quality rule detects its violation. All violations are injected intentionally."""

from collections import Counter

import pytest
from pyspark.sql.functions import explode, lit, sequence

from tests.builders import article, make_profile, make_video_record, write_feeds
from tests.support import rows, run_statement
from trendmart.queries.quality import check_declared_constraints, validate_star_schema
from trendmart.queries.upkeep import guarded_publish
from trendmart.schemas import STAR_TABLES


def append_modified_rows(tables, get_overrides, num_copies=1):
    """Append ``num_copies`` copies of one row to each table, with the column overrides from ``get_overrides``."""
    modified_tables = {}
    for table in STAR_TABLES:
        copies_df = (
            tables[table.name]
            .limit(1)
            .withColumn("copy", explode(sequence(lit(1), lit(num_copies))))
        )
        modified_tables[table.name] = tables[table.name].union(
            table.conform(copies_df.withColumns(get_overrides(table)))
        )
    return modified_tables


def test_constraint_report_counts_audience_profile_violations(spark, data_dir):
    profiles = rows(
        run_statement(data_dir, "profiles"),
        "feed",
        "profile_id",
        "available_time_minutes",
    )
    audience = [row for row in profiles if row[0] == "audience"]
    report = rows(check_declared_constraints(spark, data_dir))
    assert Counter(row[1] for row in report) == {
        "not_null": 9,
        "unique": 8,
        "non_negative": 3,
    }
    assert [row for row in report if row[3]] == [
        (
            "dim_audience_profile",
            "non_negative",
            "available_time_minutes",
            sum(row[2] < 0 for row in audience),
        ),
        (
            "dim_audience_profile",
            "unique",
            "profile_id",
            len(audience) - len({row[1] for row in audience}),
        ),
    ]


def test_rejected_build_keeps_last_valid_build_published(spark, tmp_path):
    records = [
        make_video_record("a", 70),
        make_video_record("b", 500, comments=-1, likes=1),
        make_video_record("b", 30, comments=1),
    ]
    data_dir = write_feeds(
        tmp_path,
        video_records=records,
        news_articles=[article("x")],
        user_profiles=[make_profile(1)],
    )
    assert rows(guarded_publish(spark, data_dir)) == [
        ("full", 2, False, "screened", 2, 100),
        ("screened", 0, True, "screened", 2, 100),
    ]


def test_nothing_is_published_until_a_build_passes_validation(spark, tmp_path):
    data_dir = write_feeds(
        tmp_path,
        video_records=[make_video_record("a")],
        user_profiles=[make_profile(1)],
    )
    expected = [(name, 1, False, None, None, None) for name in ("full", "screened")]
    assert rows(guarded_publish(spark, data_dir)) == expected
