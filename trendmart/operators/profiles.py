"""Cleaning of personas and audience profiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from trendmart.functions.numbers import parse_counter
from trendmart.functions.text import split_list_tokens, or_empty
from trendmart.operators.ranking import with_row_number
from trendmart.schemas import DIM_USER_PROFILE

PROFILE_FIELDS = tuple(DIM_USER_PROFILE.columns[1:])
_NUMERIC_FIELDS = ("profile_id", "available_time_minutes")
_LIST_FIELDS = ("interests", "preferred_topics")


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Cast the six profile fields, mapping unparseable numbers to 0 and null strings to "". Other columns are kept."""
    return profiles.withColumns(
        {
            name: parse_counter(name) if name in _NUMERIC_FIELDS else or_empty(name)
            for name in PROFILE_FIELDS
        }
    )


def build_profile_dimension(profiles: DataFrame) -> DataFrame:
    """Build the profile dimension: clean every raw row and assign a surrogate ``profile_key`` in ``line_no`` order."""
    cleaned = clean_profiles(profiles.select("line_no", *PROFILE_FIELDS))
    return DIM_USER_PROFILE.conform(
        with_row_number(cleaned, ["line_no"], "profile_key")
    )


def explode_profile_tokens(profiles: DataFrame) -> DataFrame:
    """Return one row per profile row, list field and distinct token in that list."""
    unpivoted = profiles.unpivot("line_no", list(_LIST_FIELDS), "list_name", "entries")
    return unpivoted.select(
        "line_no", "list_name", explode(split_list_tokens("entries")).alias("token")
    )


def rejection_reasons() -> Column:
    """Return the comma-separated reasons a cleaned profile version is invalid, or an empty string if it is valid."""
    return concat_ws(
        ",",
        when(col("profile_id") == 0, "unusable_profile_id"),
        when(col("available_time_minutes") < 0, "negative_minutes"),
    )


def get_valid_versions(feed: DataFrame) -> DataFrame:
    """Return the cleaned, valid rows of the audience feed, each with a ``version_count`` of 1."""
    return (
        clean_profiles(feed)
        .filter(rejection_reasons() == "")
        .withColumn("version_count", lit(1))
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest profile version for each viewer, with the total ``version_count``.

    A null ``updated_at`` sorts as oldest, and the highest ``line_no`` breaks ties. The result can be
    combined with new versions and passed back in for incremental updates.
    """
    fields = [name for name in PROFILE_FIELDS if name != "profile_id"]
    latest = max_by(
        struct(*fields, "updated_at", "line_no"), struct("updated_at", "line_no")
    )
    return (
        versions.groupBy("profile_id")
        .agg(latest.alias("latest"), F.sum("version_count").alias("version_count"))
        .select("profile_id", "latest.*", "version_count")
    )


def get_current_viewers(feed: DataFrame) -> DataFrame:
    """Return the latest valid profile for each viewer in the audience feed."""
    return get_latest_versions(get_valid_versions(feed))


def preferred_topic_set() -> Column:
    """Return a profile's preferred topics as a sorted array, so that identical sets compare equal."""
    return sort_array(split_list_tokens("preferred_topics"))
