"""Reporting period for the built-in queries, derived from a single Spark session setting."""

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import SparkSession

AS_OF_SETTING = "spark.trendmart.asOf"


@dataclass(frozen=True)
class Period:
    """A reporting period of ``days`` days ending at the UTC timestamp ``as_of``."""

    as_of: datetime = datetime(2026, 3, 15, 23, 59, 59, tzinfo=timezone.utc)
    days: int = 42

    @property
    def today(self) -> date:
        return self.as_of.date()

    @property
    def first_day(self) -> date:
        return self.today - timedelta(self.days - 1)

    @property
    def this_monday(self) -> date:
        return self.today - timedelta(self.today.weekday())

    @property
    def last_monday(self) -> date:
        return self.this_monday - timedelta(weeks=1)


def utc_instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def get_period(spark: SparkSession) -> Period:
    """Return the period ending at the session's ``spark.trendmart.asOf``, or the default period if unset."""
    as_of = spark.conf.get(AS_OF_SETTING, None)
    return Period(utc_instant(as_of)) if as_of else Period()
