"""The daily run, from the landing zone to a published warehouse."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import TypeVar

from pyspark.sql import SparkSession

from trendmart.jobs.archive import archive_processed, archive_raw
from trendmart.jobs.gate import GateFailed
from trendmart.jobs.load import check_build, serve
from trendmart.jobs.transform import build_processed_zone
from trendmart.sources.files import list_files
from trendmart.sources.zones import MissingInput, ProcessedZone, Warehouse

log = logging.getLogger(__name__)

Result = TypeVar("Result")


@dataclass(frozen=True)
class Locations:
    """Where the daily run reads and writes. ``landing`` holds ``raw/`` and ``input/`` and is only read."""

    landing: str
    processed: str
    warehouse: str
    archive: str
    reports: str
    quarantine: str

    @classmethod
    def below(cls, output: str, landing: str) -> "Locations":
        """All outputs in folders of their own names below ``output``."""
        names = ("processed", "warehouse", "archive", "reports", "quarantine")
        return cls(landing, **{name: f"{output}/{name}" for name in names})


def run_daily(
    spark: SparkSession,
    at: Locations,
    as_of: datetime,
    archive_prefix: str = "daily/",
    retry_seconds: float = 0,
    database: str | None = None,
) -> Warehouse:
    """Archive the raw zone, build, check, archive the build and publish it with its views in ``database``.

    The landing zone is listed once, so the archive and the build see the same files. Raises
    :class:`GateFailed` before anything is published if the build breaks a rule. A stage that fails
    otherwise is tried once more. Every stage gives the same result when it is repeated, so after a stop
    the whole run is simply started again.
    """

    def stage(job: Callable[..., Result], *arguments, **options) -> Result:
        try:
            return job(*arguments, **options)
        except (GateFailed, MissingInput):
            raise
        except Exception:
            log.exception(
                "%s failed and is tried once more in %s seconds",
                job.__name__,
                retry_seconds,
            )
            time.sleep(retry_seconds)
            return job(*arguments, **options)

    warehouse = Warehouse(spark, at.warehouse, database)
    listing = stage(list_files, spark, at.landing)
    stage(archive_raw, spark, at.landing, f"{at.archive}/raw", archive_prefix, listing)
    ingested = stage(
        build_processed_zone,
        spark,
        at.landing,
        at.processed,
        at.quarantine,
        as_of,
        listing=listing,
        gated=True,
    )
    tables = stage(ProcessedZone(spark, at.processed).tables) | ingested.raw_sources
    build, verdict = stage(
        check_build, tables, warehouse, at.reports, as_of.isoformat()
    )
    verdict.require_pass()
    stage(
        archive_processed,
        spark,
        at.processed,
        f"{at.archive}/processed",
        archive_prefix,
    )
    stage(serve, build, verdict, warehouse)
    return warehouse
