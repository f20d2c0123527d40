"""End-to-end pipeline from API responses to the published warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame

from trendmart.jobs.archive import archive_processed, archive_raw
from trendmart.jobs.gate import Verdict
from trendmart.jobs.landing import land_news_responses, land_video_searches
from trendmart.sources.files import list_files
from trendmart.sources.versions import VersionedTable
from trendmart.sources.zones import ProcessedZone
from trendmart.streaming.refresh import WarehouseRefresh


def collect_and_refresh(
    searches: DataFrame,
    details: DataFrame,
    news: DataFrame,
    refresh: WarehouseRefresh,
    as_of: datetime,
    archive_prefix: str = "daily/",
) -> Verdict:
    """Land the responses, archive the raw zone and refresh the warehouse. Builds that pass validation are archived as CSV.

    A same-day rerun overwrites the earlier document, and none of that document's data remains in the tables. Rejected
    news responses, the archive and the processed zone are stored under ``refresh.root``. Every step skips completed
    work, so an interrupted job can be rerun with the same responses.
    """
    spark = refresh.spark
    landing = refresh.landing
    root = refresh.root
    land_video_searches(searches, details, landing)
    land_news_responses(news, landing, VersionedTable(spark, f"{root}/refusals"))
    listing = list_files(spark, landing)
    archive_raw(spark, landing, f"{root}/archive/raw", archive_prefix, listing)
    gate_result = refresh.run(as_of, listing)
    if gate_result.passed:
        processed_zone = ProcessedZone(spark, f"{root}/processed")
        build_id = refresh.warehouse.require_served().identifier
        if (
            exported_build := processed_zone.served()
        ) is None or exported_build.name != build_id:
            processed_zone.publish(gate_result.tables, build_id)
        archive_processed(
            spark, processed_zone.root, f"{root}/archive/processed", archive_prefix
        )
    return gate_result
