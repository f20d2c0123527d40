"""Extraction jobs that write API responses to the landing zone as JSON documents.

A document's path encodes its full key, so a same-day rerun overwrites only its own
document. Ingestion breaks ties by path, and video document paths sort by
date, slug, collector and topic.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    format_string,
    from_json,
    lit,
    regexp_extract,
    sha1,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from trendmart.functions.text import slugify, strip
from trendmart.functions.times import utc_date, format_utc_timestamp
from trendmart.operators.ranking import first_per_group
from trendmart.operators.searches import RESULTS_PER_SEARCH, join_hit_details
from trendmart.sources.files import list_files, read_files, write_files
from trendmart.sources.scratch import materialize
from trendmart.sources.versions import VersionedTable

log = logging.getLogger(__name__)

# Each feed's landing zone directory and the ``source`` value written to its documents.
VIDEO_FOLDER = "raw/youtube"
VIDEO_SOURCE = "youtube_data_api"
NEWS_FOLDER, NEWS_SOURCE = "raw/news", "newsapi"

# Schema of a video detail record, using the video API's field names.
_ITEM_SCHEMA = """struct<
    id: string,
    snippet: struct<title: string, description: string, publishedAt: string, channelId: string, channelTitle: string>,
    statistics: struct<viewCount: string, likeCount: string, commentCount: string>,
    contentDetails: struct<duration: string>
>"""

# Slugs and topics are truncated to stay within directory and file name length limits.
_MAX_FOLDER_SLUG_LENGTH = 200
_MAX_FILE_NAME_TOPIC_BYTES = 80


def _get_latest_per_day(responses: DataFrame, *keys: str) -> DataFrame:
    dated_responses = responses.withColumn("run_date", utc_date("run_at"))
    return first_per_group(
        dated_responses,
        ["collector_id", "run_date", *keys],
        [desc("run_at"), desc("response_id")],
    )


def _encode_sortable_long(number: Column) -> Column:
    """Encode a long as 19 digits that sort in numeric order. Negatives use "-" and their offset from the minimum long."""
    return format_string(
        "%s%019d", when(number < 0, "-").otherwise(""), number.bitwiseAND(2**63 - 1)
    )


def _decode_sortable_long(text: Column) -> Column:
    return F.abs(text.cast("bigint")) + when(
        text.startswith("-"), -(2**63)
    ).otherwise(0)


def _to_json_body(**fields: Column) -> Column:
    document = struct(*(value.alias(name) for name, value in fields.items()))
    return to_json(document, {"ignoreNullFields": "false"}).alias("body")


def land_video_searches(
    responses: DataFrame,
    details: DataFrame,
    root: str,
    max_results: int = RESULTS_PER_SEARCH,
) -> int:
    """Land the latest search per collector, day and topic with the details of its hits. Return the document count."""
    valid_responses = responses.withColumn("topic", strip("topic")).filter(
        col("topic") != ""
    )
    searches = materialize(_get_latest_per_day(valid_responses, "topic"))
    item = struct("video_id", "snippet", "statistics", "content_details").cast(
        _ITEM_SCHEMA
    )
    sorted_items = sort_array(collect_list(struct("hit_pos", item.alias("item"))))[
        "item"
    ]
    items_by_response = (
        join_hit_details(searches, details, max_results)
        .groupBy("response_id")
        .agg(sorted_items.alias("items"))
    )

    items = coalesce("items", array().cast(f"array<{_ITEM_SCHEMA}>"))
    # Topics such as "c++" and "c#" share a slug; hashing the exact topic prevents file name collisions.
    path = format_string(
        f"{VIDEO_FOLDER}/date=%s/slug=%s/collector_%s_%s-%s.json",
        col("run_date").cast("string"),
        slugify("topic").substr(1, _MAX_FOLDER_SLUG_LENGTH),
        _encode_sortable_long(col("collector_id")),
        F.hex(col("topic").cast("binary").substr(1, _MAX_FILE_NAME_TOPIC_BYTES)),
        sha1("topic"),
    )
    body = _to_json_body(
        source=lit(VIDEO_SOURCE),
        topic=col("topic"),
        run_timestamp_utc=format_utc_timestamp("run_at"),
        video_count=size(items),
        items=items,
    )
    document_count = write_files(
        searches.join(items_by_response, "response_id", "left").select(
            path.alias("file_path"), body
        ),
        root,
    )
    log.info("Landed %d video documents in %s", document_count, root)
    return document_count


def land_news_responses(
    responses: DataFrame, root: str, rejections_table: VersionedTable
) -> int:
    """Land the latest accepted response per collector and day. Return the document count.

    A response is accepted only if its status is exactly "ok". All others are added to ``rejections_table``.
    """
    is_accepted = col("status").eqNullSafe("ok")
    rejected_responses = responses.filter(~is_accepted).withColumn(
        "run_date", utc_date("run_at")
    )
    rejections_table.add_new(
        rejected_responses.drop("total_results", "articles"), "response_id"
    )

    encoded_collector_id = _encode_sortable_long(col("collector_id"))
    path = format_string(
        f"{NEWS_FOLDER}/date=%s/collector_%s.json",
        col("run_date").cast("string"),
        encoded_collector_id,
    )
    body = _to_json_body(
        status=col("status"),
        totalResults=col("total_results"),
        articles=transform("articles", _to_api_article),
        source=lit(NEWS_SOURCE),
        query=col("search_text"),
        run_timestamp_utc=format_utc_timestamp("run_at"),
    )
    document_count = write_files(
        _get_latest_per_day(responses.filter(is_accepted)).select(
            path.alias("file_path"), body
        ),
        root,
    )
    log.info("Landed %d news documents in %s", document_count, root)
    return document_count


def _to_api_article(article: Column) -> Column:
    api_article = struct(
        struct(article["outlet"].alias("name")).alias("source"),
        *(article[name].alias(name) for name in ("title", "description", "url")),
        article["published_at"].alias("publishedAt"),
        article["content"].alias("content"),
    )
    return when(article.isNotNull(), api_article)


def _read_landed_documents(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the documents these jobs landed in ``folder``, parsing the collector ID and run date from their paths."""
    path_pattern = r"^date=([^/]+)/(?:slug=[^/]+/)?collector_(-?\d+)[^/]*\.json$"
    files = read_files(
        list_files(spark, folder).filter(col("file_path").rlike(path_pattern)), folder
    )
    return files.select(
        _decode_sortable_long(regexp_extract("file_path", path_pattern, 2)).alias(
            "collector_id"
        ),
        regexp_extract("file_path", path_pattern, 1).cast("date").alias("run_date"),
        from_json("body", schema).alias("document"),
    ).select("collector_id", "run_date", "document.*")


def read_landed_searches(spark: SparkSession, root: str) -> DataFrame:
    """Read the landed video documents, returning one row per file."""
    schema = "topic string, run_timestamp_utc string, video_count bigint, items array<struct<id: string>>"
    return _read_landed_documents(spark, f"{root}/{VIDEO_FOLDER}", schema).select(
        "collector_id",
        "run_date",
        "topic",
        slugify("topic").alias("slug"),
        "run_timestamp_utc",
        "video_count",
        array_join("items.id", ",").alias("video_ids"),
    )


def summarize_landed_news(
    spark: SparkSession, root: str, rejections_table: VersionedTable
) -> DataFrame:
    """Summarize the landed news document, if any, and count the rejected responses per collector and day."""
    schema = "query string, run_timestamp_utc string, totalResults bigint, articles array<struct<url: string>>"
    landed_news = _read_landed_documents(spark, f"{root}/{NEWS_FOLDER}", schema).select(
        "collector_id",
        "run_date",
        col("query").alias("search_text"),
        "run_timestamp_utc",
        col("totalResults").alias("total_results"),
        coalesce(array_size("articles"), lit(0)).cast("bigint").alias("article_count"),
    )
    rejection_counts = (
        rejections_table.read()
        .groupBy("collector_id", "run_date")
        .agg(count("*").alias("refused_count"))
    )
    return landed_news.join(
        rejection_counts, ["collector_id", "run_date"], "full"
    ).fillna(0, ["refused_count"])
