"""Fault-tolerant parsing of raw JSON documents.

The operators take a ``files`` DataFrame with ``file_path``, ``landed_at`` and ``body`` columns from any source:
directories, a packed table, compacted lines or a stream. Documents stay VARIANT until a field is extracted,
because a single schema would lose the difference between 0 and "0". Unless the session comes from
``build_session``, build and evaluate the results inside :func:`allow_duplicate_json_keys`.
"""

from contextlib import AbstractContextManager
from datetime import datetime
from functools import cache
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    nullif,
    posexplode_outer,
    raise_error,
    regexp_extract,
    size,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from trendmart.functions.numbers import try_counter
from trendmart.functions.text import (
    file_name,
    or_empty,
    path_sort_key,
    extract_topic_from_file_name,
)
from trendmart.functions.variants import (
    first_truthy_text,
    is_object,
    is_string,
    extract_object_array,
    get_path_value,
    get_path_values,
)
from trendmart.operators.matching import with_search_text
from trendmart.operators.observations import (
    OBSERVATION_COLUMNS,
    clean_observations,
    has_video_id,
)
from trendmart.session import DUPLICATE_KEYS_SETTING, temporary_settings

# Candidate keys for a video document's items, topic and run time, in order of precedence.
ITEM_LIST_KEYS = ("items", "videos", "data", "results")
ENVELOPE_TOPIC_KEYS = ("topic", "query")
ENVELOPE_RUN_TIME_KEYS = ("run_timestamp_utc", "run_timestamp")

# Aliases for each item field, in order of precedence.
ID_ALIASES = ("video_id", "videoId", "id")
TEXT_FIELD_ALIASES = {
    "title": ("title", "video_title", "snippet.title"),
    "published_at": ("published_at", "publishedAt", "snippet.publishedAt"),
    "channel_id": ("channel_id", "channelId", "snippet.channelId"),
    "channel_title": ("channel_title", "channelTitle", "snippet.channelTitle"),
    "duration": ("duration", "contentDetails.duration"),
}
COUNTER_FIELD_ALIASES = {
    "view_count": ("view_count", "viewCount", "statistics.viewCount"),
    "like_count": ("like_count", "likeCount", "statistics.likeCount"),
    "comment_count": ("comment_count", "commentCount", "statistics.commentCount"),
}

ARTICLE_FIELDS = ("title", "description", "content")

_STRICT_UNLIMITED_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)),
}
_PARSER_LIMIT_MESSAGE = (
    " is valid JSON that Spark cannot parse. Split it if it has over 128 MB, a string of over 20 million characters"
    f" or over 1,000 levels. If it repeats a key, turn on {DUPLICATE_KEYS_SETTING}."
)


def _is_service_file(service: str) -> Column:
    path = col("file_path")
    is_legacy_path = (path.startswith("raw/") | path.startswith("input/")) & file_name(
        path
    ).contains(service)
    return path.endswith(".json") & (
        path.startswith(f"raw/{service}/") | is_legacy_path
    )


def is_video_file() -> Column:
    """Check whether ``file_path`` is JSON in the video directory, or named after the service (legacy layout)."""
    return _is_service_file("youtube")


def is_news_file() -> Column:
    """Check whether ``file_path`` is a news JSON file. A file can match both the news and video feeds."""
    return _is_service_file("news")


def is_document() -> Column:
    """Check whether ``file_path`` belongs to the video or news feed."""
    return is_video_file() | is_news_file()


def allow_duplicate_json_keys(spark: SparkSession) -> AbstractContextManager:
    """Temporarily allow duplicate JSON keys, keeping the last value. Spark only offers this as a session setting."""
    return temporary_settings(spark, {DUPLICATE_KEYS_SETTING: "true"})


def parse_documents(files: DataFrame) -> DataFrame:
    """Add ``is_video``, ``is_news``, ``status``, the ``payload`` of parsed files and the ``reason`` for skipped ones.

    The status is ok, corrupt, ignored, or unreadable if the file has a non-null ``fault``. Valid JSON is never
    marked corrupt: if it exceeds Spark's parser limits, the job fails with an error naming the file.
    """
    is_feed_file = col("is_video") | col("is_news")
    read_error = col("fault") if "fault" in files.columns else lit(None).cast("string")
    # Spark stops after the first JSON value and ignores trailing content. To detect it, parse the body as
    # the first element of an array and require the second element to be a sentinel, the hash of the body.
    sentinel = xxhash64("body")
    wrapped = try_parse_json(
        concat(lit("["), "body", lit(","), sentinel.cast("string"), lit("]"))
    )
    status = (
        when(~is_feed_file, "ignored")
        .when(read_error.isNotNull(), "unreadable")
        .when(try_variant_get("sealed", "$[1]", "bigint") == sentinel, "ok")
        .when(
            _is_valid_json(col("body"), sentinel),
            raise_error(concat("file_path", lit(_PARSER_LIMIT_MESSAGE))),
        )
        .otherwise("corrupt")
    )
    return (
        files.withColumns({"is_video": is_video_file(), "is_news": is_news_file()})
        .withColumn("sealed", when(is_feed_file, wrapped))
        .withColumn("status", status)
        .withColumn(
            "payload",
            when(col("status") == "ok", try_variant_get("sealed", "$[0]", "variant")),
        )
        .withColumn(
            "reason", when(col("status") == "corrupt", "not JSON").otherwise(read_error)
        )
        .drop("sealed", "fault")
    )


def _is_valid_json(body: Column, sentinel: Column) -> Column:
    """Check whether ``body`` is a single JSON value of any size.

    Only a single value parses both as an object member's value and as an array element.
    """

    def parses_to_sentinel(prefix: str, suffix: str) -> Column:
        text = concat(lit(prefix), body, lit(suffix), sentinel.cast("string"), lit("}"))
        return (
            from_json(text, "seal bigint", _STRICT_UNLIMITED_JSON_OPTIONS)["seal"]
            == sentinel
        )

    return parses_to_sentinel('{"body":', ',"seal":') & parses_to_sentinel(
        '{"body":[', '],"seal":'
    )


def _is_misfiled_news() -> Column:
    """Check whether the payload is misfiled news: it has ``articles`` but no video item list."""
    is_news_payload = get_path_value(col("payload"), "articles").isNotNull()
    for key in ITEM_LIST_KEYS:
        is_news_payload &= get_path_value(col("payload"), key).isNull()
    return is_news_payload


def classify_files(files: DataFrame) -> DataFrame:
    """Classify each file by feed, parse status and JSON root type. Only corrupt files keep their ``body``."""
    first_char = regexp_extract("body", r"^\s*(.)", 1)
    root_type = (
        when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .otherwise("scalar")
    )
    return parse_documents(files).select(
        "file_path",
        "is_video",
        "is_news",
        "status",
        when(col("status") == "ok", root_type).alias("root_type"),
        (col("is_video") & _is_misfiled_news()).alias("is_foreign"),
        "reason",
        _corrupt_body(),
    )


def _corrupt_body() -> Column:
    return when(col("status") == "corrupt", col("body")).alias("body")


def extract_records(files: DataFrame, as_of: datetime) -> DataFrame:
    """Parse each file once into records from which observations, articles and skipped files can be selected.

    Each row holds the file's video item and article at index ``position``, if present. A file
    with neither, such as a corrupt file, still produces one row.
    """
    documents = parse_documents(files)
    metadata_cols = [
        name for name in documents.columns if name not in ("body", "payload")
    ]
    item_paths = [
        "topic",
        "duration_seconds",
        *chain(ID_ALIASES, *(TEXT_FIELD_ALIASES | COUNTER_FIELD_ALIASES).values()),
    ]
    raw_observations = (
        documents.select(*metadata_cols, _corrupt_body(), *_envelope_columns())
        .select(
            "*",
            posexplode_outer(arrays_zip("items", "articles")).alias(
                "position", "entry"
            ),
        )
        .withColumns(
            {
                "item": get_path_values(col("entry.items"), item_paths),
                "article": col("entry.articles"),
            }
        )
        .select(
            *metadata_cols, "body", "position", "run_timestamp_utc", *_entry_fields()
        )
    )
    duration = coalesce("stated_seconds", "duration_seconds")
    return (
        clean_observations(raw_observations, as_of)
        .withColumn("duration_seconds", duration)
        .drop("stated_seconds")
    )


@cache
def _envelope_columns() -> list[Column]:
    """Return columns for a document's ``items`` and ``articles``, and the topic and run time its items inherit."""
    root = col("payload")

    def coalesce_keys(keys: tuple[str, ...]) -> Column:
        return first_truthy_text(get_path_value(root, key) for key in keys)

    items = extract_object_array(root, ITEM_LIST_KEYS)
    is_single_item = (
        coalesce_keys(ID_ALIASES).isNotNull()
        & ~_is_misfiled_news()
        & (size(items) == 0)
    )
    return [
        when(~col("is_video"), array())
        .when(is_single_item, array(root))
        .otherwise(items)
        .alias("items"),
        when(~col("is_news"), array())
        .otherwise(extract_object_array(root, ["articles"]))
        .alias("articles"),
        coalesce(
            coalesce_keys(ENVELOPE_TOPIC_KEYS),
            extract_topic_from_file_name("file_path"),
        ).alias("topic"),
        coalesce_keys(ENVELOPE_RUN_TIME_KEYS).alias("run_timestamp_utc"),
    ]


@cache
def _entry_fields() -> list[Column]:
    """Return columns for the raw item and article fields. Aliases are resolved before values are parsed."""

    def item_cols(*paths: str) -> list[Column]:
        return [col(f"item.{path}") for path in paths]

    article = col("article")
    article_text = struct(
        *(
            or_empty(get_path_value(article, name, "string")).alias(name)
            for name in ARTICLE_FIELDS
        )
    )
    declared_seconds = try_counter(
        first_truthy_text(item_cols("duration_seconds"), _as_number)
    ).try_cast("int")
    return [
        col("item").isNotNull().alias("has_item"),
        when(article.isNotNull(), article_text).alias("article"),
        first_truthy_text(item_cols(*ID_ALIASES), _as_video_id).alias("video_id"),
        coalesce(first_truthy_text(item_cols("topic")), "topic").alias("topic"),
        nullif(declared_seconds, lit(0)).alias("stated_seconds"),
        *(
            first_truthy_text(item_cols(*paths)).alias(name)
            for name, paths in TEXT_FIELD_ALIASES.items()
        ),
        *(
            first_truthy_text(item_cols(*paths), _as_number).alias(name)
            for name, paths in COUNTER_FIELD_ALIASES.items()
        ),
    ]


def _as_number(value: Column, text: Column) -> Column:
    return when((text == "true") & ~is_string(value), "1").otherwise(text)


def _as_video_id(value: Column, text: Column) -> Column:
    """Unwrap the id object used by search results. An object without an id still takes precedence over later aliases."""
    return when(
        is_object(value),
        or_empty(first_truthy_text([get_path_value(value, "videoId")])),
    ).otherwise(text)


def get_declared_counts(files: DataFrame) -> DataFrame:
    """Return each video file's declared ``video_count``, if any, and its actual item count."""
    declared = try_counter(
        get_path_value(col("payload"), "video_count", "string")
    ).alias("declared_count")
    documents = parse_documents(files.filter(is_video_file())).select(
        "file_path", "landed_at", declared, *_envelope_columns()
    )
    actual = size("items").cast("bigint").alias("item_count")
    return documents.select("file_path", "landed_at", "declared_count", actual)


def select_video_items(records: DataFrame) -> DataFrame:
    """Select all video items, including those without an id."""
    return records.filter("has_item").select(
        "file_path",
        col("position").cast("bigint").alias("item_pos"),
        file_name("file_path").alias("source_file"),
        *OBSERVATION_COLUMNS,
    )


def select_observations(records: DataFrame) -> DataFrame:
    """Select the video items that have an id. ``source_order`` sorts by path, then by position in the file."""
    sort_key = struct(path_sort_key("file_path").alias("path"), "item_pos")
    return (
        select_video_items(records)
        .filter(has_video_id())
        .select(sort_key.alias("source_order"), *OBSERVATION_COLUMNS)
    )


def select_articles(records: DataFrame) -> DataFrame:
    """Select all articles and add their search text."""
    articles = records.filter(col("article").isNotNull())
    article_pos = col("position").cast("bigint").alias("article_pos")
    return with_search_text(articles.select("file_path", article_pos, "article.*"))


def select_skipped_files(records: DataFrame) -> DataFrame:
    """Select corrupt and unreadable files with their ``reason`` and any ``body``. Accepts records or classified files."""
    return records.filter(col("status").isin("corrupt", "unreadable")).select(
        "file_path", "reason", "body"
    )
