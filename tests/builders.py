"""Builders for small test feeds. All data is synthetic."""

import json
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendmart.operators.observations import records_to_observations
from trendmart.operators.profiles import PROFILE_FIELDS
from trendmart.queries.period import Period
from trendmart.sources.feeds import FEED_SCHEMAS

DEFAULT_PERIOD = Period()
AS_OF = DEFAULT_PERIOD.as_of

_id_counter = count(1)


def march_timestamp(day: int, hour: float = 12) -> datetime:
    return datetime(2026, 3, day, tzinfo=timezone.utc) + timedelta(hours=hour)


def _to_arrow_table(schema: str, rows: list) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(FEED_SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in rows],
        arrow_schema,
    )


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is a DDL string or a feed name."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def write_feed_file(
    directory: Path, feed: str, rows: list, name: str | None = None
) -> str:
    """Write a feed's rows to an additional Parquet file in ``directory``."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(feed, rows), directory / f"{name or next(_id_counter)}.parquet"
    )
    return str(directory)


def write_feeds(directory: Path, **feeds: list) -> str:
    """Write all feeds to ``directory`` and return its path. Unspecified feeds are written empty."""
    for feed in FEED_SCHEMAS:
        write_feed_file(directory, feed, feeds.get(feed, []), feed)
    return str(directory)


def write_tree(root: Path, files: dict[str, str | bytes]) -> str:
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(root)


def read_tree(root: Path) -> dict[str, bytes]:
    return {
        path.relative_to(root).as_posix(): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def make_video(
    video_id,
    views=100,
    likes=0,
    comments=0,
    title=None,
    channel="c",
    channel_title="C",
    duration="PT5M",
) -> dict:
    return {
        "video_id": video_id,
        "snippet": {
            "title": title or f"About {video_id}",
            "published_at": "2026-01-01T00:00:00Z",
            "channel_id": channel,
            "channel_title": channel_title,
        },
        "statistics": {
            "view_count": str(views),
            "like_count": str(likes),
            "comment_count": str(comments),
        },
        "content_details": {"duration": duration},
    }


def make_video_record(
    video_id, views=100, topic="tea", day=15, landed=None, **fields
) -> dict:
    """Build a video record for a day in March 2026. Record ids increase with each call."""
    metadata = {
        "record_id": next(_id_counter),
        "landed_at": march_timestamp(landed or day),
        "run_timestamp_utc": march_timestamp(day).isoformat(),
    }
    return {**metadata, "topic": topic, **make_video(video_id, views, **fields)}


def observe(spark: SparkSession, records: list[dict]) -> DataFrame:
    return records_to_observations(
        create_df(spark, "video_records", records), AS_OF, ["landed_at"]
    )


def article(title, day=15, **fields) -> dict:
    metadata = {
        "article_id": next(_id_counter),
        "landed_at": march_timestamp(day),
        "run_timestamp_utc": march_timestamp(day).isoformat(),
    }
    return {**metadata, "title": title, **fields}


def make_profile(profile_id, preferred="", interests="", minutes=30, **fields) -> dict:
    values = (
        str(profile_id),
        f"Persona {profile_id}",
        interests,
        preferred,
        str(minutes),
        "goal",
    )
    return {"line_no": next(_id_counter), **dict(zip(PROFILE_FIELDS, values)), **fields}


def make_search_response(run_id, topic, video_ids, run_at=None, collector_id=1) -> dict:
    hits = [{"id": {"video_id": video_id}} for video_id in video_ids]
    metadata = {
        "run_id": run_id,
        "collector_id": collector_id,
        "run_at": run_at or march_timestamp(15),
    }
    return {"response_id": next(_id_counter), **metadata, "topic": topic, "hits": hits}


def make_video_detail(run_id, video_id, fetched_at=None, **fields) -> dict:
    metadata = {
        "detail_id": next(_id_counter),
        "run_id": run_id,
        "fetched_at": fetched_at or march_timestamp(15),
    }
    return {**metadata, **make_video(video_id, **fields)}


def make_video_document(topic: str, day: int, **view_counts: int) -> str:
    items = [
        {"id": video_id, "statistics": {"viewCount": str(n), "likeCount": "1"}}
        for video_id, n in view_counts.items()
    ]
    return json.dumps(
        {
            "topic": topic,
            "run_timestamp_utc": march_timestamp(day).isoformat(),
            "items": items,
        },
        indent=2,
    )


def make_small_landing_zone() -> dict[str, str]:
    """Return landing zone files with three video-days, one article, one persona and one deliberately truncated file."""
    return {
        "raw/youtube/a/tea.json": make_video_document("tea", 14, v1=100, v2=50),
        "raw/youtube/b/oak.json": make_video_document("oak", 15, v1=200),
        "raw/youtube/b/cut off.json": '{"items": [',
        "raw/news/news.json": json.dumps({"articles": [{"title": "Tea under an oak"}]}),
        "input/user_profiles.csv": ",".join(PROFILE_FIELDS)
        + "\n1,Reader,oa,tea,10,relax\n",
    }
