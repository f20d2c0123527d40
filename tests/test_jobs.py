"""Tests for batch job outputs and their behavior on reruns, rejected input and interruptions."""

import hashlib
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_json

from tests.builders import (
    AS_OF,
    make_video_detail,
    create_df,
    march_timestamp,
    observe,
    make_profile,
    read_tree,
    make_video_record,
    make_search_response,
    make_small_landing_zone,
    make_video_document,
    write_tree,
)
from tests.support import assert_tables_equal, rows
from trendmart.jobs import archive, ingestion, landing, maintenance
from trendmart.jobs.compaction import CompactedZone
from trendmart.jobs.stable_keys import StableKeys
from trendmart.operators.documents import (
    extract_records,
    is_document,
    select_skipped_files,
)
from trendmart.queries.warehouse import archive_processed_zone
from trendmart.schemas import DIM_CHANNEL, STAR_TABLES
from trendmart.sources.feeds import read_feed
from trendmart.sources.files import list_files
from trendmart.sources.versions import VersionedTable


def ingest_folder(spark, root, tmp_path):
    return ingestion.ingest(
        ingestion.read_landing_zone(spark, root), AS_OF, str(tmp_path / "quarantine")
    )


def read_archived_objects(root) -> dict[str, bytes]:
    return {
        path: content
        for path, content in read_tree(root).items()
        if archive.MANIFEST not in path
    }


def test_file_deleted_after_listing_is_reported_and_skipped(spark, tmp_path):
    root = write_tree(tmp_path / "landing", make_small_landing_zone())
    quarantine_path = str(tmp_path / "quarantine")
    listing = list_files(spark, root)
    (tmp_path / "landing/raw/youtube/a/tea.json").unlink()
    ingested = ingestion.ingest(
        ingestion.read_landing_zone(spark, root, listing), AS_OF, quarantine_path
    )
    assert ingested.report_losses() == (1, 1, 0) and ingested.observations.count() == 1
    assert rows(VersionedTable(spark, quarantine_path).read())[0] == (
        "raw/youtube/a/tea.json",
        "missing",
        None,
    )
    assert (
        archive.archive_raw(
            spark, root, str(tmp_path / "archive"), listing=listing
        ).count()
        == 3
    )


def test_archive_raw_copies_only_changed_files(spark, tmp_path):
    root = write_tree(tmp_path / "landing", make_small_landing_zone())
    archive_dir = tmp_path / "archive"
    initial_manifest = rows(archive.archive_raw(spark, root, str(archive_dir)))
    mtimes = {
        path: (archive_dir / path).stat().st_mtime_ns
        for path in read_archived_objects(archive_dir)
    }
    assert rows(archive.archive_raw(spark, root, str(archive_dir))) == initial_manifest

    write_tree(
        tmp_path / "landing",
        {
            "raw/youtube/b/oak.json": make_video_document("oak", 15, v1=999),
            "raw/new": "x",
        },
    )
    checksums = rows(
        archive.archive_raw(spark, root, str(archive_dir)), "object_key", "sha256"
    )
    source_files = read_tree(tmp_path / "landing/raw")
    assert read_archived_objects(archive_dir) == source_files
    assert dict(checksums) == {
        path: hashlib.sha256(content).hexdigest()
        for path, content in source_files.items()
    }
    rewritten_paths = [
        path
        for path, mtime in mtimes.items()
        if (archive_dir / path).stat().st_mtime_ns != mtime
    ]
    assert rewritten_paths == ["youtube/b/oak.json"]


def test_ingestion_reports_and_quarantines_skipped_input(spark, tmp_path):
    root = write_tree(
        tmp_path / "landing",
        make_small_landing_zone() | {"raw/youtube/no id.json": '[{}, {"id": " "}]'},
    )
    ingested = ingest_folder(spark, root, tmp_path)
    assert ingested.report_losses() == (1, 0, 2)
    assert ingested.observations.count() == 3
    quarantined_df = VersionedTable(spark, str(tmp_path / "quarantine")).read()
    assert rows(quarantined_df) == [
        ("raw/youtube/b/cut off.json", "not JSON", '{"items": [')
    ]


def test_video_search_rerun_overwrites_only_its_own_document(spark, tmp_path):
    root = str(tmp_path / "landing")

    def land_searches(run_id, *searches):
        details_df = create_df(
            spark,
            "video_details",
            [make_video_detail(run_id, video_id, views=run_id) for video_id in "ab"],
        )
        landing.land_video_searches(
            create_df(spark, "search_responses", list(searches)), details_df, root
        )

    land_searches(
        1,
        make_search_response(1, "c++", ["a"]),
        make_search_response(1, "c#", ["b", "gone", "a"]),
        make_search_response(1, "c++", [], collector_id=2),
    )
    land_searches(2, make_search_response(2, " c++", ["b"], march_timestamp(15, 18)))
    landed_searches = rows(
        landing.read_landed_searches(spark, root),
        "collector_id",
        "topic",
        "slug",
        "video_ids",
    )
    assert landed_searches == [
        (1, "c#", "c", "b,a"),
        (1, "c++", "c", "b"),
        (2, "c++", "c", ""),
    ]
    observations_df = ingest_folder(spark, root, tmp_path).observations
    assert rows(
        observations_df,
        "topic_name",
        "video_title",
        "view_count",
        "duration_seconds",
        "channel_title",
    ) == [
        ("c#", "About a", 1, 300, "C"),
        ("c#", "About b", 1, 300, "C"),
        ("c++", "About b", 2, 300, "C"),
    ]


def test_landed_paths_sort_by_date_slug_collector_and_topic(spark, tmp_path):
    ordered_keys = [
        (-(2**63), "c"),
        (-10, "c"),
        (-9, "c"),
        (2, "C"),
        (2, "c"),
        (2, "c#"),
        (2, "c++"),
        (10, "C"),
        (1, "c-"),
    ]
    searches = [
        make_search_response(1, topic, [f"v{n}"], collector_id=collector)
        for n, (collector, topic) in enumerate(ordered_keys)
    ]
    details_df = create_df(
        spark,
        "video_details",
        [make_video_detail(1, f"v{n}") for n in range(len(ordered_keys))],
    )
    landing.land_video_searches(
        create_df(spark, "search_responses", searches), details_df, str(tmp_path)
    )
    observations = (
        ingest_folder(spark, str(tmp_path), tmp_path)
        .observations.orderBy("source_order")
        .collect()
    )
    assert [row.video_id for row in observations] == [
        f"v{n}" for n in range(len(ordered_keys))
    ]
    assert rows(
        landing.read_landed_searches(spark, str(tmp_path)), "collector_id", "topic"
    ) == sorted(ordered_keys)


def test_rejected_news_response_overwrites_nothing_and_is_recorded_once(
    spark, tmp_path
):
    root = str(tmp_path / "landing")
    rejects_table = VersionedTable(spark, str(tmp_path / "refusals"))
    for response_id, status in [(1, "ok"), (2, "ok"), (3, "OK"), (3, "OK")]:
        response = (
            response_id,
            1,
            march_timestamp(15, response_id),
            "q",
            status,
            "why",
            9,
            [{"title": f"t{response_id}"}, None],
        )
        landing.land_news_responses(
            create_df(spark, "news_responses", [response]), root, rejects_table
        )
    assert rows(
        landing.summarize_landed_news(spark, root, rejects_table),
        "article_count",
        "refused_count",
    ) == [(2, 1)]
    assert rows(rejects_table.read(), "response_id", "status", "message") == [
        (3, "OK", "why")
    ]
    assert rows(ingest_folder(spark, root, tmp_path).articles, "title") == [("t2",)]


def test_compaction_preserves_records(spark, odd_dir, tmp_path):
    files_df = read_feed(spark, odd_dir, "landed_files")
    zone = CompactedZone(spark, str(tmp_path))
    zone.compact(files_df)
    zone.compact(files_df.filter(col("landed_at") >= march_timestamp(15, 0)))
    original_df = extract_records(files_df.filter(is_document()), AS_OF)
    compacted_df = extract_records(zone.files(), AS_OF)
    valid_df = original_df.filter("status = 'ok'")
    assert_tables_equal(
        *(
            df.withColumn("article", to_json("article"))
            for df in (compacted_df, valid_df)
        )
    )
    assert_tables_equal(
        zone.skipped_files().drop("landed_at"), select_skipped_files(original_df)
    )
    lines = [
        line
        for path in tmp_path.rglob("part-*")
        for line in path.read_bytes().splitlines()
    ]
    assert all("file_path" in json.loads(line) for line in lines)


def test_compaction_deduplicates_files_redelivered_on_another_date(spark, tmp_path):
    zone = CompactedZone(spark, str(tmp_path))
    initial_files = [
        ("raw/news/a.json", march_timestamp(1), "[1]"),
        ("raw/news/b.json", march_timestamp(2), "{"),
    ]
    initial_files.append(("raw/news/c.json", march_timestamp(2), "3"))
    redelivered_files = [
        ("raw/news/a.json", march_timestamp(3), "[2]"),
        ("raw/news/b.json", march_timestamp(3), "{}"),
    ]
    for files in (initial_files, redelivered_files):
        zone.compact(create_df(spark, "landed_files", files))
    assert (
        rows(zone.files()) == [*redelivered_files, initial_files[2]]
        and zone.skipped_files().isEmpty()
    )


def test_surrogate_keys_are_stable_across_failures_reruns_and_new_batches(
    spark, tmp_path, monkeypatch
):
    key_store = StableKeys(spark, str(tmp_path))
    original_append = VersionedTable.append
    first_df = observe(spark, [make_video_record("m"), make_video_record("Z")])
    second_df = observe(
        spark, [make_video_record("m"), make_video_record("a", topic="elm")]
    )
    key_store.add_batch(first_df, march_timestamp(2).date())
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            VersionedTable, "append", lambda *args: original_append(*args) or 1 / 0
        )
        key_store.add_batch(second_df, march_timestamp(9).date())
    for batch_df, day in ((second_df, 9), (first_df, 2)):
        key_store.add_batch(batch_df, march_timestamp(day).date())
    assert rows(key_store.keys().withColumn("first_batch", F.day("first_batch"))) == [
        ("channel", "c", 1, 2),
        *[("topic", "elm", 2, 9), ("topic", "tea", 1, 2)],
        *[("video", "Z", 1, 2), ("video", "a", 3, 9), ("video", "m", 2, 2)],
    ]


def test_upsert_keeps_highest_ranked_row_and_is_idempotent(spark, tmp_path):
    table = maintenance.get_date_partitioned_table(spark, str(tmp_path))
    lower_id_record = make_video_record("tie", 5)
    first_df = observe(
        spark,
        [
            make_video_record("old", day=1),
            make_video_record("up", 5),
            make_video_record("down", 5),
            make_video_record("tie", 5),
        ],
    )
    second_df = observe(
        spark,
        [
            make_video_record("up", 6),
            make_video_record("down", 4),
            lower_id_record,
            make_video_record("new"),
        ],
    )
    maintenance.upsert_batch(table, first_df, march_timestamp(2).date())
    unchanged_files = table.read([march_timestamp(1).date()]).inputFiles()
    maintenance.upsert_batch(table, second_df, march_timestamp(9).date())
    batch_days_df = table.read().select(
        "video_id", F.day("first_batch"), F.day("changed_batch")
    )
    assert rows(batch_days_df) == [
        ("down", 2, 2),
        ("new", 9, 9),
        ("old", 2, 2),
        ("tie", 2, 9),
        ("up", 2, 9),
    ]
    assert table.read([march_timestamp(1).date()]).inputFiles() == unchanged_files

    merged_rows = rows(table.read())
    for batch_df, day in ((first_df, 2), (second_df, 9)):
        maintenance.upsert_batch(table, batch_df, march_timestamp(day).date())
    assert rows(table.read()) == merged_rows


def test_backfill_rewrites_only_partitions_with_late_records(spark, tmp_path):
    table = maintenance.get_date_partitioned_table(spark, str(tmp_path))
    records = [make_video_record("a", 1, day=1), make_video_record("a", 2, day=2)]
    records += [
        make_video_record("a", 7, day=2, landed=5),
        make_video_record("b", day=3, landed=4),
    ]
    on_time_df, late_df = maintenance.split_by_lateness(observe(spark, records))
    maintenance.merge_video_days(table, on_time_df)
    unchanged_files = table.read([march_timestamp(1).date()]).inputFiles()
    report = [row[1:] for row in rows(maintenance.backfill(table, late_df))]
    assert report == [
        (0, 1, 1, 1, 1, False),
        (1, 1, 2, 1, 7, True),
        (1, 0, 0, 1, 100, True),
    ]
    backfilled_rows = rows(table.read())
    maintenance.backfill(table, late_df)
    assert rows(table.read()) == backfilled_rows
    assert table.read([march_timestamp(1).date()]).inputFiles() == unchanged_files


def test_merge_profile_delivery_is_idempotent(spark, tmp_path):
    profiles_table = VersionedTable(spark, str(tmp_path / "profiles"))
    quarantine_table = VersionedTable(spark, str(tmp_path / "rejects"))
    deliveries = {
        "one": [
            make_profile(7, "newest", updated_at=march_timestamp(9)),
            make_profile("junk", minutes=-1),
        ],
        "two": [
            make_profile(" 7 ", "older", updated_at=march_timestamp(2)),
            make_profile("7.0"),
            make_profile(7, minutes=-5, updated_at=march_timestamp(15)),
        ],
    }
    for name in ("one", "two", "one"):
        delivery_df = create_df(spark, "audience_profiles", deliveries[name])
        maintenance.merge_profile_delivery(
            profiles_table, quarantine_table, delivery_df, name
        )
    assert rows(
        profiles_table.read(), "profile_id", "preferred_topics", "version_count"
    ) == [(7, "newest", 3)]
    assert rows(quarantine_table.read(), "profile_id", "reasons") == [
        ("7", "negative_minutes"),
        ("junk", "unusable_profile_id,negative_minutes"),
    ]


def test_every_observation_is_kept_or_quarantined(spark, tmp_path):
    valid_table = VersionedTable(spark, str(tmp_path / "kept"))
    quarantine_table = VersionedTable(spark, str(tmp_path / "quarantine"))
    top_ranked_record = make_video_record("b", 9, likes=-1, comments=-1)
    records = [
        make_video_record("a", -1),
        make_video_record("a", 3),
        make_video_record("b", 4),
        top_ranked_record,
        top_ranked_record,
    ]
    maintenance.quarantine_negative_counters(
        observe(spark, records), valid_table, quarantine_table
    )
    assert rows(valid_table.read(), "view_count") == [(3,), (4,)]
    assert rows(quarantine_table.read(), "video_id", "bad_columns", "reaches_fact") == [
        ("a", "view_count", False),
        ("b", "like_count,comment_count", True),
    ]
