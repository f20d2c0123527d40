"""Tests for parsing landed JSON in every supported layout. The malformed documents are synthetic."""

import json
from datetime import date

import pytest
from pyspark.errors import PySparkException

from tests.builders import AS_OF, create_df, march_timestamp
from tests.support import rows
from trendmart.jobs.ingestion import ingest
from trendmart.operators import documents
from trendmart.session import DUPLICATE_KEYS_SETTING, temporary_settings


def files(spark, bodies_by_path: dict[str, str]):
    return create_df(
        spark,
        "landed_files",
        [(path, march_timestamp(15), body) for path, body in bodies_by_path.items()],
    )


def items(spark, payloads: list, *columns: str) -> list[list[tuple]]:
    """Return the given columns of each video document's items, ordered by item position."""
    bodies_by_path = {
        f"raw/youtube/{n:02d}/youtube_old-maps.json": json.dumps(payload)
        for n, payload in enumerate(payloads)
    }
    records_df = documents.extract_records(files(spark, bodies_by_path), AS_OF)
    item_rows = rows(
        documents.select_video_items(records_df), "file_path", "item_pos", *columns
    )
    return [[row[2:] for row in item_rows if row[0] == path] for path in bodies_by_path]


def assert_field_values(spark, column: str, cases: list[tuple[dict, object]]):
    (actual,) = items(spark, [[{"id": "v", **item} for item, _ in cases]], column)
    assert [value for (value,) in actual] == [expected for _, expected in cases]


def test_classifies_feed_by_file_path(spark):
    expected = {
        "raw/youtube/a/b/x.json": (True, False),
        "raw/old/my youtube.json": (True, False),
        "input/youtube news.json": (True, True),
        "raw/news/x.json": (False, True),
        "raw/old/YOUTUBE.json": (False, False),
        "input/youtube/x.json": (False, False),
        "raw/youtube/x.json.tmp": (False, False),
        "attic/youtube.json": (False, False),
    }
    classified_df = documents.classify_files(
        files(spark, dict.fromkeys(expected, "{}"))
    )
    assert {
        row[0]: row[1:]
        for row in rows(classified_df, "file_path", "is_video", "is_news")
    } == expected


def test_file_is_corrupt_unless_it_holds_one_complete_json_value(spark):
    malformed_bodies = [
        "",
        " ",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        "1, 2",
        "[1]]",
        "{'a': 1}",
        '{"a": NaN}',
        "<html>",
    ]
    malformed_bodies += ['"a", "b": 1', '1], "b": [2', '["' + "x" * 21_000_000]
    expected = dict.fromkeys(malformed_bodies, ("corrupt", None, False)) | {
        '\n {"a": 1, "a": 2}\n': ("ok", "object", False),
        "[]": ("ok", "array", False),
        "null": ("ok", "scalar", False),
        '"{}"': ("ok", "scalar", False),
        '{"articles": null}': ("ok", "object", True),
        '{"articles": [], "data": null}': ("ok", "object", False),
    }
    bodies_by_path = {f"raw/youtube/{n}.json": body for n, body in enumerate(expected)}
    actual = rows(
        documents.classify_files(files(spark, bodies_by_path)),
        "file_path",
        "status",
        "root_type",
        "is_foreign",
    )
    assert {bodies_by_path[row[0]]: row[1:] for row in actual} == expected


@pytest.mark.parametrize(
    "body",
    [json.dumps(["x" * 21_000_000]), "[" * 2_000 + "]" * 2_000],
    ids=["long", "deep"],
)
def test_valid_json_exceeding_parser_limits_raises_with_file_path(spark, body):
    with pytest.raises(PySparkException, match="raw/news/huge.json is valid JSON"):
        documents.classify_files(files(spark, {"raw/news/huge.json": body})).collect()


def test_ingest_keeps_last_duplicate_key_and_preserves_session_config(spark, tmp_path):
    landed_df = files(spark, {"raw/youtube/a.json": '{"id": "first", "id": "last"}'})
    with temporary_settings(spark, {DUPLICATE_KEYS_SETTING: "false"}):
        assert rows(
            ingest(landed_df, AS_OF, str(tmp_path)).observations, "video_id"
        ) == [("last",)]
        assert spark.conf.get(DUPLICATE_KEYS_SETTING) == "false"


def test_extracts_items_from_each_payload_layout(spark):
    a, b = {"id": "a"}, {"id": "b"}
    cases = [
        ({"items": [3, None, a, [], b, a]}, "aba"),
        ({"items": None, "videos": "x", "results": [b], "data": [a]}, "a"),
        ({"items": [], "videos": [a]}, ""),
        ([a, "x", b], "ab"),
        ({"videoId": "a", "items": [7]}, "a"),
        ({"id": "a", "items": [b]}, "b"),
        ({"id": "a", "articles": []}, ""),
        ({"id": 0}, ""),
        ({"Items": [a]}, ""),
        ("text", ""),
    ]
    actual = items(spark, [payload for payload, _ in cases], "video_id")
    assert ["".join(video_id for (video_id,) in ids) for ids in actual] == [
        ids for _, ids in cases
    ]


def test_items_inherit_topic_and_date(spark):
    late_evening_timestamp = "2026-02-16T23:30:00-02:00"
    payloads = [
        {
            "topic": " tea ",
            "query": "q",
            "run_timestamp_utc": late_evening_timestamp,
            "items": [{}, {"topic": "own"}, {"topic": " "}],
        },
        {
            "topic": "",
            "query": "q",
            "run_timestamp_utc": "",
            "run_timestamp": late_evening_timestamp,
            "items": [{}],
        },
        {
            "run_timestamp_utc": "junk",
            "run_timestamp": late_evening_timestamp,
            "items": [{}],
        },
    ]
    local_date = date(2026, 2, 16)
    assert items(spark, payloads, "topic_name", "date_key") == [
        [("tea", local_date), ("own", local_date), ("unknown", local_date)],
        [("q", local_date)],
        [("old maps", AS_OF.date())],
    ]


def test_first_truthy_field_alias_takes_precedence_even_if_invalid(spark):
    cases = [
        (0, 9),
        (0.0, 9),
        (False, 9),
        ([], 9),
        ({}, 9),
        ("", 9),
        (None, 9),
        ("0", 0),
        ("abc", 0),
        ("[]", 0),
    ]
    cases += [
        (True, 1),
        ("true", 0),
        (12.9, 12),
        (1e15, 10**15),
        (-4, -4),
        ([5], 0),
        ({"n": 5}, 0),
    ]
    assert_field_values(
        spark,
        "view_count",
        [
            ({"view_count": value, "statistics": {"viewCount": "9"}}, n)
            for value, n in cases
        ],
    )


def test_extracts_video_id(spark):
    cases = [
        ({"videoId": " a "}, "a"),
        ({"kind": "x"}, ""),
        ({"videoId": 0}, ""),
        ({}, "v"),
        (7, "7"),
        ("{}", "{}"),
    ]
    assert_field_values(
        spark,
        "video_id",
        [({"video_id": value}, expected) for value, expected in cases],
    )


def test_non_string_values_in_text_fields_are_serialized_as_json(spark):
    titles = [(2048, "2048"), (True, "true"), (["a", 1], '["a",1]'), (" ", " ")]
    cases = [({"title": value}, expected) for value, expected in titles]
    assert_field_values(
        spark,
        "video_title",
        [*cases, ({"snippet": "text", "Title": "x"}, "Untitled video")],
    )


def test_duration_seconds_takes_precedence_over_iso_duration(spark):
    cases = [(90, 90), ("90.5", 90), (-5, -5), (0, 60), ("junk", 60), (2**31, 60)]
    assert_field_values(
        spark,
        "duration_seconds",
        [({"duration_seconds": value, "duration": "PT1M"}, n) for value, n in cases],
    )


def test_extracts_articles_from_news_files(spark):
    bodies_by_path = {
        "raw/news/a.json": '{"status": "error", "articles": [1, {"title": "x", "title": "É", "content": 5}, {}]}',
        "raw/news/b.json": '[{"description": "D", "title": null}]',
        "raw/news/c.json": '{"articles": {"title": "no list"}}',
        "raw/youtube/d.json": '[{"title": "a video"}]',
    }
    assert rows(
        documents.select_articles(
            documents.extract_records(files(spark, bodies_by_path), AS_OF)
        )
    ) == [
        ("raw/news/a.json", 0, "É", "", "5", "é  5"),
        ("raw/news/a.json", 1, "", "", "", "  "),
        ("raw/news/b.json", 0, "", "D", "", " d "),
    ]
