"""Validate parsing of uploaded profile files against Python's ``csv`` module."""

import csv
import io
import re

import pytest

from tests.builders import (
    create_df,
    march_timestamp,
    make_profile,
    write_feeds,
    write_tree,
)
from tests.odd_feeds import TEXTS
from tests.support import rows
from trendmart.jobs.ingestion import (
    PERSONA_FILE,
    read_personas,
    read_profile_uploads,
    restore_landing_zone,
)
from trendmart.operators.profiles import PROFILE_FIELDS
from trendmart.queries.cleaning import check_profile_headers, read_profile_files
from trendmart.sources.feeds import read_feed
from trendmart.sources.versions import VersionedTable

HEADER = ",".join(PROFILE_FIELDS)
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Synthetic uploads, several of them intentionally malformed.
EDGE_CASE_CSV_BODIES = [
    "",
    "\n\r\n",
    HEADER,
    f'{BOM}\r\n{HEADER}\r\n\r\n1,"a\r\n\r\nb","x, ""y""",,-5,\r\n7\r\n \n,,,,,\n""\n',
    f'note,{",".join(reversed(PROFILE_FIELDS))},,note\nn,goal,12.5,tea,5" disk,"a"b,3,,,surplus',
    HEADER.replace("persona", "Persona").replace("interests", " interests")
    + "\n1,a,b,c,2,d\n",
    f'{HEADER}\n1,"{'long ""field"", ' * 5_000}",,,,\n2,"never closed\n3',
]


def parse_int_or_zero(text):
    return (
        int(float(text))
        if re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text)
        else 0
    )


def reference_parse_csv(body):
    reader = csv.reader(io.StringIO(body.removeprefix(BOM), newline=""))
    header, *records = [record for record in reader if record] or [[]]
    return header, records


@pytest.fixture(params=["given", "odd"])
def uploads(request, data_dir, tmp_path):
    if request.param == "given":
        return data_dir
    return write_feeds(
        tmp_path,
        profile_files=[
            (f"_{n}/p.csv", march_timestamp(1), body)
            for n, body in enumerate(EDGE_CASE_CSV_BODIES)
        ],
    )


def test_header_validation_matches_reference_parser(spark, uploads):
    expected = []
    for path, body in rows(
        read_feed(spark, uploads, "profile_files"), "file_path", "body"
    ):
        columns = set(reference_parse_csv(body)[0])
        required = set(PROFILE_FIELDS)
        missing = sorted(required - columns)
        extra = sorted(columns - required)
        expected.append((path, not missing, ",".join(missing), ",".join(extra)))
    assert rows(check_profile_headers(spark, uploads)) == expected


def test_records_match_reference_parser(spark, uploads):
    expected = []
    for path, body in rows(
        read_feed(spark, uploads, "profile_files"), "file_path", "body"
    ):
        header, records = reference_parse_csv(body)
        for record_no, record in enumerate(
            records if set(PROFILE_FIELDS) <= set(header) else [], start=1
        ):
            profile_id, *text_fields, minutes, goal = (
                dict(zip(header, record)).get(name, "") for name in PROFILE_FIELDS
            )
            expected.append(
                (
                    path,
                    record_no,
                    parse_int_or_zero(profile_id),
                    *text_fields,
                    parse_int_or_zero(minutes),
                    goal,
                )
            )
    assert expected
    assert rows(read_profile_files(spark, uploads)) == expected


def test_rejected_uploads_are_reported_with_missing_columns(spark, tmp_path):
    files = {
        "good.csv": f"{HEADER}\n1",
        "bad.csv": "profile_id,interests,preferred_topics\n2",
    }
    root = write_tree(tmp_path / "in", files)
    assert rows(
        read_profile_uploads(spark, root, str(tmp_path / "refused")), "profile_id"
    ) == [(1,)]
    rejected_df = VersionedTable(spark, str(tmp_path / "refused")).read()
    assert rows(rejected_df) == [
        ("bad.csv", "available_time_minutes,business_goal,persona")
    ]


def test_persona_file_round_trip_preserves_text_and_order(spark, tmp_path):
    personas = [
        make_profile(profile_id, persona=text) for profile_id, text in enumerate(TEXTS)
    ]
    restore_landing_zone(
        create_df(spark, "landed_files", []),
        str(tmp_path),
        create_df(spark, "user_profiles", personas[::-1]),
    )
    personas_df = read_personas(spark, str(tmp_path / PERSONA_FILE))
    assert rows(personas_df, "line_no", "persona") == [
        (line_no, text or "") for line_no, text in enumerate(TEXTS, start=1)
    ]
