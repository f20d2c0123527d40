"""End-to-end CLI tests that invoke each step as a scheduler would."""

import pytest

from tests.builders import (
    article,
    write_feed_file,
    make_video_detail,
    make_profile,
    make_video_record,
    make_search_response,
    make_small_landing_zone,
    write_feeds,
    write_tree,
)
from tests.support import rows
from trendmart.cli import main


def test_pipeline_runs_from_landing_zone_to_report(spark, tmp_path, capsys):
    write_tree(tmp_path / "landing", make_small_landing_zone())

    def run_cli(*args: str, dirs: str) -> int:
        path_options = [f"--{name}={tmp_path / name}" for name in dirs.split()]
        return main([*args, *path_options, "--as-of=2026-03-15T20:00"])

    assert run_cli("load", dirs="processed warehouse reports") == 1
    assert "lacks the tables" in capsys.readouterr().err
    assert run_cli("archive", "--zone=raw", dirs="landing archive") == 0
    assert "Stored 4 files" in capsys.readouterr().out
    assert run_cli("compact", dirs="landing compacted") == 0
    assert run_cli("build", dirs="landing compacted processed quarantine") == 0
    assert run_cli("validate", dirs="landing processed reports") == 0
    assert run_cli("load", dirs="processed warehouse reports") == 0
    assert run_cli("report", "trending_topics_today", dirs="warehouse save") == 0
    assert rows(
        spark.read.parquet(str(tmp_path / "save")), "topic_name", "news_article_count"
    ) == [("oak", 1)]
    assert (
        run_cli(
            "sql", "SELECT sum(view_count) + 1000 FROM vw_top_videos", dirs="warehouse"
        )
        == 0
    )
    assert "1350" in capsys.readouterr().out
    assert run_cli("share", "--database=mart", dirs="warehouse") == 0
    assert spark.table("mart.dim_video").count() == 2


def test_named_query_respects_as_of_timestamp(spark, tmp_path, capsys):
    data_dir = write_feeds(
        tmp_path,
        video_records=[
            make_video_record("a", topic="oak", day=3),
            make_video_record("b", topic="elm"),
        ],
    )
    assert (
        main(
            [
                "query",
                "trending_topics_today",
                "--data",
                data_dir,
                "--as-of",
                "2026-03-04T01:00+02:00",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "oak" in stdout and "elm" not in stdout
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", data_dir])


@pytest.mark.parametrize(
    "command, shown",
    [
        ("land-videos --data {0} --landing {0}/out", "Landed 1 documents"),
        (
            "land-news --data {0} --landing {0}/out --quarantine {0}/refused",
            "Landed 0 documents",
        ),
        (
            "stream-records topic-metrics --inbox {0}/video_records --output {0}/out",
            "tea",
        ),
        ("stream-picks --inbox {0}/video_records --output {0}/out --data {0}", "60.02"),
        (
            "stream-mentions --inbox {0}/news_articles --output {0}/out --data {0}",
            "tea",
        ),
        (
            "stream-searches --inbox {0}/search_responses --detail-inbox {0}/video_details --output {0}/out",
            "clip",
        ),
    ],
)
def test_landing_and_streaming_commands(spark, tmp_path, capsys, command, shown):
    feeds = {
        "video_records": [make_video_record("clip")],
        "news_articles": [article("tea")],
        "search_responses": [make_search_response(1, "tea", ["clip"])],
        "video_details": [make_video_detail(1, "clip")],
    }
    for feed, records in feeds.items():
        write_feed_file(tmp_path / feed, feed, records)
    data_dir = write_feeds(
        tmp_path,
        **feeds,
        user_profiles=[make_profile(1, "tea")],
        tracked_topics=[(1, "tea")],
    )
    assert main([arg.format(data_dir) for arg in command.split()]) == 0
    assert shown in capsys.readouterr().out
