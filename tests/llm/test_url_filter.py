"""Tests for rule-based and model-based URL filtering. All URLs are synthetic."""

import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from tests.builders import create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.support import rows
from trendmart.llm.url_filter import (
    RULE_SCHEMA,
    UrlModel,
    classify_urls,
    train_url_model,
)
from trendmart.session import temporary_settings

LABELLED_SCHEMA = "url string, verdict string"
BLOCK_ALL_MODEL = UrlModel(None, 1.0)


def run_url_filter(spark, urls, rules=(), model=BLOCK_ALL_MODEL):
    pages_df = create_df(spark, "page_id bigint, url string", list(enumerate(urls)))
    return classify_urls(
        with_conflicting_columns(pages_df),
        create_df(spark, RULE_SCHEMA, list(rules)),
        model,
    )


def test_parses_host_and_path(spark):
    expected = {
        "HTTP://Me@WWW.Ä.Example:80/A/b?c/d#e": ("me@www.Ä.example:80", "/A/b"),
        "x://a.test?next=y://b.test/p": ("a.test", ""),
        "a#b://c#/d": ("c", ""),
        ":///only\npath": ("", "/only\npath"),
        "a.test/no-scheme": ("", ""),
        "": ("", ""),
        None: ("", ""),
    }
    classified_df = run_url_filter(spark, expected)
    assert [row[1:] for row in rows(classified_df, "page_id", "host", "path")] == list(
        expected.values()
    )
    assert get_preserved_columns(classified_df) == set(CONFLICTING_COLUMN_NAMES) - {
        "host"
    }


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_longest_matching_rule_overrides_model(spark, broadcast_limit):
    rules = [
        ("allow", "test", "/"),
        ("block", "A.test", "/en/"),
        ("allow", "www.a.test", "/en/"),
    ]
    rules += [
        ("allow", "tie.test", None),
        ("block", "tie.test", ""),
        ("maybe", "b.test", "/"),
        ("allow", None, "/"),
    ]
    expected = [
        ("https://a.test/en/1", "a.test/en/", "block"),
        ("https://a.test/en/1", "a.test/en/", "block"),
        ("https://x.y.www.a.test/en/", "www.a.test/en/", "allow"),
        ("https://aa.test/en/", "test/", "allow"),
        ("https://a.test/EN/", "test/", "allow"),
        ("https://b.test/", "test/", "allow"),
        ("https://tie.test", "tie.test", "block"),
        ("https://a.test", None, "block"),
        ("https://" + "x." * 50_000 + "test/", "test/", "allow"),
        (None, None, "block"),
    ]
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        actual = rows(
            run_url_filter(spark, [url for url, _, _ in expected], rules * 2),
            "page_id",
            "url",
            "rule",
            "verdict",
        )
    assert [row[1:] for row in actual] == expected


def test_model_classifies_unseen_urls_by_host_and_path_substrings(spark):
    def make_labelled_urls(site_id):
        return [
            (f"https://lucky{site_id}casino.test/page/{site_id}", "block"),
            (f"https://town{site_id}.test/cheap-pills/{site_id}", "block"),
            (f"https://town{site_id}.test/page/{site_id}", "allow"),
            (f"https://old{site_id}library.test/maps/{site_id}", "allow"),
        ]

    # Once a session has observed metrics, it can no longer be serialized with a model.
    spark.range(1).observe(Observation(), count("*")).collect()
    invalid_rows = [
        (None, "block"),
        ("https://a.test/", None),
        ("https://a.test/", "maybe"),
    ]
    model = train_url_model(
        create_df(
            spark,
            LABELLED_SCHEMA,
            [row for site_id in range(30) for row in make_labelled_urls(site_id)]
            + invalid_rows,
        )
    )
    unseen_rows = [
        *make_labelled_urls(977),
        ("http://m.bigcasino.invalid/page/1", "block"),
    ]
    unseen_rows.append(("x://town.test/page/" + "1" * 99_999, "allow"))
    assert rows(
        run_url_filter(spark, [url for url, _ in unseen_rows], model=model),
        "url",
        "verdict",
    ) == sorted(unseen_rows)
    assert run_url_filter(spark, [], model=model).count() == 0


@pytest.mark.parametrize(
    "labelled, verdict", [([], "allow"), ([("x://a", "block")], "block")]
)
def test_model_handles_empty_or_single_class_training_data(spark, labelled, verdict):
    model = train_url_model(create_df(spark, LABELLED_SCHEMA, labelled))
    assert rows(run_url_filter(spark, ["https://b.test/"], model=model), "verdict") == [
        (verdict,)
    ]
