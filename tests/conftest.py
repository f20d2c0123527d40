import os

import pytest

from tests.builders import article, make_profile, make_video_record, write_feeds
from tests.odd_feeds import generate_edge_case_feeds
from trendmart.queries import inputs
from trendmart.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared Spark session. Uses a non-UTC time zone because results must not depend on the session time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_feeds(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_feeds(seed=2)
    )


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def small_tables(spark, tmp_path_factory):
    """A valid star schema with three video-days and one persona."""
    records = [
        make_video_record("a", day=14),
        make_video_record("a", 200),
        make_video_record("b", topic="oak", likes=3),
    ]
    feeds = {
        "video_records": records,
        "news_articles": [article("tea")],
        "user_profiles": [make_profile(1, "tea")],
    }
    return inputs.load_star_schema(
        spark, write_feeds(tmp_path_factory.mktemp("small"), **feeds)
    ).tables()
