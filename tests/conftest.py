from __future__ import annotations

import pytest

from chainring.session import build_session
from tests import shops
from tests.support import FORCE_SHUFFLE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    configure(FORCE_SHUFFLE_CONF)


@pytest.fixture
def tiny_shop(tmp_path):
    """Nine CSV extracts small enough to compute the expected results by hand."""
    return shops.write_tiny_shop(tmp_path / "extracts")


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory):
    """Snapshots with many nulls, duplicates, ties, orphaned foreign keys and malformed strings."""
    return shops.write_snapshots(
        tmp_path_factory.mktemp("messy"), shops.generate_dirty_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return shops.write_snapshots(tmp_path_factory.mktemp("empty"), {})
