from __future__ import annotations

import os
from pathlib import Path

import pytest

from fareloom.operators import joins, keysets
from fareloom.session import SHARED_DIR_CONFIG_KEY, get_session
from fareloom.sources import tables
from tests.messy import generate_messy_tables
from tests.support import write_raw_files, setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving time, to expose time zone dependencies."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.log.level": "ERROR",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        SHARED_DIR_CONFIG_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    return get_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_raw_files(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_raw_files(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data code paths by disabling broadcast joins and lowering the compaction threshold."""
    monkeypatch.setattr(joins, "BROADCAST_FILE_BYTES", 0)
    monkeypatch.setattr(keysets, "BROADCAST_KEYS", 0)
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
