import os
from pathlib import Path

import pytest

from paymart.operators.joins import BROADCAST_LIMIT_SETTING
from paymart.session import build_session
from paymart.sources.warehouse import Warehouse
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        cores=4,
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            # The tests run many tiny jobs that are too short to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    """Write a copy of the sf0.001 tables with edge-case rows added and return its directory."""
    return str(odd_tables.write(data_root / "sf0.001", tmp_path_factory.mktemp("odd")))


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.temporary(spark)


@pytest.fixture
def configure(spark):
    """Override Spark config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-data code paths by disabling broadcast joins and shuffle partition coalescing."""
    configure(BROADCAST_LIMIT_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", 7)
