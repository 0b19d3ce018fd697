import os
from pathlib import Path

import pytest

from tests import awkward
from tests.support import write_raw
from wardlens.session import build_session
from wardlens.sources.deliveries import WHOLE_FILE_BYTES_KEY


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
    }
    os.environ.setdefault("SPARK_DRIVER_MEMORY", "6g")
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def split_spark(spark):
    """Return a session with auto-broadcast joins and AQE partition coalescing disabled, to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


@pytest.fixture
def small_blocks(spark):
    """Return a session that splits all but the smallest CSV files into blocks of a few lines."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    session.conf.set(WHOLE_FILE_BYTES_KEY, "3")
    return session


def _get_sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def tiny_dir():
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_raw(
        tmp_path_factory.mktemp("awkward"), **awkward.generate_raw_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_raw(tmp_path_factory.mktemp("empty"))
