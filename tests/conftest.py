import os
from pathlib import Path

import pytest

from boxmine.session import BROADCAST_BYTES, ROWS_PER_TASK, get_session
from tests.support import awkward
from tests.support.builders import write_dataset
from tests.support.plain_data import ReferenceDataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Test inputs are too small to benefit from large buffers.
            "spark.buffer.pageSize": "2m",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Xmn512m"
            ),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session that forces small inputs through the code paths for large or skewed data.

    It also uses a non-default time zone and ANSI mode, since results must not depend on either.
    """
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "0")
    session.conf.set(ROWS_PER_TASK, "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return ReferenceDataset(
        write_dataset(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return ReferenceDataset(write_dataset(tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="session")
def small_data():
    return ReferenceDataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return ReferenceDataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return ReferenceDataset(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
