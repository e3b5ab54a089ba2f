import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.rough_extract import DirtyDataGenerator, write_extract
from tillmere import Lake

pytest.register_assert_rewrite("tests.duck")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        # Use a time zone with daylight saving to verify that results do not depend on a UTC session.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "6g")
        # Tests run a lot of code on few rows, so the optimising JIT compiler only adds overhead.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("rough"), **DirtyDataGenerator(1).tables()
    )


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake.under(str(tmp_path / "the lake"))
