import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.tables import SMALL_LOG, frame, generate_edge_case_tables, write_input_tables
from tidemark.session import MIN_SLICE_ROWS_SETTING, configured, session_builder
from tidemark.sources.inputs import Inputs
from tidemark.sources.schemas import LOG
from tidemark.sources.warehouse import Warehouse, releasing_scratch


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "6g",
        # Disable the optimising JIT compiler: it only adds overhead to thousands of tiny test jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone, so test in one that observes DST.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = session_builder().master("local[*]").config(map=spark_conf).getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    with releasing_scratch(session):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_input_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def odd(spark, odd_folder) -> Inputs:
    return Inputs(spark, odd_folder)


@pytest.fixture
def small_log(spark) -> DataFrame:
    return frame(spark, LOG, SMALL_LOG)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse(spark)


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    """Lower the minimum slice size so that groups of only a few rows are treated as skewed."""
    with configured(spark, {MIN_SLICE_ROWS_SETTING: 3}):
        yield
