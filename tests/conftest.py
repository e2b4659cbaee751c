import os
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from loanloom.operators import skew
from loanloom.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.helpers import write_tables_from_csv_lines, write_csv_files, write_tables

# These settings reduce per-job overhead without affecting query plans.
SMALL_JOBS_SPARK_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-Xms3g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("loanloom-tests", spark_conf | SMALL_JOBS_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def result_of(spark, sample_dir, awkward_dir, empty_dir):
    """Return a cached runner for ``query(spark, data_dir)`` that runs all three datasets concurrently to save time."""

    def run_query(query, path: str) -> DataFrame:
        result_df = query(spark, path)
        result_df.collect()
        return result_df

    @cache
    def run_on_all_datasets(query) -> dict[str, Future]:
        with ThreadPoolExecutor() as pool:
            return {
                path: pool.submit(run_query, query, path)
                for path in (sample_dir, awkward_dir, empty_dir)
            }

    return lambda query, data_dir: run_on_all_datasets(query)[data_dir].result()


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def csv_dir(tmp_path_factory, tiny_dir) -> str:
    """Write the smallest sample delivery as CSV files and return their directory."""
    return write_csv_files(tmp_path_factory.mktemp("delivery"), tiny_dir)


@pytest.fixture(scope="session")
def delivered_dir(tmp_path_factory, tiny_dir) -> str:
    """Write the valid lines of ``csv_dir`` as input tables and return their directory."""
    return write_tables_from_csv_lines(tmp_path_factory.mktemp("delivered"), tiny_dir)


@pytest.fixture
def no_key_is_harmless(monkeypatch) -> None:
    """Set the skew row threshold to zero so frequent keys count as hot keys even in small tables."""
    monkeypatch.setattr(skew, "HARMLESS_ROWS", 0)
