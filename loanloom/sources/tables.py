"""Readers for the input tables of the built-in queries.

A data directory stores each table as ``<name>.parquet``, either a single file or a folder of files. The Bronze layer
can also be used as a data directory, providing the seven source tables for its latest ingest date.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from loanloom.schemas import APPLICATION_SOURCE, SOURCES, TABLES
from loanloom.sources import files
from loanloom.sources.lake import DatePartitionedDataset


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared columns."""
    path = table_path(data_dir, name)
    dataset_path = f"{data_dir}/{name}"
    if (
        name in SOURCES
        and not files.exists(spark, path)
        and files.exists(spark, dataset_path)
    ):
        # Use the applications' latest date for all sources, so a missing partition fails rather than reading stale data.
        day = DatePartitionedDataset(
            spark, f"{data_dir}/{APPLICATION_SOURCE}"
        ).newest_date()
        return (
            DatePartitionedDataset(spark, dataset_path)
            .read(day)
            .select(*TABLES[name].names)
        )
    return spark.read.schema(TABLES[name]).parquet(path)


def read_sources(
    spark: SparkSession, data_dir: str, names: Iterable[str] = tuple(SOURCES)
) -> dict[str, DataFrame]:
    """Read the source tables in ``names`` (default: all seven), keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in names}
