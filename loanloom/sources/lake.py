"""Readers and writers for the lake's unpartitioned Parquet tables and datasets partitioned by ingest date."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanloom.sources import files

DATE_PARTS = ("year", "month", "day")


def with_date_parts(df: DataFrame, date_column: str) -> DataFrame:
    """Add the ``DATE_PARTS`` columns derived from ``date_column``."""
    day = F.col(date_column)
    return df.withColumns(
        {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)}
    )


def write_and_count(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Call ``write`` on ``df`` and return the row count, observed in the same pass."""
    observation = Observation()
    write(df.observe(observation, F.count("*").alias("n_rows")))
    return observation.get["n_rows"]


def overwrite_parquet(
    df: DataFrame, folder: str, rows_per_file: int | None = None
) -> int:
    """Overwrite the Parquet table in ``folder`` and return its row count."""
    options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    n_rows = write_and_count(
        df,
        lambda output_df: output_df.write.options(**options)
        .mode("overwrite")
        .parquet(folder),
    )
    files.mark_complete(df.sparkSession, folder)
    return n_rows


def overwrite_and_read_table(df: DataFrame, parent_dir: str, name: str) -> DataFrame:
    """Overwrite the Parquet table ``name`` in ``parent_dir`` and read it back."""
    overwrite_parquet(df, f"{parent_dir}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{parent_dir}/{name}")


@dataclass(frozen=True)
class DatePartitionedDataset:
    """A Parquet dataset partitioned by ingest year, month and day.

    Each partition is a full snapshot, so readers always select one date. Writes leave other partitions unchanged.
    """

    spark: SparkSession
    path: str

    def _folder(self, day: date) -> str:
        return f"{self.path}/year={day.year}/month={day.month}/day={day.day}"

    def dates(self) -> list[date]:
        """List the dates of fully written partitions in ascending order, without opening any data files."""
        folders = files.list_complete_folders(
            self.spark, self.path, "year=*/month=*/day=*"
        )
        return sorted(
            date(*map(int, re.findall(r"=(\d+)", folder)[-3:])) for folder in folders
        )

    def newest_date(self) -> date:
        dates = self.dates()
        if not dates:
            raise FileNotFoundError(f"{self.path} holds no complete ingest date")
        return dates[-1]

    def read(self, day: date | None = None) -> DataFrame:
        """Read the partition for ``day`` (default: latest), with the year, month and day columns appended."""
        folder = self._folder(day or self.newest_date())
        if not files.is_complete(self.spark, folder):
            raise FileNotFoundError(
                f"{folder} is missing or was not written to the end"
            )
        return self.spark.read.option("basePath", self.path).parquet(folder)

    def replace(
        self, df: DataFrame, day: date, rows_per_file: int | None = None
    ) -> int:
        """Overwrite the partition for ``day``, even if ``df`` is empty, and return the row count."""
        return overwrite_parquet(df.drop(*DATE_PARTS), self._folder(day), rows_per_file)

    def replace_dates(self, df: DataFrame, date_column: str) -> list[date]:
        """Overwrite the partitions for all dates in ``date_column`` in one pass and return those dates.

        Rows are rebalanced by date so that output files target the session's advisory partition size.
        """
        observation = Observation()
        rebalanced_df = with_date_parts(df.hint("rebalance", date_column), date_column)
        observed_df = rebalanced_df.observe(
            observation, F.collect_set(date_column).alias("dates")
        )
        writer = observed_df.drop(date_column).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*DATE_PARTS).parquet(self.path, mode="overwrite")
        written_dates = sorted(observation.get["dates"])
        for day in written_dates:
            files.mark_complete(self.spark, self._folder(day))
        return written_dates

    def append_once(self, df: DataFrame, day: date, batch_id: str) -> None:
        """Append ``df`` to the partition for ``day`` idempotently. Retrying a ``batch_id`` resumes unfinished work.

        The whole batch is first written to a hidden staging folder, then its files are moved one at a time.
        """
        staging_dir = f"{self.path}/_batches/{batch_id}"
        if not files.is_complete(self.spark, staging_dir):
            overwrite_parquet(df, staging_dir)
        files.move_into(
            self.spark,
            files.glob(self.spark, staging_dir, "*.parquet"),
            self._folder(day),
        )
        files.mark_complete(self.spark, self._folder(day))
