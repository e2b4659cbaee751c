"""Test that rewriting date partitions never drops or duplicates rows, even when interrupted."""

import math
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from loanloom.cli import main
from loanloom.jobs import maintenance
from loanloom.sources.lake import DATE_PARTS, DatePartitionedDataset
from tests.helpers import assert_same_rows, stopping, table

DAY, NEXT_DAY = date(2026, 1, 5), date(2026, 1, 6)


def _get_file_row_counts(dataset_dir: str, day: date) -> list[int]:
    return [
        pq.read_metadata(file).num_rows
        for file in Path(dataset_dir).glob(f"*/*/day={day.day}/*.parquet")
    ]


@pytest.mark.parametrize(("rows_per_file", "most_files"), [(1000, 3), (30, 14)])
def test_compaction_recovers_partial_write_and_respects_file_limits(
    spark, tmp_path, rows_per_file, most_files
):
    dataset = DatePartitionedDataset(spark, f"{tmp_path}/numbers")
    df = spark.range(0, 200, numPartitions=20).selectExpr("greatest(id, 120) AS id")
    dataset.replace(df, DAY)
    dataset.replace(spark.range(0, 5, numPartitions=1), NEXT_DAY)
    next_day_files = dataset.read(NEXT_DAY).inputFiles()

    with stopping(
        DatePartitionedDataset, "replace", lambda instance, *_: instance == dataset
    ):
        maintenance.compact(dataset, 3, rows_per_file)
    dataset.replace(df.limit(1), DAY)
    for _ in range(2):
        main(
            [
                "compact",
                "--dataset-dir",
                dataset.path,
                "--files-per-date=3",
                f"--rows-per-file={rows_per_file}",
            ]
        )
        row_counts = _get_file_row_counts(dataset.path, DAY)
        assert (
            len(row_counts) <= most_files
            and 0 < min(row_counts) <= max(row_counts) <= rows_per_file
        )
        assert_same_rows(dataset.read(DAY).drop(*DATE_PARTS), df)
    assert dataset.read(NEXT_DAY).inputFiles() == next_day_files
