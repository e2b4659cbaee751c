"""In-place maintenance of date partitions: small-file compaction and erasure of deleted clients.

A partition cannot be overwritten while it is being read, and an interrupted overwrite would lose data. The new
rows are therefore fully staged next to the dataset first, and a later run completes any pending write-back.
No other job may write to these partitions until then.
"""

import logging
import math
import uuid
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.numeric import count_non_null, sum_or_zero
from loanloom.jobs.bronze import bronze_dataset, read_bronze
from loanloom.operators.frames import create_literal_df
from loanloom.plans.erasure import find_ids_to_erase, with_erasure_type
from loanloom.schemas import SOURCES, quoted
from loanloom.session import run_concurrently
from loanloom.sources import files
from loanloom.sources.lake import DATE_PARTS, DatePartitionedDataset

log = logging.getLogger(__name__)

_WRITE_BACK_MARKER = "_WRITTEN_BACK"
_ERASURE_MATCH_TYPES = ("direct", "indirect")


@dataclass(frozen=True)
class ErasureResult:
    """Counts of rows ``removed`` per source and match type, and of rows and values ``kept`` per source and date."""

    removed: Counter
    kept: dict[tuple[str, date], tuple[int, int]]


def _run_staged_rewrite(
    spark: SparkSession,
    staging_root: str,
    stage: Callable[[str], None],
    write_back: Callable[[str], None],
) -> None:
    """Complete any pending rewrites in ``staging_root``, then stage a new one and write it back."""

    def commit(staging_dir: str) -> None:
        write_back(staging_dir)
        files.write_text(spark, f"{staging_dir}/{_WRITE_BACK_MARKER}", "")

    for previous_dir in files.glob(spark, staging_root, "*"):
        if files.is_complete(spark, previous_dir) and not files.exists(
            spark, f"{previous_dir}/{_WRITE_BACK_MARKER}"
        ):
            commit(previous_dir)
        log.warning(
            "A stopped run left a copy in %s, which is no longer needed", previous_dir
        )

    run_dir = f"{staging_root}/{uuid.uuid4().hex}"
    stage(run_dir)
    files.mark_complete(spark, run_dir)
    commit(run_dir)
    file_system, hadoop_path = files.resolve_hadoop_path(spark, run_dir)
    file_system.delete(hadoop_path, True)


def compact(
    dataset: DatePartitionedDataset,
    files_per_date: int = 4,
    rows_per_file: int = 1_000_000,
) -> None:
    """Rewrite date partitions that have too many files or oversized files, leaving the data unchanged.

    A partition may have ``files_per_date`` files or twice the number that ``rows_per_file`` requires, whichever
    is greater. The output is range-partitioned on the leading columns, so readers can skip files by statistics.
    """
    if min(files_per_date, rows_per_file) < 1:
        raise ValueError("both limits must be at least 1")
    spark = dataset.spark

    def get_max_files(n_rows: int) -> int:
        return max(files_per_date, math.ceil(2 * n_rows / rows_per_file))

    def stage_partition(staged: DatePartitionedDataset, day: date) -> None:
        df = dataset.read(day)
        file_counts = df.groupBy("_metadata.file_path").count()
        n_rows, max_file_rows, n_nonempty_files = file_counts.agg(
            sum_or_zero("count"), F.max("count"), F.count("*")
        ).first()
        n_files = len(df.inputFiles())
        log.info("%s of %s: %d rows in %d files", dataset.path, day, n_rows, n_files)
        if n_rows and (
            n_files > min(get_max_files(n_rows), n_nonempty_files)
            or max_file_rows > rows_per_file
        ):
            staged.replace(df, day)

    def write_partition(staged: DatePartitionedDataset, day: date) -> None:
        df = staged.read(day).drop(*DATE_PARTS)
        n_rows = df.count()
        # Each task writes at most one partially filled file.
        n_tasks = get_max_files(n_rows) - n_rows // rows_per_file
        dataset.replace(
            df.repartitionByRange(n_tasks, *map(quoted, df.columns)), day, rows_per_file
        )
        log.info(
            "%s of %s: now %d rows in %d files",
            dataset.path,
            day,
            n_rows,
            len(dataset.read(day).inputFiles()),
        )

    def stage(staging_dir: str) -> None:
        run_concurrently(
            spark,
            [
                partial(
                    stage_partition, DatePartitionedDataset(spark, staging_dir), day
                )
                for day in dataset.dates()
            ],
        )

    def write_back(staging_dir: str) -> None:
        staged = DatePartitionedDataset(spark, staging_dir)
        run_concurrently(
            spark, [partial(write_partition, staged, day) for day in staged.dates()]
        )

    _run_staged_rewrite(
        spark, f"{dataset.path.rstrip('/')}.compacting", stage, write_back
    )


def describe_files(df: DataFrame, key: str) -> DataFrame:
    """Return row, distinct key, non-null value and file counts, and max rows per file, per date of a file scan."""
    non_null_count = count_non_null(
        [name for name in df.columns if name not in DATE_PARTS]
    )
    per_file = df.groupBy(*DATE_PARTS, "_metadata.file_path").agg(
        F.count("*").alias("n"), F.sum(non_null_count).alias("v")
    )
    per_date = per_file.groupBy(*DATE_PARTS).agg(
        F.sum("n").alias("n_rows"),
        F.sum("v").alias("n_values"),
        F.count("*").alias("n_files"),
        F.max("n").alias("max_file_rows"),
    )
    key_counts = df.groupBy(*DATE_PARTS).agg(F.count_distinct(key).alias("n_keys"))
    return per_date.join(key_counts, list(DATE_PARTS)).select(
        *DATE_PARTS, "n_rows", "n_keys", *per_date.columns[-3:]
    )


def erase_clients(feed: DataFrame, bronze_dir: str) -> ErasureResult:
    """Erase the clients deleted in ``feed`` from every date partition of the seven Bronze datasets.

    Returns the number of rows this run removed per source and match type (``direct`` or ``indirect``). All datasets
    are staged before any is overwritten, because the rows that link a loan to its client may be in another dataset.

    Retained rows and values are counted during the write to Bronze, so reporting needs no second scan.
    """
    spark = feed.sparkSession
    removed = Counter()
    kept = {}

    def stage_source(
        staging_dir: str, name: str, day: date, flagged_df: DataFrame
    ) -> None:
        observation = Observation()
        observed_df = flagged_df.observe(
            observation,
            *[
                F.count_if(F.col("erasure") == match_type).alias(match_type)
                for match_type in _ERASURE_MATCH_TYPES
            ],
        )
        bronze_dataset(spark, staging_dir, name).replace(
            observed_df.filter("erasure IS NULL").drop("erasure"), day
        )
        removed.update(
            {(name, match_type): count for match_type, count in observation.get.items()}
        )
        log.info(
            "Bronze %s of %s: %d rows erased directly, %d indirectly",
            name,
            day,
            *map(observation.get.get, _ERASURE_MATCH_TYPES),
        )

    def stage(staging_dir: str) -> None:
        dates = {
            name: bronze_dataset(spark, bronze_dir, name).dates() for name in SOURCES
        }
        for day in sorted(set().union(*dates.values())):
            sources = {
                name: bronze_dataset(spark, bronze_dir, name).read(day)
                for name in dates
                if day in dates[name]
            }
            ids_to_erase = find_ids_to_erase(sources, feed)
            flagged_sources = {
                name: with_erasure_type(df, ids_to_erase)
                for name, df in sources.items()
            }
            run_concurrently(
                spark,
                [
                    partial(stage_source, staging_dir, name, day, df)
                    for name, df in flagged_sources.items()
                ],
            )

    def write_source(staging_dir: str, name: str) -> None:
        staged = bronze_dataset(spark, staging_dir, name)
        for day in staged.dates():
            observation = Observation()
            source_columns = read_bronze(spark, staging_dir, day, [name])[name].columns
            df = staged.read(day).observe(
                observation,
                sum_or_zero(count_non_null(source_columns)).alias("n_values"),
            )
            n_rows = bronze_dataset(spark, bronze_dir, name).replace(df, day)
            kept[name, day] = n_rows, observation.get["n_values"]

    def write_back(staging_dir: str) -> None:
        run_concurrently(
            spark, [partial(write_source, staging_dir, name) for name in SOURCES]
        )

    _run_staged_rewrite(spark, f"{bronze_dir.rstrip('/')}.erasing", stage, write_back)
    return ErasureResult(removed, kept)


def describe_erasure(
    spark: SparkSession, day: date, result: ErasureResult
) -> DataFrame:
    """Return per-source counts of removed rows, and of the rows and values remaining in Bronze for ``day``."""
    rows = [
        (
            name,
            *[result.removed[name, match_type] for match_type in _ERASURE_MATCH_TYPES],
            *result.kept[name, day],
        )
        for name in SOURCES
    ]
    schema = "table_name string, n_direct bigint, n_indirect bigint, n_rows bigint, n_values bigint"
    return create_literal_df(spark, rows, schema)
