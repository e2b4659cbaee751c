"""Streaming ingestion of CSV deliveries into Bronze with exactly-once semantics."""

from collections import defaultdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanloom.functions.numeric import count_non_null
from loanloom.jobs.bronze import bad_line_dataset, bronze_dataset
from loanloom.operators.frames import union_all_by_name
from loanloom.schemas import SOURCES
from loanloom.session import run_concurrently
from loanloom.sources import csv_files, files
from loanloom.sources.delivery import delivery_of_lines
from loanloom.sources.lake import DatePartitionedDataset
from loanloom.sources.workspace import temporary_folder
from loanloom.streaming import runner

_FILE_KEY = ("source_name", "file_name")
_FILES_PER_BATCH = 1000


def _get_received_files_dataset(
    spark: SparkSession, bronze_dir: str
) -> DatePartitionedDataset:
    return DatePartitionedDataset(spark, f"{bronze_dir}/received_files")


def _get_batch_date(spark: SparkSession, bronze_dir: str, version: int) -> date:
    """Return the date the micro-batch first ran, persisted so a replay after midnight uses the same partition."""
    marker_path = f"{bronze_dir}/_batch_days/{version}"
    if not files.read_text(spark, marker_path, default=""):
        files.write_text(spark, marker_path, date.today().isoformat())
    return date.fromisoformat(files.read_text(spark, marker_path, default=""))


def _append_batch(
    lines: DataFrame,
    version: int,
    bronze_dir: str,
    quarantine_dir: str,
    day: date | None,
) -> None:
    spark = lines.sparkSession
    day = day or _get_batch_date(spark, bronze_dir, version)
    with temporary_folder(spark, "batch") as work_dir:
        delivery = delivery_of_lines(lines, work_dir=work_dir)
        outputs = {
            _get_received_files_dataset(spark, bronze_dir): lines.select(
                *_FILE_KEY
            ).distinct()
        }
        for name in SOURCES:
            outputs[bronze_dataset(spark, bronze_dir, name)] = delivery(name).rows(
                keep=["file_name"]
            )
            outputs[bad_line_dataset(spark, quarantine_dir, name)] = delivery(
                name
            ).bad_lines()
        append_tasks = [
            partial(dataset.append_once, df, day, str(version))
            for dataset, df in outputs.items()
        ]
        run_concurrently(spark, append_tasks)


def ingest_lines(
    lines: DataFrame,
    bronze_dir: str,
    quarantine_dir: str,
    day: date | None,
    every: str | None = None,
) -> StreamingQuery:
    """Append valid lines to the ``day`` partition of their source's Bronze dataset and quarantine the rest.

    If ``day`` is None, each micro-batch is partitioned by its processing date. Bronze rows keep their
    ``file_name``. All received files are recorded separately, including those with no data rows.
    """
    write_batch = partial(
        _append_batch, bronze_dir=bronze_dir, quarantine_dir=quarantine_dir, day=day
    )
    return runner.start(
        lines.filter(F.col("source_name").isin(*SOURCES)),
        bronze_dir,
        write_batch,
        every,
    )


def stream_file_paths(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``path`` of each source CSV file moved into ``folder``, without reading its content."""
    return (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("pathGlobFilter", csv_files.build_source_glob(*SOURCES))
        .option("maxFilesPerTrigger", files_per_batch or _FILES_PER_BATCH)
        .load(files.escape_glob(folder))
        .select("path")
    )


def ingest_files(
    arrivals: DataFrame,
    bronze_dir: str,
    quarantine_dir: str,
    day: date | None,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest the files listed by ``stream_file_paths``, with the same outputs as ``ingest_lines``.

    A header that does not match the declared schema fails the query. Fix the file in place and restart.
    """
    spark = arrivals.sparkSession

    def write_batch(batch_df: DataFrame, version: int) -> None:
        paths = defaultdict(list)
        for (path,) in batch_df.collect():
            paths[csv_files.get_source_name(path)].append(path)
        if not paths:
            return
        with temporary_folder(spark, "splits") as work_dir:
            reads = [
                partial(csv_files.read_files, spark, paths[name], name, work_dir)
                for name in paths
            ]
            _append_batch(
                union_all_by_name(run_concurrently(spark, reads)),
                version,
                bronze_dir,
                quarantine_dir,
                day,
            )

    return runner.start(arrivals, bronze_dir, write_batch, every)


def describe_files(
    spark: SparkSession, bronze_dir: str, quarantine_dir: str, day: date
) -> DataFrame:
    """Count the Bronze rows, non-null values and quarantined lines for each file received on ``day``."""
    one, zero = F.lit(1), F.lit(0)
    dfs = [
        _get_received_files_dataset(spark, bronze_dir)
        .read(day)
        .select(*_FILE_KEY, zero, zero, zero)
    ]
    for name, schema in SOURCES.items():
        bronze_df = bronze_dataset(spark, bronze_dir, name).read(day)
        dfs.append(
            bronze_df.select(
                F.lit(name), "file_name", one, count_non_null(schema.names), zero
            )
        )
        dfs.append(
            bad_line_dataset(spark, quarantine_dir, name)
            .read(day)
            .select(*_FILE_KEY, zero, zero, one)
        )
    measures = ("n_rows", "n_values", "n_bad")
    counts_df = union_all_by_name(df.toDF(*_FILE_KEY, *measures) for df in dfs)
    return counts_df.groupBy(*_FILE_KEY).agg(
        *[F.sum(name).alias(name) for name in measures]
    )
