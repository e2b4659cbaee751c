"""Read delivered CSV files as a DataFrame of raw lines, numbered from 1 within each file.

Files are named ``<source>.csv`` or ``<source>_<number>.csv`` (case-insensitive) and may be compressed. Input splits
are read in parallel without shuffling the full text: a first pass counts the lines in each split and captures
invalid ones, and later passes compute line numbers by adding the split's line offset to each line's position in it.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.functions import csv_fields
from loanloom.plans import csv_lines
from loanloom.schemas import SOURCES
from loanloom.sources import files, workspace
from loanloom.sources.lake import overwrite_and_read_table

# At 128 MB per split, this covers 256 TB while broadcasting five numbers per split.
_MAX_BROADCAST_SPLITS = 2_000_000
_SPLIT_KEY = ["file_id", "split_start"]


def build_source_glob(*sources: str) -> str:
    """Build a glob pattern that matches the file names of the given sources."""
    lowercase_glob = "{" + ",".join(sources) + "}{,_[0-9]*}.csv"
    return (
        re.sub("[a-z]", lambda match: f"[{match[0]}{match[0].upper()}]", lowercase_glob)
        + "{,.gz,.bz2}"
    )


def get_source_name(path: str) -> str:
    """Return the source name of a file that matches ``build_source_glob``."""
    return re.split(r"_[0-9]|\.", path.rpartition("/")[2].lower())[0]


def read_lines(spark: SparkSession, folder: str, source: str) -> DataFrame:
    """Read the lines of one source's files in ``folder`` without schema validation."""
    return _number_lines(
        _scan(spark, folder, source), source, workspace.create_work_dir(spark, "splits")
    )[0]


def read_and_validate_lines(
    spark: SparkSession, folder: str, source: str, check_headers: bool
) -> tuple[DataFrame, DataFrame]:
    """Like ``read_lines``, but also return the lines that fail schema validation, without an extra scan."""
    raw_df = _scan(spark, folder, source)
    error_reason = csv_lines.schema_error({source: SOURCES[source]})
    return _number_lines(
        raw_df,
        source,
        workspace.create_work_dir(spark, "splits"),
        check_headers,
        error_reason,
    )


def read_files(
    spark: SparkSession, paths: Sequence[str], source: str, work_dir: str
) -> DataFrame:
    """Read lines from ``paths``, whose headers must match the schema. Line counts are written to ``work_dir``."""
    raw_df = spark.read.text([files.escape_glob(path) for path in paths])
    return _number_lines(raw_df, source, work_dir, check_headers=True)[0]


def _scan(spark: SparkSession, folder: str, source: str) -> DataFrame:
    pattern = build_source_glob(source)
    if not files.has_match(spark, folder, pattern):
        raise FileNotFoundError(f"{folder} holds no file of {source}")
    return spark.read.text(files.escape_glob(folder), pathGlobFilter=pattern)


def _pin_splits(df: DataFrame) -> DataFrame:
    """Pin the input splits of ``df``. Otherwise Spark recomputes them for each job based on the available cores."""
    spark = df.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
    )


def _number_lines(
    raw_df: DataFrame,
    source: str,
    work_dir: str,
    check_headers: bool = False,
    error_reason: Column | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Assign line numbers and return all lines and the data lines with a non-null ``error_reason``.

    With ``check_headers``, raise ``ValueError`` if a file's header does not match the declared columns.
    """
    with_metadata_df = raw_df.select(
        F.col("value").alias("line_text"),
        F.col("_metadata.file_name").alias("file_name"),
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )
    lines_df = _pin_splits(with_metadata_df).withColumns(
        {"line_id": F.monotonically_increasing_id(), "source_name": F.lit(source)}
    )
    counts_df = overwrite_and_read_table(
        _count_split_lines(lines_df, source, error_reason),
        work_dir,
        f"counts_of_{source}",
    )
    splits_df = overwrite_and_read_table(
        _compute_split_offsets(counts_df), work_dir, f"splits_of_{source}"
    )
    lacks_header = (F.col("split_start") == 0) & ~F.col("first_id").eqNullSafe(
        F.col("header_id")
    )
    n_splits, invalid_header_file = splits_df.agg(
        F.count("*"), F.min(F.when(lacks_header, F.col("file_name")))
    ).first()
    if check_headers and invalid_header_file:
        raise ValueError(
            f"the header of {invalid_header_file} is not {','.join(SOURCES[source].names)}"
        )
    offsets_df = splits_df.select(*_SPLIT_KEY, "first_id", "n_lines", "n_earlier")
    offsets_df = (
        F.broadcast(offsets_df) if n_splits <= _MAX_BROADCAST_SPLITS else offsets_df
    )

    split_line_no = F.col("line_id") - F.col("first_id") + 1
    files_changed_error = F.raise_error(
        f"the files of {source} changed while they were read; run the job again"
    )
    line_no = F.when(
        split_line_no.between(1, F.col("n_lines")), F.col("n_earlier") + split_line_no
    ).otherwise(files_changed_error)
    columns = [
        "line_id",
        F.lit(source).alias("source_name"),
        "file_name",
        line_no.alias("line_no"),
        "line_text",
    ]
    errors_df = (
        counts_df.filter("bad IS NOT NULL")
        .select(*_SPLIT_KEY, "file_name", "bad.*")
        .join(offsets_df, _SPLIT_KEY, "left")
    )
    invalid_lines_df = errors_df.select(*columns, "reason").filter(
        csv_lines.is_data_line()
    )
    return (
        lines_df.join(offsets_df, _SPLIT_KEY, "left").select(*columns),
        invalid_lines_df,
    )


def _count_split_lines(
    lines_df: DataFrame, source: str, error_reason: Column | None
) -> DataFrame:
    """Count lines in the first pass: one row per split for its valid lines, plus one row per invalid line."""
    is_header = csv_fields.is_header(F.col("line_text"), SOURCES[source])
    invalid_line = F.when(
        F.isnotnull("reason"), F.struct("line_id", "line_text", "reason")
    )
    return (
        lines_df.withColumn("reason", F.lit(error_reason).cast("string"))
        .groupBy(*_SPLIT_KEY, "file_name", invalid_line.alias("bad"))
        .agg(
            F.min("line_id").alias("first_id"),
            F.count("*").alias("n_lines"),
            F.min(F.when(is_header, F.col("line_id"))).alias("header_id"),
        )
    )


def _compute_split_offsets(counts_df: DataFrame) -> DataFrame:
    """Return each split's first line ID, first header ID, line count and line offset within its file."""
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    min_id_aggs = [F.min(name).alias(name) for name in ("first_id", "header_id")]
    splits_df = counts_df.groupBy(*_SPLIT_KEY, "file_name").agg(
        *min_id_aggs, F.sum("n_lines").alias("n_lines")
    )
    return splits_df.withColumn("n_earlier", cumulative_lines - F.col("n_lines"))
