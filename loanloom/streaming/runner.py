"""Structured Streaming helpers for reading Parquet file sources and writing micro-batches with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanloom import schemas
from loanloom.session import apply_defaults
from loanloom.sources import files

# Per-client and per-change state outgrows the heap, so use RocksDB to keep it on disk.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files at ``path`` as a stream, using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(schemas.TABLES[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source only accepts a directory or a glob, so convert a single file path to a glob.
        parent_dir, _, file_name = files.escape_glob(path).rpartition("/")
        path = f"{parent_dir or '.'}/{{{file_name}}}"
    return reader.parquet(path)


def create_empty_like(stream_df: DataFrame) -> DataFrame:
    """Create an empty batch DataFrame with the column names and types of ``stream_df``."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in stream_df.schema
    ]
    return stream_df.sparkSession.range(0).selectExpr(*null_exprs)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Emit one row per ``key``, in the micro-batch where that key first appears.

    Rows are first deduplicated per input partition, so a heavily duplicated key does not overload a single task.
    """
    pre_deduped_df = stream_df.withColumn(
        "_partition", F.spark_partition_id()
    ).dropDuplicates([key, "_partition"])
    return pre_deduped_df.drop("_partition").dropDuplicates([key])


def start(
    stream_df: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, version)`` with each micro-batch's new or updated rows.

    Versions start at 1. After a restart, the last version may be replayed with the same rows, so ``write_batch``
    must be idempotent. The checkpoint is stored in ``output_dir`` to keep it with the tables it tracks.
    ``every`` is the trigger interval, such as ``"1 minute"``. Without it, the query stops once it has caught up.
    """
    apply_defaults(stream_df.sparkSession, _ROCKSDB_STATE_STORE_CONF)
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/_progress")
        .foreachBatch(lambda batch_df, batch_id: write_batch(batch_df, batch_id + 1))
        .trigger(**trigger)
        .start()
    )
