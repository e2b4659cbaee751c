"""Streaming jobs that maintain tables from the application change feed.

Late changes must never be dropped, so these streams have no watermark. Their state holds one entry per
client, or per change when deduplicating, and is partitioned across the cluster by that key.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanloom.plans.changes import INTAKE_MEASURES, classify_intake, get_latest_changes
from loanloom.schemas import CLIENT_ID, MAIN_VALUES
from loanloom.sources.keyed_table import KeyedTable
from loanloom.streaming import runner


def get_current_applications_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by ``start_applications_stream``."""
    return KeyedTable(spark, f"{output_dir}/current_applications", CLIENT_ID)


def start_applications_stream(
    feed_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each client's latest change into the current applications table, without validation.

    Deletes remain in the state as tombstones, so a late-arriving older change cannot reinsert the client.
    """
    table = get_current_applications_table(feed_df.sparkSession, output_dir)
    latest_df = get_latest_changes(feed_df)
    table.create_if_missing(
        runner.create_empty_like(
            latest_df.select(CLIENT_ID, "change_id", "changed_at", *MAIN_VALUES)
        )
    )

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        table.upsert(batch_df, version, removed=F.col("is_deleted"))

    return runner.start(latest_df, table.path, upsert_batch, trigger_interval)


def get_hourly_intake_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by ``monitor_intake``."""
    return KeyedTable(spark, f"{output_dir}/intake_by_hour", "hour_start")


def monitor_intake(
    feed_df: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start the hourly intake stream. Each change is counted once in its event-time hour, even if it arrives late."""
    table = get_hourly_intake_table(feed_df.sparkSession, output_dir)
    outcomes_df = classify_intake(feed_df)
    table.create_if_missing(runner.create_empty_like(outcomes_df.drop("change_id")))

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        hourly_df = (
            batch_df.unionByName(table.read(version - 1), allowMissingColumns=True)
            .groupBy("hour_start")
            .agg(
                F.count("change_id").alias("n_new"),
                *[F.sum(name).alias(name) for name in INTAKE_MEASURES],
            )
        )
        table.upsert(hourly_df.filter(F.col("n_new") > 0).drop("n_new"), version)

    return runner.start(
        runner.deduplicate_stream(outcomes_df, "change_id"),
        table.path,
        upsert_batch,
        trigger_interval,
    )
