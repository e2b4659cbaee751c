"""Jobs that build the Silver table from one Bronze ingest date and merge later changes into it."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans import changes, silver, validation
from loanloom.schemas import APPLICATION_SOURCE
from loanloom.session import run_concurrently
from loanloom.sources.catalog import replace_catalog_table
from loanloom.sources.lake import DatePartitionedDataset

log = logging.getLogger(__name__)

SILVER_TABLE = "silver_credits"
SILVER_SOURCES = (APPLICATION_SOURCE, "bureau", "installments_payments")


def silver_dataset(spark: SparkSession, silver_dir: str) -> DatePartitionedDataset:
    return DatePartitionedDataset(spark, f"{silver_dir}/{SILVER_TABLE}")


def rejected_dataset(
    spark: SparkSession, quarantine_dir: str
) -> DatePartitionedDataset:
    return DatePartitionedDataset(spark, f"{quarantine_dir}/rejected_applications")


def read_silver(
    spark: SparkSession, silver_dir: str, day: date | None = None
) -> DataFrame:
    """Read Silver for ``day`` (default: latest), with application columns first, then date, rank and measures."""
    silver_df = silver_dataset(spark, silver_dir).read(day)
    derived_columns = [silver.RANK, *silver.HISTORY_MEASURES]
    return silver_df.select(
        *[name for name in silver_df.columns if name not in derived_columns],
        *derived_columns,
    )


def quarantine_rejected(applications: DataFrame, quarantine_dir: str, day: date) -> int:
    """Quarantine invalid applications, each with the rule it failed, and return the row count."""
    rejected_df = validation.rejected_applications(applications).hint("rebalance")
    n_rows = rejected_dataset(applications.sparkSession, quarantine_dir).replace(
        rejected_df, day
    )
    log.info("Quarantine of %s: %d rejected applications", day, n_rows)
    return n_rows


def write_silver(bronze: Mapping[str, DataFrame], silver_dir: str, day: date) -> int:
    """Overwrite the Silver partition for ``day`` and return its row count. ``bronze`` holds the ``SILVER_SOURCES``."""
    applications, bureau, payments = (bronze[name] for name in SILVER_SOURCES)
    silver_df = silver.silver_credits(
        validation.valid_applications(applications), bureau, payments
    )
    n_rows = silver_dataset(silver_df.sparkSession, silver_dir).replace(silver_df, day)
    log.info("Silver of %s: %d rows, one per valid client", day, n_rows)
    return n_rows


def publish_to_catalog(
    spark: SparkSession, silver_dir: str, day: date, table: str = SILVER_TABLE
) -> int:
    """Replace the catalog table with the Silver partition for ``day`` and return its row count."""
    replace_catalog_table(read_silver(spark, silver_dir, day), table)
    n_rows = spark.table(table).count()
    log.info("Catalog table %s: %d rows", table, n_rows)
    return n_rows


def build_silver(
    bronze: Mapping[str, DataFrame],
    silver_dir: str,
    quarantine_dir: str,
    day: date,
    table: str = SILVER_TABLE,
) -> None:
    """Validate applications, overwrite the quarantine and Silver partitions for ``day``, and publish to the catalog.

    The catalog table is replaced only if the Silver and quarantine row counts reconcile with the input.
    """
    applications = bronze[APPLICATION_SOURCE]
    spark = applications.sparkSession
    n_silver, n_rejected, n_input = run_concurrently(
        spark,
        [
            lambda: write_silver(bronze, silver_dir, day),
            lambda: quarantine_rejected(applications, quarantine_dir, day),
            applications.count,
        ],
    )
    log.info(
        "Validation of %s: %d of %d applications are valid",
        day,
        n_input - n_rejected,
        n_input,
    )
    if n_silver + n_rejected != n_input:
        raise RuntimeError(
            f"{n_silver} Silver and {n_rejected} rejected rows do not make up {n_input}"
        )
    publish_to_catalog(spark, silver_dir, day, table)


def merge_change_feed(
    feed: DataFrame,
    bronze: Mapping[str, DataFrame],
    silver_dir: str,
    base_day: date,
    day: date,
) -> int:
    """Merge ``feed`` (all changes since ``base_day``) into that day's Silver snapshot and write it under ``day``.

    One change can shift every rank in its region, so a full rewrite is needed anyway. Writing to a later
    partition leaves the base snapshot intact: readers switch only once the write is complete, and a rerun
    starts from the same input.
    """
    if day <= base_day:
        raise ValueError(f"the merged table needs a date after {base_day}, not {day}")
    dataset = silver_dataset(feed.sparkSession, silver_dir)
    merged_df = changes.merge_changes(
        dataset.read(base_day), feed, bronze["bureau"], bronze["installments_payments"]
    )
    n_rows = dataset.replace(merged_df, day)
    log.info(
        "Silver of %s: %d rows after merging changes into %s", day, n_rows, base_day
    )
    return n_rows
