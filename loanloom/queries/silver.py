"""Queries for the Silver client table and its component aggregates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs import silver as job
from loanloom.jobs.daily import LakeFolders
from loanloom.plans import silver
from loanloom.queries import inputs
from loanloom.queries.inputs import INGEST_DATE, resolve_output_dir
from loanloom.schemas import CLIENT_ID, MAIN_VALUES, REGION
from loanloom.sources.scratch import create_scratch_namespace
from loanloom.sources.tables import read_sources, read_table


def silver_credits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = INGEST_DATE,
) -> DataFrame:
    """Build and return the Silver table, treating the input tables as the Bronze data for ``day``.

    Writes the Silver partition, its quarantined rows and the catalog table.
    """
    lake = LakeFolders.under(resolve_output_dir(spark, output_dir))
    table_name = f"{create_scratch_namespace(spark)}.{job.SILVER_TABLE}"
    job.build_silver(
        read_sources(spark, data_dir, job.SILVER_SOURCES),
        lake.silver,
        lake.quarantine,
        day,
        table_name,
    )
    return job.read_silver(spark, lake.silver, day)


def silver_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = INGEST_DATE,
) -> DataFrame:
    """Write Silver for ``day``, merge in the change feed, then write and return the next day's partition."""
    lake = LakeFolders.under(resolve_output_dir(spark, output_dir))
    next_day = day + timedelta(days=1)
    sources = read_sources(spark, data_dir, job.SILVER_SOURCES)
    job.write_silver(sources, lake.silver, day)
    job.merge_change_feed(
        read_table(spark, data_dir, "application_feed"),
        sources,
        lake.silver,
        day,
        next_day,
    )
    merged_df = job.read_silver(spark, lake.silver, next_day)
    return merged_df.select(
        CLIENT_ID, *MAIN_VALUES, silver.RANK, *silver.HISTORY_MEASURES, "origin"
    )


def external_credit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two Silver bureau measures for every client in the bureau data, including invalid clients."""
    return silver.aggregate_external_credits(read_table(spark, data_dir, "bureau"))


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two Silver payment measures for every client with payments, including invalid clients."""
    return silver.aggregate_payments(
        read_table(spark, data_dir, "installments_payments")
    )


def top_credits_per_region(
    spark: SparkSession, data_dir: str, worst_rank: int = 10
) -> DataFrame:
    """Return the largest credits in each region, including ties."""
    return silver.top_credits_per_region(
        inputs.load_clients(spark, data_dir, REGION), worst_rank
    )
