"""Queries that run a streaming job over all available input and return its persisted output."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.daily import LakeFolders
from loanloom.queries import inputs
from loanloom.queries.inputs import INGEST_DATE, resolve_output_dir
from loanloom.sources.tables import table_path
from loanloom.streaming import applications, arrears, bronze, history, portfolio
from loanloom.streaming.runner import read_stream


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_stream(spark, table_path(data_dir, table), table)


def stream_bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: date = INGEST_DATE,
) -> DataFrame:
    """Stream the CSV lines into Bronze and return a per-file summary of ingested and quarantined rows."""
    lake = LakeFolders.under(resolve_output_dir(spark, output_dir))
    lines_df = _read_table_stream(spark, data_dir, "csv_lines")
    bronze.ingest_lines(lines_df, lake.bronze, lake.quarantine, day).awaitTermination()
    return bronze.describe_files(spark, lake.bronze, lake.quarantine, day)


def stream_application_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each client's current application from the change feed."""
    sink_dir = resolve_output_dir(spark, output_dir)
    applications.start_applications_stream(
        _read_table_stream(spark, data_dir, "application_feed"), sink_dir
    ).awaitTermination()
    return applications.get_current_applications_table(spark, sink_dir).read()


def stream_dm_bi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the portfolio mart after applying the change feed to the valid clients."""
    sink_dir = resolve_output_dir(spark, output_dir)
    feed_df = _read_table_stream(spark, data_dir, "application_feed")
    portfolio.start_portfolio_stream(
        feed_df, inputs.read_applications(spark, data_dir), sink_dir
    ).awaitTermination()
    return portfolio.read_current_portfolio(spark, sink_dir)


def stream_intake_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return hourly counts of accepted, rejected, deleted and late changes."""
    sink_dir = resolve_output_dir(spark, output_dir)
    applications.monitor_intake(
        _read_table_stream(spark, data_dir, "application_feed"), sink_dir
    ).awaitTermination()
    return applications.get_hourly_intake_table(spark, sink_dir).read()


def stream_payment_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each client's mean payment and payment count."""
    sink_dir = resolve_output_dir(spark, output_dir)
    history.start_payment_measures_stream(
        _read_table_stream(spark, data_dir, "installments_payments"), sink_dir
    ).awaitTermination()
    return history.get_payment_measures_table(spark, sink_dir).read()


def stream_bureau_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each valid client's external-credit measures and prospect status."""
    sink_dir = resolve_output_dir(spark, output_dir)
    bureau_df = _read_table_stream(spark, data_dir, "bureau")
    history.start_bureau_stream(
        bureau_df, inputs.read_applications(spark, data_dir), sink_dir
    ).awaitTermination()
    return history.get_bureau_measures_table(spark, sink_dir).read()


def stream_arrears_watchlist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the open loans that are more than 30 days past due on their latest statement."""
    sink_dir = resolve_output_dir(spark, output_dir)
    statement_streams = [
        _read_table_stream(spark, data_dir, name)
        for name in ("pos_cash_balance", "credit_card_balance")
    ]
    arrears.start_watchlist_stream(*statement_streams, sink_dir).awaitTermination()
    return arrears.get_watchlist_table(spark, sink_dir).read()
