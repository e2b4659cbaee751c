"""Portfolio and client changes over time, derived from historical full extracts."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.extracts import backfill_portfolio, update_history
from loanloom.plans import extracts
from loanloom.queries.inputs import resolve_output_dir
from loanloom.sources.tables import read_table


def _read_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "application_snapshots")


def dm_bi_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill and return the portfolio mart for every ingest date."""
    return backfill_portfolio(
        _read_extracts(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clients added, removed or changed between consecutive extracts."""
    return extracts.diff_extracts(_read_extracts(spark, data_dir))


def portfolio_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in total credit between extracts into new, removed, increased and decreased credits."""
    return extracts.build_credit_bridge(_read_extracts(spark, data_dir))


def application_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 client history with its validity dates."""
    return update_history(
        _read_extracts(spark, data_dir), resolve_output_dir(spark, output_dir)
    )


def population_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each extract's credit and income distributions relative to the earliest extract."""
    return extracts.compute_population_drift(_read_extracts(spark, data_dir))
