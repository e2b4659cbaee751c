"""Application validation and data quality audits of the raw sources."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans import audit, validation
from loanloom.queries import inputs
from loanloom.schemas import CLIENT_ID, HISTORY_SOURCES, SOURCES
from loanloom.sources.lake import overwrite_and_read_table
from loanloom.sources.tables import read_sources


def valid_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one valid application per client."""
    return validation.valid_applications(inputs.read_applications(spark, data_dir))


def rejected_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return every application row that fails validation, with the first rule it fails."""
    rejected = validation.rejected_applications(
        inputs.read_applications(spark, data_dir)
    ).hint("rebalance")
    return overwrite_and_read_table(
        rejected,
        inputs.resolve_output_dir(spark, output_dir),
        "quarantine/applications",
    )


def validation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input, dropped and output rows of each validation rule."""
    return validation.build_validation_funnel(inputs.read_applications(spark, data_dir))


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate client IDs, their conflicting columns, and whether an invalid row was kept over a valid one."""
    return validation.duplicate_key_conflicts(inputs.read_applications(spark, data_dir))


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column: row count, missing values, distinct values and range."""
    return audit.profile_columns(read_sources(spark, data_dir))


def orphan_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report history rows with an orphaned client, external credit or loan ID, per foreign key relationship."""
    return audit.find_orphan_keys(read_sources(spark, data_dir))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of clients, loans and external credits in each source."""
    return audit.estimate_distinct_keys(read_sources(spark, data_dir))


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: client IDs that account for a disproportionate share of a history table's rows."""
    sources_with_client_id = [
        name for name in HISTORY_SOURCES if CLIENT_ID in SOURCES[name].names
    ]
    return audit.find_hot_client_keys(
        read_sources(spark, data_dir, sources_with_client_id)
    )
