"""Incremental maintenance of the portfolio mart from application inserts, updates and deletes.

Instead of re-aggregating all clients, each micro-batch subtracts the previous contributions of the changed
clients from the stored sums and adds their current contributions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanloom.functions import exact_sums
from loanloom.operators.frames import union_all_by_name
from loanloom.plans.changes import get_latest_changes, is_valid_upsert
from loanloom.plans.marts import PORTFOLIO, finalise_portfolio_measures
from loanloom.plans.validation import valid_applications
from loanloom.schemas import CLIENT_ID, CONTRACT_TYPE, REGION
from loanloom.sources.keyed_table import (
    TOMBSTONE_COLUMN,
    KeyedTable,
    list_complete_versions,
)
from loanloom.sources.lake import overwrite_parquet
from loanloom.streaming import runner

_GROUP_COLUMNS = (REGION, CONTRACT_TYPE)
_COUNT_COLUMNS = ("nb_clients", "nb_defauts")


def _compute_contributions(clients_df: DataFrame, sign: int) -> DataFrame:
    signed_credit = sign * F.col("amt_credit")
    return clients_df.withColumn("band", exact_sums.band_of(signed_credit)).select(
        *_GROUP_COLUMNS,
        "band",
        exact_sums.to_band_units(signed_credit, F.col("band")).alias("units"),
        F.lit(sign).alias("nb_clients"),
        (sign * F.col("target")).alias("nb_defauts"),
    )


def _aggregate_mart(*contribution_dfs: DataFrame) -> DataFrame:
    """Aggregate contributions into the mart, keeping exact partial sums in ``bands`` for the next micro-batch."""
    count_aggs = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    aggregated_df = (
        union_all_by_name(contribution_dfs)
        .groupBy(*_GROUP_COLUMNS, "band")
        .agg(F.sum("units").alias("units"), *count_aggs)
        .filter(F.col("nb_clients") > 0)
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            F.collect_list(F.struct("band", "units", *_COUNT_COLUMNS)).alias("bands"),
            *count_aggs,
        )
    )
    return finalise_portfolio_measures(
        aggregated_df.withColumn(
            "total_credit", exact_sums.band_sums_to_double(F.col("bands"))
        ),
        [*_GROUP_COLUMNS, "bands"],
    )


def _get_versions_dir(output_dir: str) -> str:
    return f"{output_dir}/live_{PORTFOLIO}/mart"


def read_current_portfolio(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest complete version of the portfolio mart."""
    versions_dir = _get_versions_dir(output_dir)
    latest_version = list_complete_versions(spark, versions_dir)[-1]
    return spark.read.parquet(f"{versions_dir}/version={latest_version}").drop("bands")


def start_portfolio_stream(
    change_feed_df: DataFrame,
    applications_df: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Initialise the mart from valid applications and apply the change feed. An invalid change deletes its client."""
    spark = change_feed_df.sparkSession
    versions_dir = _get_versions_dir(output_dir)
    clients = KeyedTable(spark, f"{output_dir}/live_{PORTFOLIO}/clients", CLIENT_ID)
    clients.create_if_missing(
        valid_applications(applications_df, [*_GROUP_COLUMNS, "target", "amt_credit"])
    )
    if not list_complete_versions(spark, versions_dir):
        overwrite_parquet(
            _aggregate_mart(_compute_contributions(clients.read(0), 1)),
            f"{versions_dir}/version=0",
        )

    def write_batch(batch_df: DataFrame, version: int) -> None:
        clients.upsert(batch_df, version, removed=~is_valid_upsert())
        changes_df = clients.changes(version)
        previous_df = clients.read(version - 1, keys=changes_df)
        mart_df = _aggregate_mart(
            spark.read.parquet(f"{versions_dir}/version={version - 1}").select(
                *_GROUP_COLUMNS, F.inline("bands")
            ),
            _compute_contributions(previous_df, -1),
            _compute_contributions(changes_df.filter(~F.col(TOMBSTONE_COLUMN)), 1),
        )
        overwrite_parquet(mart_df, f"{versions_dir}/version={version}")

    return runner.start(
        get_latest_changes(change_feed_df), clients.path, write_batch, every
    )
