"""Incremental updates to the Silver history measures from payment and bureau report streams.

The streams reuse the batch job's aggregations, so the two cannot drift apart.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanloom.plans.marts import CLIENT_VALUES
from loanloom.plans.silver import aggregate_external_credits, aggregate_payments
from loanloom.plans.validation import valid_applications
from loanloom.schemas import CLIENT_ID, CONTRACT_TYPE
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.lake import overwrite_and_read_table
from loanloom.sources.workspace import temporary_folder
from loanloom.streaming import runner


def get_payment_measures_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by ``start_payment_measures_stream``."""
    return KeyedTable(spark, f"{output_dir}/payment_measures", CLIENT_ID)


def start_payment_measures_stream(
    payments_df: DataFrame, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates ``payment_measures``, upserting only the clients in each micro-batch."""
    table = get_payment_measures_table(payments_df.sparkSession, output_dir)
    totals_df = aggregate_payments(payments_df)
    table.create_if_missing(runner.create_empty_like(totals_df))
    return runner.start(totals_df, table.path, table.upsert, every)


def get_bureau_measures_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of bureau measures for all valid clients, maintained by ``start_bureau_stream``."""
    return KeyedTable(spark, f"{output_dir}/bureau_measures", CLIENT_ID)


def get_marketing_list_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of clients with no bureau report yet, maintained by ``start_bureau_stream``."""
    return KeyedTable(spark, f"{output_dir}/marketing_list", CLIENT_ID)


def start_bureau_stream(
    reports_df: DataFrame,
    applications_df: DataFrame,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates ``bureau_measures`` and ``marketing_list`` for valid clients.

    Each valid client in ``applications_df`` starts as a prospect and is removed from the list on their first report.
    """
    spark = reports_df.sparkSession
    measures = get_bureau_measures_table(spark, output_dir)
    prospects = get_marketing_list_table(spark, output_dir)
    totals_df = aggregate_external_credits(reports_df).withColumn(
        "is_prospect", F.lit(False)
    )

    prospects.create_if_missing(
        valid_applications(
            applications_df, [*CLIENT_VALUES, CONTRACT_TYPE, "code_gender"]
        )
    )
    prospects_df = prospects.read().select(CLIENT_ID, F.lit(True).alias("is_prospect"))
    measures.create_if_missing(
        prospects_df.unionByName(
            runner.create_empty_like(totals_df), allowMissingColumns=True
        )
    )

    def write_batch(batch_df: DataFrame, version: int) -> None:
        with temporary_folder(spark, "batch") as work_dir:
            # Materialise the batch so Spark knows its size and can broadcast a small one without shuffling the clients.
            staged_df = overwrite_and_read_table(batch_df, work_dir, "reported")
            measures.upsert(
                staged_df.join(
                    measures.read(version - 1, keys=staged_df), CLIENT_ID, "left_semi"
                ),
                version,
            )
        prospects.upsert(
            prospects.read(version - 1, keys=measures.changes(version)),
            version,
            removed=True,
        )

    return runner.start(totals_df, measures.path, write_batch, every)
