"""Streaming job that maintains the collections team's arrears watchlist from monthly statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanloom.plans.arrears import BAD_DPD_THRESHOLD, LOAN_KEY, get_latest_loan_status
from loanloom.sources.keyed_table import KeyedTable
from loanloom.streaming import runner

_WATCHLIST_MEASURES = ("month", "dpd", "worst_dpd")


def get_watchlist_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by ``start_watchlist_stream``."""
    return KeyedTable(spark, f"{output_dir}/arrears_watchlist", list(LOAN_KEY))


def start_watchlist_stream(
    pos_statements_df: DataFrame,
    card_statements_df: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that tracks open loans that are more than 30 days past due on their latest statement.

    A loan is removed when a newer statement shows it is closed or at most 30 days past due. A late-arriving older
    statement can increase its ``worst_dpd``, but cannot add it to or remove it from the watchlist.
    """
    table = get_watchlist_table(pos_statements_df.sparkSession, output_dir)
    loan_status_df = get_latest_loan_status(
        pos_statements_df, card_statements_df
    ).select(*LOAN_KEY, *_WATCHLIST_MEASURES, "is_open")
    table.create_if_missing(runner.create_empty_like(loan_status_df.drop("is_open")))

    def upsert_batch(batch_df: DataFrame, version: int) -> None:
        ever_delinquent_df = batch_df.filter(F.col("worst_dpd") > BAD_DPD_THRESHOLD)
        table.upsert(
            ever_delinquent_df,
            version,
            removed=~F.col("is_open") | (F.col("dpd") <= BAD_DPD_THRESHOLD),
        )

    return runner.start(loan_status_df, table.path, upsert_batch, trigger_interval)
