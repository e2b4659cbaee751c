"""Row-level detail tables that join clients and external credits to their history."""

from pyspark.sql import DataFrame

from loanloom.operators.joins import salted_join
from loanloom.schemas import CLIENT_ID, EXTERNAL_CREDIT_ID


def join_client_history(
    clients: DataFrame, history: DataFrame, prefix: str = "prev_"
) -> DataFrame:
    """Left join ``clients`` to ``history`` on client ID.

    ``clients`` must have one row per client. History column names that collide with client columns get ``prefix``.
    """
    renames = {
        name: prefix + name
        for name in history.columns
        if name != CLIENT_ID and name in clients.columns
    }
    return salted_join(
        clients,
        history.withColumnsRenamed(renames),
        CLIENT_ID,
        "left",
        left_unique=True,
    )


def bureau_balance_detail(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Left join ``bureau`` to each credit's monthly statuses. Duplicate keys on both sides multiply the rows."""
    return salted_join(
        bureau, bureau_balance, EXTERNAL_CREDIT_ID, "left", left_repeats=True
    )
