"""Row-level joins of clients and external credits to their history tables."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans import details
from loanloom.queries.quality import valid_applications
from loanloom.sources.tables import read_table


def _build_client_detail(spark: SparkSession, data_dir: str, history: str) -> DataFrame:
    return details.join_client_history(
        valid_applications(spark, data_dir), read_table(spark, data_dir, history)
    )


def client_bureau_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid client to their external credits."""
    return _build_client_detail(spark, data_dir, "bureau")


def client_previous_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid client to their previous applications at this lender."""
    return _build_client_detail(spark, data_dir, "previous_application")


def client_payment_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid client to their instalment payments."""
    return _build_client_detail(spark, data_dir, "installments_payments")


def client_card_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid client to their monthly credit card statements."""
    return _build_client_detail(spark, data_dir, "credit_card_balance")


def client_pos_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid client to their monthly POS and cash loan statements."""
    return _build_client_detail(spark, data_dir, "pos_cash_balance")


def bureau_balance_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each external credit to its monthly statuses."""
    bureau, balance = (
        read_table(spark, data_dir, name) for name in ("bureau", "bureau_balance")
    )
    return details.bureau_balance_detail(bureau, balance)
