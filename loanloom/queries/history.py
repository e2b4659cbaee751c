"""Client-level features derived from the history tables."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans import history
from loanloom.queries import inputs
from loanloom.schemas import REGION
from loanloom.sources.lake import overwrite_and_read_table
from loanloom.sources.tables import read_sources, read_table


def bureau_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid client's outstanding external debt relative to their income."""
    return history.bureau_exposure(
        inputs.load_clients(spark, data_dir), read_table(spark, data_dir, "bureau")
    )


def bureau_arrears_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each client's arrears history at other lenders."""
    bureau, balance = (
        read_table(spark, data_dir, name) for name in ("bureau", "bureau_balance")
    )
    return history.bureau_arrears_history(bureau, balance)


def previous_application_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each client's approvals, refusals and latest decision at this lender."""
    return history.summarise_previous_applications(
        read_table(spark, data_dir, "previous_application")
    )


def payment_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each client's payment timeliness, overall and in the last year."""
    return history.summarise_payment_behaviour(
        read_table(spark, data_dir, "installments_payments")
    )


def card_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each client's credit card utilisation and current card debt."""
    return history.card_usage(read_table(spark, data_dir, "credit_card_balance"))


def pos_loan_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each client's POS and cash loans as of their latest statements."""
    return history.summarise_pos_loans(read_table(spark, data_dir, "pos_cash_balance"))


def risk_features_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite and return the wide risk mart, with features from all six history tables."""
    wide_mart = history.build_wide_risk_mart(
        inputs.load_clients(spark, data_dir, REGION), read_sources(spark, data_dir)
    )
    return overwrite_and_read_table(
        wide_mart, inputs.resolve_output_dir(spark, output_dir), history.WIDE_RISK_MART
    )


def first_credit_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify marketing mart clients as new clients, previous applicants or previous borrowers."""
    previous_applications = read_table(spark, data_dir, "previous_application")
    account_tables = read_sources(
        spark,
        data_dir,
        ["installments_payments", "credit_card_balance", "pos_cash_balance"],
    )
    return history.classify_prospects(
        inputs.load_prospects(spark, data_dir),
        previous_applications,
        list(account_tables.values()),
    )
