"""Queries on the lender's own loan book: previous applications, repayment, arrears and current exposure."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans import arrears, exposure, origination, pricing, repayment
from loanloom.queries import inputs
from loanloom.sources import files
from loanloom.sources.tables import read_table, table_path


def _read_previous_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "previous_application")


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "installments_payments")


def _read_statement_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("pos_cash_balance", "credit_card_balance")
    ]


def _load_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrears.union_loan_statements(*_read_statement_tables(spark, data_dir))


def _load_open_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return exposure.get_open_loans(
        _read_previous_applications(spark, data_dir),
        *_read_statement_tables(spark, data_dir)
    )


def external_credits_at_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the client's external credits as of each previous application's decision date."""
    return origination.compute_external_credits_at_decision(
        _read_previous_applications(spark, data_dir),
        read_table(spark, data_dir, "bureau"),
    )


def implied_interest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Solve for each previous loan's implied interest rate from its amount, instalment and term."""
    return pricing.solve_implied_interest_rate(
        _read_previous_applications(spark, data_dir)
    )


def channel_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise refusals, take-up, first-payment defaults and bad loans per sales channel and contract type."""
    return origination.channel_quality(
        _read_previous_applications(spark, data_dir),
        _read_payments(spark, data_dir),
        _load_statements(spark, data_dir),
    )


def request_bursts(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Find clients with several credit applications within a short time window."""
    return origination.request_bursts(
        _read_previous_applications(spark, data_dir), days
    )


def refusals_funded_elsewhere(
    spark: SparkSession, data_dir: str, within_days: int = 90
) -> DataFrame:
    """Find refused applications that another lender funded soon after, with that credit's performance."""
    bureau = read_table(spark, data_dir, "bureau")
    return origination.refusals_funded_elsewhere(
        _read_previous_applications(spark, data_dir), bureau, within_days
    )


def instalment_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instalment with the amount paid and the day it was settled in full."""
    return repayment.instalment_settlement(_read_payments(spark, data_dir))


def collections_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the amount due each month into on-time, late and unpaid amounts."""
    return repayment.collections_by_month(instalment_settlement(spark, data_dir))


def early_repayment_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise early repayment of POS and cash loans by term: frequency and months ahead of schedule."""
    return repayment.summarise_early_repayment(
        read_table(spark, data_dir, "pos_cash_balance")
    )


def statement_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans missing a usable monthly statement between their first and last statements."""
    return arrears.statement_gaps(_load_statements(spark, data_dir))


def arrears_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each loan's spells of consecutive months in arrears, and whether each spell was cured."""
    return arrears.find_arrears_spells(_load_statements(spark, data_dir))


def arrears_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-to-month roll rates between arrears buckets."""
    return arrears.compute_roll_rates(_load_statements(spark, data_dir))


def arrears_by_loan_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of loans that exceed 30 days past due, by months on book."""
    return arrears.compute_arrears_by_loan_age(_load_statements(spark, data_dir))


def arrears_projection(
    spark: SparkSession, data_dir: str, months_ahead: int = 24
) -> DataFrame:
    """Project the number of current loans that will exceed 90 days past due, by month."""
    return arrears.project_arrears(_load_statements(spark, data_dir), months_ahead)


def client_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a client-month panel across all internal loans, with current, past-year and next-year arrears."""
    return arrears.client_months(*_read_statement_tables(spark, data_dir))


def loan_loss_provisions(
    spark: SparkSession, data_dir: str, loss_given_default: float = 0.45
) -> DataFrame:
    """Compute exposure and expected credit loss for open loans, per product and impairment stage."""
    return exposure.compute_loss_provisions(
        _load_open_loans(spark, data_dir),
        _load_statements(spark, data_dir),
        loss_given_default,
    )


def debt_service_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid client's internal and external monthly instalments relative to their income."""
    clients = inputs.load_clients(spark, data_dir, "amt_annuity")
    bureau = read_table(spark, data_dir, "bureau")
    return exposure.compute_debt_service(
        clients, _load_open_loans(spark, data_dir), bureau
    )


def connected_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients connected by shared external credits, with each group's credit and defaults."""
    credit_party_tables = [read_table(spark, data_dir, "bureau")]
    if files.exists(spark, table_path(data_dir, "bureau_parties")):
        credit_party_tables.append(read_table(spark, data_dir, "bureau_parties"))
    return exposure.find_connected_clients(
        inputs.load_clients(spark, data_dir), *credit_party_tables
    )
