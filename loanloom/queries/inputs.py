"""Shared query inputs, each built from only the columns it needs."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans import marts, silver, validation
from loanloom.schemas import (
    APPLICATION_SOURCE,
    CLIENT_ID,
    CONTRACT_TYPE,
    MAIN_VALUES,
    REGION,
)
from loanloom.sources import workspace
from loanloom.sources.tables import read_table

# Default ingest date for the built-in queries.
INGEST_DATE = date(2026, 1, 5)
# Up to this page size, comparing each client with their whole region is cheaper than ranking all clients.
_SMALL_PAGE_THRESHOLD = 1000


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new directory in working storage."""
    return output_dir or workspace.create_work_dir(spark, "output")


def read_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, APPLICATION_SOURCE)


def load_clients(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load valid clients with their label, credit and income, plus any additional application ``columns``."""
    required_cols = list(dict.fromkeys([*marts.CLIENT_VALUES, *columns]))
    return validation.valid_applications(
        read_applications(spark, data_dir), required_cols
    )


def load_prospects(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Like ``load_clients``, but filtered to clients without credit history."""
    bureau = read_table(spark, data_dir, "bureau")
    return marts.filter_without_credit_history(
        load_clients(spark, data_dir, *columns), bureau
    )


def load_marketing_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the marketing mart without building Silver, skipping payments and reading only the keys of ``bureau``."""
    all_clients = load_clients(spark, data_dir, *MAIN_VALUES)
    prospects = marts.filter_without_credit_history(
        all_clients, read_table(spark, data_dir, "bureau")
    )
    return silver.with_credit_rank(prospects, among=all_clients).select(
        *marts.MARKETING_COLUMNS
    )


def load_risk_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    history_tables = [
        read_table(spark, data_dir, name)
        for name in ("bureau", "installments_payments")
    ]
    return marts.build_risk_mart(
        silver.silver_credits(load_clients(spark, data_dir, REGION), *history_tables)
    )


def load_risk_mart_page(
    spark: SparkSession,
    data_dir: str,
    select_page: Callable[[DataFrame], DataFrame],
    size: int,
) -> DataFrame:
    """Load the risk mart rows for the ``size`` clients returned by ``select_page``; any columns it adds come first.

    The valid clients are paginated first, so history aggregation and ranking can be limited to that page.
    """
    all_clients = load_clients(spark, data_dir, REGION)
    page = workspace.materialize(select_page(all_clients), "page")
    ranks = (
        silver.compute_subset_credit_ranks(page, all_clients)
        if size <= _SMALL_PAGE_THRESHOLD
        else silver.compute_credit_ranks(all_clients)
    )
    history_tables = [
        read_table(spark, data_dir, name)
        for name in ("bureau", "installments_payments")
    ]
    enriched = silver.with_history_measures(
        page, *history_tables, may_be_few=True
    ).join(ranks, CLIENT_ID, "left")
    return enriched.select(
        *page.drop(*all_clients.columns).columns, *marts.RISK_COLUMNS
    ).orderBy(CLIENT_ID)


def load_unranked_risk_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the risk mart without the rank, which is its most expensive column to compute."""
    history_tables = [
        read_table(spark, data_dir, name)
        for name in ("bureau", "installments_payments")
    ]
    return silver.with_history_measures(load_clients(spark, data_dir), *history_tables)


def load_portfolio_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the portfolio mart, which depends only on the applications table."""
    return marts.build_portfolio_mart(
        load_clients(spark, data_dir, REGION, CONTRACT_TYPE)
    )
