"""Dashboard metrics and paginated mart queries."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators import paging
from loanloom.operators.paging import DEFAULT_SIZE
from loanloom.plans import dashboard
from loanloom.plans.marts import MARKETING, MART_KEYS, PORTFOLIO, RISK
from loanloom.queries import inputs
from loanloom.queries.marts import dm_risque
from loanloom.schemas import CLIENT_ID, CONTRACT_TYPE


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs: clients, defaults, mean credit and mean income."""
    return dashboard.compute_kpis(inputs.load_clients(spark, data_dir))


def marketing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise clients without credit history by contract type and gender."""
    return dashboard.compute_marketing_profile(
        inputs.load_prospects(spark, data_dir, CONTRACT_TYPE, "code_gender")
    )


def default_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clients by default status."""
    return dashboard.count_by_default_status(inputs.load_clients(spark, data_dir))


def default_group_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean credit, income and external credit count by default status."""
    return dashboard.average_by_default_status(
        inputs.load_unranked_risk_mart(spark, data_dir)
    )


def contract_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total credit per contract type, in descending order."""
    return dashboard.compute_contract_totals(
        inputs.load_portfolio_mart(spark, data_dir)
    )


def contract_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate per contract type, both averaged over regions and weighted by client count."""
    return dashboard.compute_contract_default_rates(
        inputs.load_portfolio_mart(spark, data_dir)
    )


def page_marketing(
    spark: SparkSession, data_dir: str, page: int = 1, size: int = DEFAULT_SIZE
) -> DataFrame:
    """Return one page of the marketing mart, ordered by client ID."""
    return paging.one_page(
        inputs.load_marketing_mart(spark, data_dir), MART_KEYS[MARKETING], page, size
    )


def page_risque(
    spark: SparkSession, data_dir: str, page: int = 2, size: int = DEFAULT_SIZE
) -> DataFrame:
    """Return one page of the risk mart, ordered by client ID."""
    return inputs.load_risk_mart_page(
        spark,
        data_dir,
        lambda df: paging.one_page(df, MART_KEYS[RISK], page, size),
        size,
    )


def page_bi(
    spark: SparkSession, data_dir: str, page: int = 1, size: int = DEFAULT_SIZE
) -> DataFrame:
    """Return one page of the portfolio mart, ordered by region and contract type."""
    return paging.one_page(
        inputs.load_portfolio_mart(spark, data_dir), MART_KEYS[PORTFOLIO], page, size
    )


def page_risque_after_key(
    spark: SparkSession, data_dir: str, last_key: int = 100100, size: int = DEFAULT_SIZE
) -> DataFrame:
    """Return the risk mart page after client ID ``last_key``, using keyset pagination."""
    return inputs.load_risk_mart_page(
        spark,
        data_dir,
        lambda df: paging.page_after(df, CLIENT_ID, last_key, size),
        size,
    )


def risk_mart_all_pages(
    spark: SparkSession, data_dir: str, size: int = DEFAULT_SIZE
) -> DataFrame:
    """Return the full risk mart, split into numbered pages."""
    return paging.all_pages(dm_risque(spark, data_dir), MART_KEYS[RISK], size)
