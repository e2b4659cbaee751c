"""Portfolio and default risk analyses."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.plans import portfolio, risk
from loanloom.queries import inputs
from loanloom.queries.marts import dm_risque
from loanloom.schemas import CONTRACT_TYPE, REGION
from loanloom.sources.tables import read_table


def portfolio_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up portfolio metrics by region and contract type, with subtotals and a grand total."""
    return portfolio.rollup_portfolio(inputs.load_portfolio_mart(spark, data_dir))


def region_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute credit concentration across regions and among each region's largest borrowers."""
    return portfolio.compute_region_concentration(
        inputs.load_clients(spark, data_dir, REGION)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of credit, income and payments per contract type."""
    payments = read_table(spark, data_dir, "installments_payments")
    return portfolio.estimate_amount_quantiles(
        inputs.load_clients(spark, data_dir, CONTRACT_TYPE), payments
    )


def default_rate_by_burden_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by decile of credit-to-income ratio."""
    return risk.compute_default_rate_by_burden_decile(
        inputs.load_clients(spark, data_dir)
    )


def default_rate_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate by depth of external credit history and presence of payment history."""
    return risk.compute_default_rate_by_history(
        inputs.load_unranked_risk_mart(spark, data_dir)
    )


def default_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate and its confidence interval per level of each categorical column."""
    return risk.default_rate_by_category(
        inputs.load_clients(spark, data_dir, *risk.CATEGORICAL_COLUMNS)
    )


def risk_feature_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight of evidence and information value of each feature in the risk mart."""
    return risk.compute_information_value(dm_risque(spark, data_dir))


def risk_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the risk mart's features and the default label."""
    return risk.compute_correlations(inputs.load_risk_mart(spark, data_dir))


def external_score_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC and KS statistic of each external score."""
    return risk.evaluate_external_scores(
        inputs.load_clients(spark, data_dir, *risk.EXTERNAL_SCORES)
    )


def approval_cutoffs(
    spark: SparkSession, data_dir: str, score: str = "ext_source_2"
) -> DataFrame:
    """Return the external score cutoff and the resulting defaults for each approval rate."""
    return risk.approval_cutoffs(inputs.load_clients(spark, data_dir, score), score)
