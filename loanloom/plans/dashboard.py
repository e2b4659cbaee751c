"""Dashboard aggregations: four KPIs and the source tables for the charts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.plans.marts import MARKETING, PORTFOLIO, RISK
from loanloom.schemas import CONTRACT_TYPE

# Display labels for the two values of the default flag.
NO_DEFAULT_LABEL = "Pas de defaut"
DEFAULT_LABEL = "Defaut"


def _target_label() -> Column:
    target = F.col("target")
    return (
        F.when(target == 0, NO_DEFAULT_LABEL)
        .when(target == 1, DEFAULT_LABEL)
        .alias("target_label")
    )


def _mean_amounts() -> list[Column]:
    return [
        F.avg("amt_credit").alias("credit_moyen"),
        F.avg("amt_income_total").alias("revenu_moyen"),
    ]


def compute_kpis(risk_mart: DataFrame) -> DataFrame:
    """Compute client and default counts, plus mean credit and income truncated to integers."""
    return risk_mart.agg(
        F.count("*").alias("total"),
        F.sum("target").alias("defauts"),
        F.avg("amt_credit").try_cast("bigint").alias("avg_credit"),
        F.avg("amt_income_total").try_cast("bigint").alias("avg_income"),
    )


def compute_marketing_profile(marketing_mart: DataFrame) -> DataFrame:
    """Aggregate clients without credit history by contract type and gender."""
    grouped = marketing_mart.groupBy(CONTRACT_TYPE, "code_gender")
    return grouped.agg(F.count("*").alias("nb_clients"), *_mean_amounts())


def count_by_default_status(risk_mart: DataFrame) -> DataFrame:
    """Count clients by default status."""
    return risk_mart.groupBy("target").agg(
        _target_label(), F.count("*").alias("nb_clients")
    )


def average_by_default_status(risk_mart: DataFrame) -> DataFrame:
    """Compute averages by default status. The external credit average covers only clients with a credit history."""
    avg_external_credits = F.avg("nb_credits_externes").alias("nb_credits_ext")
    return risk_mart.groupBy("target").agg(
        _target_label(), *_mean_amounts(), avg_external_credits
    )


def _aggregate_by_contract_type(portfolio_mart: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name) for name in ("nb_clients", "nb_defauts", "total_credit")
    ]
    return portfolio_mart.groupBy(CONTRACT_TYPE).agg(
        *sums, F.avg("taux_defaut").alias("taux_defaut")
    )


def compute_contract_totals(portfolio_mart: DataFrame) -> DataFrame:
    """Compute totals and the unweighted mean regional default rate per contract type, by descending total credit.

    The unpartitioned window is safe because there are only a few contract types.
    """
    sort_position = F.row_number().over(
        Window.orderBy(F.desc("total_credit"), CONTRACT_TYPE)
    )
    return (
        _aggregate_by_contract_type(portfolio_mart)
        .select(
            CONTRACT_TYPE,
            "nb_clients",
            "total_credit",
            "taux_defaut",
            sort_position.alias("sort_position"),
        )
        .orderBy("sort_position")
    )


def compute_contract_default_rates(portfolio_mart: DataFrame) -> DataFrame:
    """Compute the unweighted and client-weighted mean of regional default rates per contract type.

    The unweighted mean treats all regions equally regardless of size; the weighted mean is the true overall rate.
    """
    weighted_rate = (F.col("nb_defauts") / F.col("nb_clients")).alias(
        "taux_defaut_pondere"
    )
    totals = _aggregate_by_contract_type(portfolio_mart)
    return totals.select(
        CONTRACT_TYPE, "taux_defaut", "nb_defauts", "nb_clients", weighted_rate
    )


def build_dashboard_tables(marts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the six dashboard tables from the three marts. Both mappings are keyed by table name."""
    return {
        "dashboard_kpis": compute_kpis(marts[RISK]),
        "marketing_profile": compute_marketing_profile(marts[MARKETING]),
        "default_split": count_by_default_status(marts[RISK]),
        "default_group_averages": average_by_default_status(marts[RISK]),
        "contract_totals": compute_contract_totals(marts[PORTFOLIO]),
        "contract_default_rates": compute_contract_default_rates(marts[PORTFOLIO]),
    }
