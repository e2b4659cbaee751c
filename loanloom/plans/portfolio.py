"""Credit distribution and concentration by region, contract type and borrower."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numeric import integer_divide
from loanloom.operators.joins import salted_join
from loanloom.operators.ordering import with_running_totals
from loanloom.plans.marts import finalise_portfolio_measures
from loanloom.schemas import CLIENT_ID, CONTRACT_TYPE, REGION

# Indexed by grouping ID: the high bit is set when region is rolled up, the low bit when contract type is.
_GRAINS = ["region_contract", "region", "contract", "total"]
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def rollup_portfolio(portfolio: DataFrame) -> DataFrame:
    """Add region subtotals, contract type subtotals and a grand total to the portfolio mart."""
    totals = portfolio.cube(REGION, CONTRACT_TYPE).agg(
        F.lit(_GRAINS)[F.grouping_id().cast("int")].alias("grain"),
        *[
            F.sum(name).alias(name)
            for name in ("nb_clients", "total_credit", "nb_defauts")
        ],
    )
    return finalise_portfolio_measures(
        totals.filter(F.col("nb_clients") > 0), ["grain", REGION, CONTRACT_TYPE]
    )


def compute_region_concentration(clients: DataFrame) -> DataFrame:
    """Compute each region's share of total credit, exact median credit and top-decile credit share."""
    value_counts = clients.groupBy(REGION, "amt_credit").agg(F.count("*").alias("n"))
    credit, n, n_before, n_total = map(
        F.col, ("amt_credit", "n", "n_before", "n_total")
    )

    def get_credit_at_rank(rank: Column) -> Column:
        return F.max(F.when(rank.between(n_before + 1, n_before + n), credit))

    n_below_top_decile = n_total - integer_divide(n_total + 9, 10)
    n_in_top_decile = F.greatest(
        F.least(n_before + n - n_below_top_decile, n), F.lit(0)
    )
    median_terms = [
        get_credit_at_rank(integer_divide(n_total + offset, 2)) / 2 for offset in (1, 2)
    ]
    region_credit = F.sum(credit * n)
    region_stats = (
        with_running_totals(value_counts, ["amt_credit"], ["n"], [REGION])
        .groupBy(REGION)
        .agg(
            F.sum(n).alias("nb_clients"),
            region_credit.alias("total_credit"),
            sum(median_terms).alias("median_credit"),
            (F.sum(credit * n_in_top_decile) / region_credit).alias("top_tenth_share"),
        )
    )
    portfolio_share = (
        F.col("total_credit") / value_counts.select(region_credit).scalar()
    ).alias("portfolio_share")
    return region_stats.select(
        REGION,
        "nb_clients",
        "total_credit",
        portfolio_share,
        "median_credit",
        "top_tenth_share",
    )


def estimate_amount_quantiles(
    clients: DataFrame,
    payments: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate percentiles of credit, income and payments per contract type using mergeable sketches."""
    payment_amounts = payments.select(CLIENT_ID, "amt_payment").filter(
        F.col("amt_payment").isNotNull()
    )
    enriched_payments = salted_join(
        clients.select(CLIENT_ID, CONTRACT_TYPE), payment_amounts, CLIENT_ID, "inner"
    )
    values = clients.unpivot(
        CONTRACT_TYPE, ["amt_credit", "amt_income_total"], "measure", "value"
    ).union(
        enriched_payments.select(CONTRACT_TYPE, F.lit("amt_payment"), "amt_payment")
    )
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        values.groupBy("measure", CONTRACT_TYPE)
        .agg(F.count("*").alias("n_values"), estimates.alias("estimate"))
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "measure",
            CONTRACT_TYPE,
            "n_values",
            F.inline(F.arrays_zip("percentile", "estimate")),
        )
        .select("measure", CONTRACT_TYPE, "percentile", "n_values", "estimate")
    )
