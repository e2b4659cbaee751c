"""Implied interest rates of previous loans."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions import annuity
from loanloom.operators.frames import filter_not_null
from loanloom.plans.history import has_status
from loanloom.schemas import LOAN_ID

LEAST_MONTHLY_RATE = 0.0001
GREATEST_MONTHLY_RATE = 1.0
_NEWTON_STEPS = 6


def solve_implied_interest_rate(previous_applications: DataFrame) -> DataFrame:
    """Solve for the interest rate at which each approved loan's instalments exactly amortise its principal.

    Rates are null if there is no solution between 0.01% and 100% per month. The solver starts from the
    perpetuity rate, an upper bound, and runs a fixed number of Newton iterations as plain projections.
    """
    term_columns = ["amt_credit", "amt_annuity", "cnt_payment"]
    principal, instalment, months = map(F.col, term_columns)
    is_valid_loan = (
        has_status("Approved") & (principal > 0) & (instalment > 0) & (months > 0)
    )
    loans = (
        filter_not_null(previous_applications, LOAN_ID)
        .filter(is_valid_loan)
        .select(LOAN_ID, *term_columns)
        .distinct()
    )

    min_log_rate = F.lit(math.log1p(LEAST_MONTHLY_RATE))
    max_log_rate = F.lit(math.log1p(GREATEST_MONTHLY_RATE))
    target_log_pv = F.col("goal")
    log_rate = F.col("growth")
    tolerance = 1e-14
    has_solution = target_log_pv.between(
        annuity.log_present_value(max_log_rate, months) - tolerance,
        annuity.log_present_value(min_log_rate, months) + tolerance,
    )
    initial_log_rate = F.greatest(
        min_log_rate, F.least(F.log1p(instalment / principal), max_log_rate)
    )
    newton_step = (
        annuity.log_present_value(log_rate, months) - target_log_pv
    ) / annuity.macaulay_duration(log_rate, months)
    next_log_rate = F.greatest(
        min_log_rate, F.least(log_rate + newton_step, max_log_rate)
    )

    estimates = loans.withColumns(
        {"goal": F.log(principal / instalment), "growth": initial_log_rate}
    )
    for _ in range(_NEWTON_STEPS):
        estimates = estimates.withColumn("growth", next_log_rate)
    return estimates.select(
        LOAN_ID,
        *term_columns,
        F.when(has_solution, F.expm1(log_rate)).alias("monthly_rate"),
        F.when(has_solution, F.expm1(12 * log_rate)).alias("annual_rate"),
    )
