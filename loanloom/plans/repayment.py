"""Loan repayment analysis: instalment settlement, monthly collections and early repayment."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions import exact_sums
from loanloom.functions.numeric import sum_or_zero
from loanloom.operators.frames import filter_not_null
from loanloom.operators.skew import apply_with_single_shuffle
from loanloom.schemas import DAYS_PER_MONTH, LOAN_ID

INSTALMENT_KEY = (LOAN_ID, "num_instalment_version", "num_instalment_number")


def _to_cents(column_name: str) -> Column:
    """Round an amount to two decimal places, with ties rounded away from zero.

    Most amounts are already whole cents, and checking for that is far cheaper than rounding.
    """
    amount = F.col(column_name)
    return F.when(F.rint(amount * 100) / 100 == amount, amount).otherwise(
        F.round(amount, 2)
    )


def _compute_settlement(payments: DataFrame, bands: Sequence[int]) -> DataFrame:
    payment_day = F.col("days_entry_payment")
    paid_columns = {band: f"paid_{index}" for index, band in enumerate(bands)}
    daily_payments = (
        filter_not_null(payments, *INSTALMENT_KEY)
        .distinct()
        .withColumn(
            "payment", F.when(payment_day.isNotNull(), _to_cents("amt_payment"))
        )
        .groupBy(*INSTALMENT_KEY, payment_day)
        .agg(
            F.min("days_instalment").alias("due_day"),
            F.max(_to_cents("amt_instalment")).alias("due"),
            (F.count("payment") > 0).alias("pays"),
            *[
                F.sum(units).alias(paid_columns[band])
                for band, units in exact_sums.split_by_band(
                    F.col("payment"), bands
                ).items()
            ],
        )
    )
    running_window = Window.partitionBy(*INSTALMENT_KEY).orderBy(payment_day)
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_totals = {
        f"{name}_so_far": F.sum(name).over(running_window)
        for name in paid_columns.values()
    }
    is_fully_paid = exact_sums.is_total_at_least(
        dict(zip(bands, map(F.col, running_totals))),
        exact_sums.split_by_band(F.col("due"), bands),
    )
    return (
        daily_payments.withColumns(
            {"due": F.max("due").over(unbounded_window), **running_totals}
        )
        .withColumn(
            "settled_day",
            F.when(F.col("pays") & F.isnotnull("due") & is_fully_paid, payment_day),
        )
        .groupBy(*INSTALMENT_KEY)
        .agg(
            F.min("due_day").alias("due_day"),
            F.max("due").alias("amt_due"),
            exact_sums.band_sums_to_double(
                {band: F.sum(name) for band, name in paid_columns.items()}
            ).alias("amt_paid"),
            F.min("settled_day").alias("settled_day"),
        )
    )


def instalment_settlement(payments: DataFrame) -> DataFrame:
    """Aggregate partial payments by instalment and find the day each instalment was first paid in full.

    Amounts are compared in exact cents. Payments are summed per day before computing the running total, which
    nets out same-day reversals and bounds the window size by the number of calendar days.
    """
    bands = exact_sums.collect_bands(
        payments, _to_cents("amt_instalment"), _to_cents("amt_payment")
    )
    instalments = apply_with_single_shuffle(
        filter_not_null(payments, LOAN_ID),
        LOAN_ID,
        partial(_compute_settlement, bands=bands),
    )
    days_after_due = F.col("settled_day").cast("bigint") - F.col("due_day")
    return instalments.withColumn(
        "days_late", F.when(days_after_due < 0, 0).otherwise(days_after_due)
    )


def collections_by_month(
    instalments: DataFrame, grace_days: Sequence[int] = (0, 30, 90)
) -> DataFrame:
    """Compute each month's amount due, shortfall, and share of the amount due settled within each grace period.

    ``instalments`` is the output of ``instalment_settlement``. An overpayment on one instalment does not
    offset a shortfall on another.
    """
    amount_due = F.col("amt_due")
    settled_shares = [
        (
            sum_or_zero(F.when(F.col("days_late") <= days, amount_due))
            / F.sum(amount_due)
        ).alias(f"settled_within_{days}")
        for days in grace_days
    ]
    return (
        instalments.filter(F.col("due_day").isNotNull() & (amount_due > 0))
        .groupBy(
            F.floor(F.col("due_day") / DAYS_PER_MONTH).cast("int").alias("due_month")
        )
        .agg(
            F.count("*").alias("n_instalments"),
            F.sum(amount_due).alias("amt_due"),
            F.sum(F.greatest(amount_due - F.col("amt_paid"), F.lit(0.0))).alias(
                "amt_short"
            ),
            *settled_shares,
        )
    )


def summarise_early_repayment(pos_statements: DataFrame) -> DataFrame:
    """Compute the number of POS and cash loans repaid early and the average months saved, per loan term.

    A loan's scheduled end is the latest month implied by the remaining instalments on any of its statements.
    """
    month = F.col("months_balance").cast("bigint")
    remaining_instalments = F.col("cnt_instalment_future")
    scheduled_end = F.max(
        F.when(remaining_instalments > 0, month + remaining_instalments)
    )
    actual_end = F.min(F.when(F.col("name_contract_status") == "Ended", month))
    loans = (
        filter_not_null(pos_statements, LOAN_ID, "months_balance")
        .groupBy(LOAN_ID)
        .agg(
            F.max("cnt_instalment").alias("term"),
            (scheduled_end - actual_end).alias("months_saved"),
        )
    )
    months_saved = F.col("months_saved")
    return loans.groupBy("term").agg(
        F.count("*").alias("n_loans"),
        F.count(months_saved).alias("n_ended"),
        F.count_if(months_saved > 0).alias("n_early"),
        F.avg((months_saved > 0).cast("int")).alias("early_share"),
        F.avg(F.when(months_saved > 0, months_saved)).alias("avg_months_saved"),
    )
