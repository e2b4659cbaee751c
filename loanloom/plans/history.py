"""Client-level indicators from the six history tables.

Each plan is a chain of aggregations from fine to coarse grain. Rows are pre-aggregated before the shuffle by
client, so a skewed key, such as a pooled account with a large share of a table, costs no more than any other.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions import month_sets
from loanloom.functions.numeric import sum_or_zero
from loanloom.operators.dedup import last_per_key
from loanloom.operators.frames import union_all_by_name, filter_not_null
from loanloom.operators.joins import salted_join
from loanloom.operators.skew import apply_with_single_shuffle
from loanloom.plans.marts import RISK_COLUMNS
from loanloom.plans.silver import (
    compute_credit_ranks,
    external_credit_measures,
    payment_measures,
    aggregate_by_client,
)
from loanloom.schemas import CLIENT_ID, EXTERNAL_CREDIT_ID, LOAN_ID

FIRST_RECENT_MONTH = -11
FIRST_RECENT_DAY = -365

# Monthly external credit statuses that give the number of months in arrears.
_ARREARS_LEVELS = ("0", "1", "2", "3", "4", "5")

# Statuses of applications that the lender was willing to fund.
OFFERED_STATUSES = ("Approved", "Withdrawn", "Lapsed")

WIDE_RISK_MART = "dm_risque_wide"
WIDE_INDICATORS = (
    "n_active",
    "debt_to_income",
    "n_late_months",
    "worst_level",
    "n_requests",
    "refusal_rate",
    "late_share",
    "max_delay",
    "current_balance",
    "utilisation",
    "instalments_left",
    "worst_dpd",
)


def deduplicate_credits(bureau: DataFrame) -> DataFrame:
    """Keep one report per client and external credit, preferring the highest credit amount, then debt.

    Reports with a null credit ID are deduplicated on their values instead.
    """
    priority_columns = ["amt_credit_sum", "amt_credit_sum_debt"]
    value_columns = priority_columns + [
        name
        for name in bureau.columns
        if name not in (CLIENT_ID, EXTERNAL_CREDIT_ID, *priority_columns)
    ]
    reports = filter_not_null(bureau, CLIENT_ID).withColumn(
        "_unnamed", F.when(F.isnull(EXTERNAL_CREDIT_ID), F.struct(*value_columns))
    )
    return last_per_key(
        reports, [CLIENT_ID, EXTERNAL_CREDIT_ID, "_unnamed"], value_columns
    ).drop("_unnamed")


def has_status(*statuses: str) -> Column:
    """Return a predicate matching previous applications with one of ``statuses`` (exact, case-sensitive)."""
    return F.col("name_contract_status").isin(*statuses)


def _exposure_measures() -> list[Column]:
    is_active = F.col("credit_active") == "Active"
    return [
        F.count_if(is_active).alias("n_active"),
        F.sum(F.when(is_active, F.col("amt_credit_sum"))).alias("active_credit"),
        F.sum(F.when(is_active, F.col("amt_credit_sum_debt"))).alias("active_debt"),
        F.max("credit_day_overdue").alias("max_days_overdue"),
        F.max("days_credit").alias("last_credit_day"),
    ]


def _with_exposure(clients: DataFrame, bureau_by_client: DataFrame) -> DataFrame:
    return (
        clients.join(bureau_by_client, CLIENT_ID, "left")
        .fillna(0, ["n_active", "active_credit", "active_debt"])
        .withColumn("debt_to_income", F.col("active_debt") / F.col("amt_income_total"))
    )


def bureau_exposure(clients: DataFrame, bureau: DataFrame) -> DataFrame:
    """Compute each valid client's outstanding debt to other lenders and debt-to-income ratio."""
    exposure_columns = ["n_active", "active_credit", "active_debt", "debt_to_income"]
    exposure = _with_exposure(
        clients, aggregate_by_client(bureau, *_exposure_measures())
    )
    return exposure.select(
        CLIENT_ID, *exposure_columns, "max_days_overdue", "last_credit_day"
    )


def _aggregate_arrears_per_credit(bureau_balance: DataFrame) -> DataFrame:
    arrears_level = F.col("status").cast("int")
    month = F.col("months_balance")
    bit_position = month_sets.month_bit_position(month)
    arrears_by_bitmap = (
        filter_not_null(bureau_balance, EXTERNAL_CREDIT_ID, "months_balance")
        .filter(F.col("status").isin(*_ARREARS_LEVELS))
        .groupBy(EXTERNAL_CREDIT_ID, month_sets.month_bitmap_index(month))
        .agg(
            month_sets.size(month_sets.collect(bit_position)).alias("n_months"),
            month_sets.size(month_sets.collect(bit_position, arrears_level > 0)).alias(
                "n_late_months"
            ),
            F.max(arrears_level).alias("worst_level"),
            F.max(F.when(month >= FIRST_RECENT_MONTH, arrears_level)).alias(
                "worst_recent_level"
            ),
            F.max(F.when(arrears_level > 0, month)).alias("last_late_month"),
        )
    )
    return arrears_by_bitmap.groupBy(EXTERNAL_CREDIT_ID).agg(
        *_arrears_rollup_measures()
    )


def _arrears_rollup_measures() -> list[Column]:
    return [
        *[F.sum(name).alias(name) for name in ("n_months", "n_late_months")],
        *[
            F.max(name).alias(name)
            for name in ("worst_level", "worst_recent_level", "last_late_month")
        ],
    ]


def bureau_arrears_history(bureau: DataFrame, bureau_balance: DataFrame) -> DataFrame:
    """Summarise each client's arrears at other lenders. A restated month counts once, at its highest level."""
    client_credits = filter_not_null(bureau, CLIENT_ID).select(
        CLIENT_ID, EXTERNAL_CREDIT_ID
    )
    credit_arrears = salted_join(
        _aggregate_arrears_per_credit(bureau_balance),
        client_credits,
        EXTERNAL_CREDIT_ID,
        "inner",
    ).distinct()
    return aggregate_by_client(
        credit_arrears,
        F.count("*").alias("n_reported_credits"),
        *_arrears_rollup_measures()
    )


def summarise_previous_applications(previous_applications: DataFrame) -> DataFrame:
    """Summarise each client's previous applications to this lender: approvals, refusals and latest decision."""
    is_approved = has_status("Approved")
    n_refused = F.count_if(has_status("Refused"))
    latest_decision = F.max(F.struct("days_decision", LOAN_ID, "name_contract_status"))
    return aggregate_by_client(
        previous_applications,
        F.count("*").alias("n_requests"),
        F.count_if(is_approved).alias("n_approved"),
        n_refused.alias("n_refused"),
        (n_refused / F.count("*")).alias("refusal_rate"),
        sum_or_zero(F.when(is_approved, F.col("amt_credit"))).alias("approved_credit"),
        latest_decision["days_decision"].alias("last_decision_day"),
        latest_decision["name_contract_status"].alias("last_status"),
    )


def _punctuality_measures() -> list[Column]:
    days_after_due = F.col("days_entry_payment").cast("bigint") - F.col(
        "days_instalment"
    )
    delay = F.when(days_after_due < 0, 0).otherwise(days_after_due)
    late_flag = (delay > 0).cast("int")
    return [
        F.count_if(F.col("days_entry_payment").isNull()).alias("n_unpaid"),
        F.count(delay).alias("n_dated"),
        sum_or_zero(late_flag).alias("n_late"),
        F.avg(late_flag).alias("late_share"),
        F.avg(delay).alias("avg_delay"),
        F.max(delay).alias("max_delay"),
        F.avg(F.when(F.col("days_instalment") >= FIRST_RECENT_DAY, late_flag)).alias(
            "recent_late_share"
        ),
    ]


def summarise_payment_behaviour(payments: DataFrame) -> DataFrame:
    """Summarise each client's payment punctuality, overall and for instalments due in the last year."""
    return aggregate_by_client(payments, *_punctuality_measures())


def _aggregate_usage_per_card(card_statements: DataFrame) -> DataFrame:
    balance = F.col("amt_balance")
    limit = F.col("amt_credit_limit_actual")
    monthly_statements = last_per_key(
        card_statements,
        [LOAN_ID, CLIENT_ID, "months_balance"],
        ["amt_balance", "amt_credit_limit_actual"],
    )
    return monthly_statements.groupBy(LOAN_ID, CLIENT_ID).agg(
        F.max_by(balance, "months_balance").alias("current_balance"),
        F.sum(F.when(limit > 0, balance)).alias("balances"),
        F.sum(F.when(limit > 0, limit)).alias("limits"),
        F.max(F.when(limit > 0, balance / limit)).alias("peak_utilisation"),
        F.count_if((limit > 0) & (balance > limit)).alias("n_over_limit"),
    )


def card_usage(card_statements: DataFrame) -> DataFrame:
    """Summarise each client's current card balance and utilisation. A restated month uses its highest balance."""
    valid_statements = filter_not_null(
        card_statements, CLIENT_ID, LOAN_ID, "months_balance", "amt_balance"
    )
    usage_by_card = apply_with_single_shuffle(
        valid_statements, LOAN_ID, _aggregate_usage_per_card
    )
    return aggregate_by_client(
        usage_by_card,
        F.count("*").alias("n_cards"),
        F.sum("current_balance").alias("current_balance"),
        (F.sum("balances") / F.sum("limits")).alias("utilisation"),
        F.max("peak_utilisation").alias("peak_utilisation"),
        F.sum("n_over_limit").alias("n_over_limit"),
    )


def summarise_pos_loans(pos_statements: DataFrame) -> DataFrame:
    """Summarise each client's point-of-sale (POS) and cash loans as of their latest statements."""
    latest_statement = F.max(
        F.struct("months_balance", "sk_dpd", "cnt_instalment_future")
    )
    loans = (
        filter_not_null(pos_statements, CLIENT_ID, LOAN_ID, "months_balance")
        .groupBy(LOAN_ID, CLIENT_ID)
        .agg(latest_statement.alias("latest"), F.max("sk_dpd").alias("worst_dpd"))
    )
    remaining_instalments = F.col("latest.cnt_instalment_future")
    return aggregate_by_client(
        loans,
        F.count("*").alias("n_loans"),
        F.count_if(remaining_instalments > 0).alias("n_open_loans"),
        sum_or_zero(F.when(remaining_instalments > 0, remaining_instalments)).alias(
            "instalments_left"
        ),
        F.max("latest.sk_dpd").alias("current_dpd"),
        F.max("worst_dpd").alias("worst_dpd"),
    )


def with_all_indicators(
    clients: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Enrich valid ``clients`` with the Silver measures and every indicator in this module.

    Measures over the same table share one aggregation, and the joins reuse each side's existing partitioning.
    """
    bureau = sources["bureau"]
    enriched = _with_exposure(
        clients,
        aggregate_by_client(bureau, *external_credit_measures(), *_exposure_measures()),
    )
    for indicators in (
        aggregate_by_client(
            sources["installments_payments"],
            *payment_measures(),
            *_punctuality_measures()
        ),
        bureau_arrears_history(bureau, sources["bureau_balance"]),
        summarise_previous_applications(sources["previous_application"]),
        card_usage(sources["credit_card_balance"]),
        summarise_pos_loans(sources["pos_cash_balance"]),
    ):
        enriched = enriched.join(indicators, CLIENT_ID, "left")
    return enriched


def build_wide_risk_mart(
    clients: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Build the risk mart with two additional indicators from each history table."""
    enriched = with_all_indicators(clients, sources).join(
        compute_credit_ranks(clients), CLIENT_ID, "left"
    )
    return enriched.select(*RISK_COLUMNS, *WIDE_INDICATORS)


def classify_prospects(
    prospects: DataFrame,
    previous_applications: DataFrame,
    loan_tables: Sequence[DataFrame],
) -> DataFrame:
    """Classify ``prospects`` as new clients, previous applicants or borrowers of this lender.

    A client is a borrower if they have an approved application or a row in any of the ``loan_tables``.
    """
    applications_by_client = aggregate_by_client(
        previous_applications,
        F.count_distinct(LOAN_ID).alias("n_requests"),
        F.bool_or(has_status("Approved")).alias("was_approved"),
    )
    borrowers = aggregate_by_client(
        union_all_by_name(table.select(CLIENT_ID) for table in loan_tables),
        F.lit(True).alias("has_loan"),
    )
    relationship = (
        F.when(F.col("was_approved") | F.col("has_loan"), "borrower")
        .when(F.col("n_requests").isNotNull(), "applicant")
        .otherwise("new")
    )
    return (
        prospects.join(applications_by_client, CLIENT_ID, "left")
        .join(borrowers, CLIENT_ID, "left")
        .select(
            CLIENT_ID,
            "amt_credit",
            "amt_income_total",
            "n_requests",
            relationship.alias("relationship"),
        )
        .fillna(0, ["n_requests"])
    )
