"""Loan origination analysis: channels, decisions and outcomes of previous applications.

Windows run over one row per client and day, so partition size is bounded by the number of calendar days,
even for a pooled account.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions import exact_sums
from loanloom.functions.numeric import sum_or_zero
from loanloom.operators.dedup import last_per_key
from loanloom.operators.frames import explode_rows, filter_not_null
from loanloom.plans.arrears import BAD_DPD_THRESHOLD
from loanloom.plans.history import OFFERED_STATUSES, deduplicate_credits, has_status
from loanloom.plans.repayment import instalment_settlement
from loanloom.plans.silver import aggregate_by_client
from loanloom.schemas import CLIENT_ID, CONTRACT_TYPE, LOAN_ID

_DAY = "days_decision"


def _flag_first_payment_defaults(payments: DataFrame) -> DataFrame:
    """Flag each loan with 1 if no version of its first instalment was settled within ``BAD_DPD_THRESHOLD`` days.

    Instalments that fell due too recently to assess are excluded.
    """
    first_instalments = instalment_settlement(
        payments.filter(F.col("num_instalment_number") == 1)
    )
    default_flag = F.when(F.col("days_late") <= BAD_DPD_THRESHOLD, 0).otherwise(1)
    return (
        first_instalments.filter(F.col("due_day") < -BAD_DPD_THRESHOLD)
        .groupBy(LOAN_ID)
        .agg(F.min(default_flag).alias("missed_first"))
    )


def channel_quality(
    previous_applications: DataFrame, payments: DataFrame, statements: DataFrame
) -> DataFrame:
    """Compute application decision and loan performance metrics per sales channel and contract type.

    Restated applications are deduplicated to their latest decision. A loan is bad if it was ever over 30 days
    past due, and a first-payment default (a common fraud signal) if its first instalment was. The two rates
    only cover loans that have statements or an assessable first instalment, respectively.
    """
    applications = last_per_key(
        filter_not_null(previous_applications, LOAN_ID),
        [LOAN_ID],
        [_DAY, "name_contract_status", "channel_type", CONTRACT_TYPE],
    )
    arrears = statements.groupBy(LOAN_ID).agg(
        (F.max("dpd") > BAD_DPD_THRESHOLD).cast("int").alias("went_bad")
    )
    is_approved = has_status("Approved")
    return (
        applications.join(arrears, LOAN_ID, "left")
        .join(_flag_first_payment_defaults(payments), LOAN_ID, "left")
        .groupBy("channel_type", CONTRACT_TYPE)
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(is_approved).alias("n_loans"),
            (F.count_if(has_status("Refused")) / F.count("*")).alias("refusal_rate"),
            F.try_divide(
                F.count_if(is_approved), F.count_if(has_status(*OFFERED_STATUSES))
            ).alias("take_up_rate"),
            F.avg(F.when(is_approved, F.col("missed_first"))).alias(
                "first_payment_default_rate"
            ),
            F.avg(F.when(is_approved, F.col("went_bad"))).alias("bad_rate"),
        )
    )


def request_bursts(
    previous_applications: DataFrame, window_days: int = 30
) -> DataFrame:
    """Find clients who applied more than once within ``window_days`` days, a sign of distress or fraud.

    ``peak_requests`` is the highest application count in any rolling window, and ``peak_day`` is the last day
    it was reached. ``n_retries`` counts applications that follow a refusal within the same window.
    """
    client_window = Window.partitionBy(CLIENT_ID).orderBy(F.col(_DAY).cast("bigint"))
    rolling_counts = (
        filter_not_null(previous_applications, LOAN_ID, CLIENT_ID, _DAY)
        .groupBy(CLIENT_ID, LOAN_ID)
        .agg(F.max(_DAY).alias(_DAY), F.bool_or(has_status("Refused")).alias("refused"))
        .groupBy(CLIENT_ID, _DAY)
        .agg(F.count("*").alias("n"), F.bool_or("refused").alias("refused"))
        .withColumn(
            "in_span", F.sum("n").over(client_window.rangeBetween(1 - window_days, 0))
        )
        .withColumn(
            "after_refusal",
            F.bool_or("refused").over(client_window.rangeBetween(1 - window_days, -1)),
        )
    )
    client_stats = aggregate_by_client(
        rolling_counts,
        F.sum("n").alias("n_requests"),
        F.max("in_span").alias("peak_requests"),
        F.max_by(_DAY, F.struct("in_span", _DAY)).alias("peak_day"),
        sum_or_zero(F.when(F.col("after_refusal"), F.col("n"))).alias("n_retries"),
    )
    return client_stats.filter(F.col("peak_requests") > 1)


def compute_external_credits_at_decision(
    previous_applications: DataFrame, bureau: DataFrame
) -> DataFrame:
    """Compute the client's external credit totals as of each previous application's decision day.

    Joining applications to credits would fan out quadratically for a pooled account. Instead, credit openings
    and closures become events, aggregated per client and day, whose running totals are read on decision days.
    """
    application_keys = [LOAN_ID, CLIENT_ID, _DAY]
    client_day_keys = [CLIENT_ID, _DAY]
    applications = (
        filter_not_null(previous_applications, *application_keys)
        .select(*application_keys)
        .distinct()
    )

    start_day = F.col("days_credit").cast("bigint") + 1
    end_day = F.when(
        F.col("days_enddate_fact").isNotNull(),
        F.greatest("days_enddate_fact", start_day),
    )
    event_rows = explode_rows(
        [{_DAY: start_day, "n_open": 1}, {_DAY: end_day, "n_open": -1}]
    )
    bands = exact_sums.collect_bands(bureau, F.col("amt_credit_sum"))
    band_columns = {band: f"units_{index}" for index, band in enumerate(bands)}
    credit_deltas = exact_sums.split_by_band(
        F.col("amt_credit_sum") * F.col("n_open"), bands
    )
    events = (
        filter_not_null(bureau, CLIENT_ID, "days_credit")
        .select(CLIENT_ID, "amt_credit_sum", event_rows)
        .filter(F.col(_DAY).isNotNull())
        .select(
            *client_day_keys,
            "n_open",
            F.greatest("n_open", F.lit(0)).alias("n_earlier"),
            *[units.alias(band_columns[band]) for band, units in credit_deltas.items()],
        )
    )

    measures = ["n_earlier", "n_open", *band_columns.values()]
    open_credit = exact_sums.band_sums_to_double(
        {band: F.col(name) for band, name in band_columns.items()}
    )
    running_window = Window.partitionBy(CLIENT_ID).orderBy(_DAY)
    decisions = applications.select(*client_day_keys, F.lit(True).alias("is_decision"))
    totals_at_decision = (
        events.unionByName(decisions, allowMissingColumns=True)
        .groupBy(*client_day_keys)
        .agg(
            F.bool_or("is_decision").alias("is_decision"),
            *[sum_or_zero(m).alias(m) for m in measures],
        )
        .withColumns({name: F.sum(name).over(running_window) for name in measures})
        .filter("is_decision")
        .select(
            *client_day_keys, "n_earlier", "n_open", open_credit.alias("open_credit")
        )
    )
    return applications.join(totals_at_decision, client_day_keys).select(
        *application_keys, "n_earlier", "n_open", "open_credit"
    )


def refusals_funded_elsewhere(
    previous_applications: DataFrame, bureau: DataFrame, within_days: int = 90
) -> DataFrame:
    """Find refused applications followed by an external credit within ``within_days``, with its performance.

    A lender cannot observe the performance of a refused loan, so this is the closest proxy for evaluating the
    refusal. Only credits from the first opening day after the refusal are reported: their total, and whether
    any is overdue or written off. Credits reported more than once are deduplicated.
    """
    refusals = (
        filter_not_null(previous_applications, LOAN_ID, CLIENT_ID, _DAY)
        .filter(has_status("Refused"))
        .select(LOAN_ID, CLIENT_ID, _DAY)
    )
    is_delinquent = (F.col("credit_day_overdue") > 0) | (
        F.col("credit_active") == "Written off"
    )
    credit_openings = filter_not_null(
        deduplicate_credits(bureau), "days_credit"
    ).select(
        CLIENT_ID,
        F.col("days_credit").alias(_DAY),
        "amt_credit_sum",
        is_delinquent.alias("is_troubled"),
    )
    daily_credit_summary = F.struct(
        F.col(_DAY).alias("days_credit"),
        sum_or_zero("amt_credit_sum").alias("external_credit"),
        (F.count_if("is_troubled") > 0).alias("is_troubled"),
    )
    lookahead_window = (
        Window.partitionBy(CLIENT_ID)
        .orderBy(F.desc(_DAY))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matched_refusal_days = (
        refusals.unionByName(credit_openings, allowMissingColumns=True)
        .groupBy(CLIENT_ID, _DAY)
        .agg(
            F.count(LOAN_ID).alias("n_refusals"),
            F.when(F.count(LOAN_ID) < F.count("*"), daily_credit_summary).alias(
                "opened"
            ),
        )
        .withColumn("next", F.last("opened", ignorenulls=True).over(lookahead_window))
        .filter(F.col("n_refusals") > 0)
        .select(CLIENT_ID, _DAY, "next.*")
        .filter(F.col("days_credit").cast("bigint") - F.col(_DAY) <= within_days)
    )
    return (
        refusals.distinct()
        .join(matched_refusal_days, [CLIENT_ID, _DAY])
        .select(LOAN_ID, *matched_refusal_days.columns)
    )
