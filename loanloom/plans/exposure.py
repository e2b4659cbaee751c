"""Current credit exposure: loss provisions for open loans, debt service per client, and connected clients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numeric import sum_or_zero
from loanloom.operators.frames import union_all_by_name, filter_not_null
from loanloom.operators.graph import connected_components
from loanloom.operators.joins import salted_join
from loanloom.plans import arrears
from loanloom.plans.history import deduplicate_credits
from loanloom.plans.silver import aggregate_by_client
from loanloom.schemas import CLIENT_ID, DAYS_PER_MONTH, EXTERNAL_CREDIT_ID, LOAN_ID

# Debt with no repayment schedule, such as a card balance, is assumed to be repaid in this many equal instalments.
REVOLVING_MONTHS = 20


def get_open_loans(
    previous_applications: DataFrame,
    pos_statements: DataFrame,
    card_statements: DataFrame,
) -> DataFrame:
    """Return the open loans from ``arrears.get_latest_loan_status`` with ``dpd``, ``months_left`` and ``instalment``.

    An open loan is excluded only if it is known to be paid off and is not past due. A loan in arrears after its
    term owes one instalment per month past due, rounded up. The instalment of a POS or cash loan comes from its
    application. Values not available from a statement or application are null.
    """
    remaining = F.col("left_to_pay")
    dpd = F.col("dpd")
    is_card = F.col("product") == "card"
    instalments_owed = F.when(remaining > 0, remaining).when(
        dpd > 0, F.ceil(dpd / DAYS_PER_MONTH)
    )
    card_instalment = F.when(remaining < 0, 0).otherwise(remaining) / REVOLVING_MONTHS
    annuities = (
        previous_applications.filter(F.col("amt_annuity") > 0)
        .groupBy(LOAN_ID)
        .agg(F.max("amt_annuity").alias("annuity"))
    )
    return (
        arrears.get_latest_loan_status(pos_statements, card_statements)
        .filter(F.col("is_open") & (remaining.isNull() | (remaining > 0) | (dpd > 0)))
        .join(annuities, LOAN_ID, "left")
        .select(
            *arrears.LOAN_KEY,
            CLIENT_ID,
            F.zeroifnull(dpd).alias("dpd"),
            F.when(is_card, REVOLVING_MONTHS)
            .otherwise(instalments_owed)
            .cast("int")
            .alias("months_left"),
            F.when(is_card, card_instalment)
            .otherwise(F.col("annuity"))
            .alias("instalment"),
        )
    )


def compute_loss_provisions(
    loans: DataFrame, statements: DataFrame, loss_given_default: float = 0.45
) -> DataFrame:
    """Compute expected credit loss per product and impairment stage for the loans from ``get_open_loans``.

    Stage 1 (up to 30 DPD) covers defaults in the next 12 months, stage 2 (up to 90 DPD) covers the loan's
    remaining lifetime, and stage 3 is in default. Default probabilities come from the product's roll rates.
    ``n_unpriced`` counts loans with no provision because the instalment, term or roll rates are missing.
    """
    bucket = F.col("start_bucket")
    stage = F.col("stage")
    months_left = F.col("months_left")
    exposure = F.col("instalment") * months_left
    risk_segments = (
        loans.withColumn("start_bucket", arrears.dpd_bucket("dpd"))
        .withColumn(
            "stage",
            F.when(bucket <= 1, 1)
            .when(bucket < arrears.DEFAULT_BUCKET, 2)
            .otherwise(3),
        )
        .withColumn(
            "horizon",
            F.when(stage == 1, F.least(months_left, F.lit(12))).when(
                stage == 2, months_left
            ),
        )
        .groupBy("product", "stage", "start_bucket", "horizon")
        .agg(
            F.count("*").alias("n"),
            F.count(exposure).alias("n_known"),
            sum_or_zero(exposure).alias("owed"),
        )
    )
    provision = (
        F.col("owed")
        * F.when(stage == 3, 1.0).otherwise(F.col("p_default"))
        * loss_given_default
    )
    return (
        arrears.with_default_probability(risk_segments, statements)
        .groupBy("product", "stage")
        .agg(
            F.sum("n").alias("n_loans"),
            F.sum(F.col("n") - F.nvl2(provision, "n_known", F.lit(0))).alias(
                "n_unpriced"
            ),
            F.sum("owed").alias("exposure"),
            sum_or_zero(provision).alias("provision"),
        )
        .withColumn("coverage", F.try_divide("provision", "exposure"))
    )


def compute_debt_service(
    clients: DataFrame, loans: DataFrame, bureau: DataFrame
) -> DataFrame:
    """Compute each valid client's monthly debt service, including the new credit, and its ratio to income.

    Sums the new instalment, the instalments from ``get_open_loans``, and active external debts, deduplicated
    and spread evenly over their remaining term. Debt with no future end date is treated as revolving.
    ``n_unpriced`` counts internal loans with an unknown instalment; if it is nonzero, the ratio is a lower bound.
    """
    days_left = F.col("days_credit_enddate")
    debt = F.col("amt_credit_sum_debt")
    months_left = F.when(days_left > 0, F.ceil(days_left / DAYS_PER_MONTH)).otherwise(
        REVOLVING_MONTHS
    )
    external_debts = deduplicate_credits(bureau).filter(
        (F.col("credit_active") == "Active") & (debt > 0)
    )
    n_unpriced = F.count_if(F.isnull("instalment")).alias("n_unpriced")
    instalment_cols = ["new_instalment", "own_instalments", "external_instalments"]
    ratio = sum(map(F.col, instalment_cols)) / F.col("amt_income_total")
    return (
        clients.withColumnRenamed("amt_annuity", "new_instalment")
        .join(
            aggregate_by_client(
                loans, F.sum("instalment").alias("own_instalments"), n_unpriced
            ),
            CLIENT_ID,
            "left",
        )
        .join(
            aggregate_by_client(
                external_debts, F.sum(debt / months_left).alias("external_instalments")
            ),
            CLIENT_ID,
            "left",
        )
        .fillna(0, [*instalment_cols[1:], "n_unpriced"])
        .select(
            CLIENT_ID, *instalment_cols, ratio.alias("debt_service_ratio"), "n_unpriced"
        )
    )


def find_connected_clients(clients: DataFrame, *credit_links: DataFrame) -> DataFrame:
    """Find groups of clients who share external credits, directly or transitively, and so form a single risk.

    Each DataFrame in ``credit_links`` maps clients to credits they hold, co-sign or guarantee. ``group_id`` is the
    group's minimum client ID. ``group_credit`` and ``group_defaults`` are summed over its valid members'
    applications. Each holder is linked only to the credit's minimum client ID, which avoids all-pairs edges.
    """
    id_pairs = union_all_by_name(
        df.select(CLIENT_ID, EXTERNAL_CREDIT_ID) for df in credit_links
    )
    credit_holders = filter_not_null(id_pairs, CLIENT_ID, EXTERNAL_CREDIT_ID)
    shared_credits = (
        credit_holders.groupBy(EXTERNAL_CREDIT_ID)
        .agg(
            F.min(CLIENT_ID).alias("least_holder"),
            F.max(CLIENT_ID).alias("greatest_holder"),
        )
        .filter(F.col("least_holder") < F.col("greatest_holder"))
    )
    edges = salted_join(
        shared_credits, credit_holders, EXTERNAL_CREDIT_ID, "inner"
    ).select(CLIENT_ID, "least_holder")
    members = connected_components(edges).toDF(CLIENT_ID, "group_id")
    groups = (
        members.join(clients, CLIENT_ID, "left")
        .groupBy("group_id")
        .agg(
            F.count("*").alias("n_members"),
            sum_or_zero("amt_credit").alias("group_credit"),
            sum_or_zero("target").alias("group_defaults"),
        )
    )
    return salted_join(groups, members, "group_id", "inner").select(
        CLIENT_ID, *groups.columns
    )
