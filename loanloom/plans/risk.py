"""Default risk analysis: default rates by segment, and the discriminatory power of features and scores.

All order statistics are exact. They are computed from running totals over distinct values, which avoids a
global sort of the clients.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.numeric import integer_divide
from loanloom.operators.frames import (
    create_literal_df,
    explode_rows,
    filter_not_null,
    join_labels,
)
from loanloom.operators.ordering import with_row_number, with_running_totals
from loanloom.plans.marts import RISK_COLUMNS
from loanloom.schemas import CLIENT_ID, CONTRACT_TYPE
from loanloom.sources.workspace import materialize

RISK_INDICATORS = tuple(
    name for name in RISK_COLUMNS if name not in (CLIENT_ID, "target")
)
EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")
CATEGORICAL_COLUMNS = (
    CONTRACT_TYPE,
    "flag_own_realty",
    "name_income_type",
    "name_education_type",
    "organization_type",
)


def count_outcomes(clients: DataFrame, *keys: str) -> DataFrame:
    """Count clients (``n``) and defaults (``bad``), grouped by ``keys``."""
    return clients.groupBy(*keys).agg(
        F.count("*").alias("n"), F.sum("target").alias("bad")
    )


def _decile(position: Column, total: Column) -> Column:
    return (integer_divide(10 * position, total) + 1).cast("int")


def compute_default_rate_by_burden_decile(clients: DataFrame) -> DataFrame:
    """Compute the default rate by exact decile of credit-to-income ratio, breaking ties by client ID.

    Clients with the same ratio are assigned to a decile as a group. Only groups that span a decile boundary
    are expanded to individual clients and sorted by client ID.
    """
    burden = (F.col("amt_credit") / F.col("amt_income_total")).alias("burden")
    client_burdens = clients.select(CLIENT_ID, "target", burden)
    offset = F.col("n_before")
    total = F.col("n_total")
    groups = with_running_totals(
        count_outcomes(client_burdens, "burden"), ["burden"], ["n"]
    )
    groups = groups.withColumn("decile", _decile(offset, total))
    spans_boundary = F.col("decile") != _decile(offset + F.col("n") - 1, total)

    boundary_groups = F.broadcast(
        groups.filter(spans_boundary).select("burden", offset, total)
    )
    boundary_clients = with_row_number(
        client_burdens.join(boundary_groups, "burden"),
        [CLIENT_ID],
        "member_no",
        ["burden"],
    ).select(
        _decile(offset + F.col("member_no") - 1, total).alias("decile"),
        "burden",
        F.lit(1).alias("n"),
        F.col("target").alias("bad"),
    )
    return (
        boundary_clients.unionByName(
            groups.filter(~spans_boundary).select(*boundary_clients.columns)
        )
        .groupBy("decile")
        .agg(
            F.sum("n").alias("nb_clients"),
            F.min("burden").alias("min_burden"),
            F.max("burden").alias("max_burden"),
            F.sum("bad").alias("nb_defauts"),
            (F.sum("bad") / F.sum("n")).alias("taux_defaut"),
        )
    )


def compute_default_rate_by_history(risk_mart: DataFrame) -> DataFrame:
    """Compute the default rate and lift by depth of external credit history and presence of payment history."""
    credit_count = F.col("nb_credits_externes")
    band = (
        F.when(credit_count.isNull(), "none")
        .when(credit_count <= 2, "0-2")
        .when(credit_count <= 5, "3-5")
        .otherwise("6+")
    )
    has_payments = F.col("nb_paiements").isNotNull()
    segments = risk_mart.groupBy(
        band.alias("history_band"), has_payments.alias("has_payments")
    ).agg(
        F.count("*").alias("nb_clients"),
        F.sum("amt_credit").alias("total_credit"),
        F.sum("target").alias("nb_defauts"),
        F.avg("target").alias("taux_defaut"),
    )
    all_segments_window = Window.partitionBy()
    overall_rate = F.sum("nb_defauts").over(all_segments_window) / F.sum(
        "nb_clients"
    ).over(all_segments_window)
    return segments.withColumn("lift", F.try_divide("taux_defaut", overall_rate))


def default_rate_by_category(
    clients: DataFrame, categories: Sequence[str] = CATEGORICAL_COLUMNS, z: float = 1.96
) -> DataFrame:
    """Compute the default rate per level of each categorical column, with a Wilson interval at z-score ``z``.

    The interval helps distinguish high-risk segments from sampling noise in small groups.
    """
    n, bad = F.col("n"), F.col("bad")
    centre = (bad + z**2 / 2) / (n + z**2)
    margin = z * F.sqrt(bad * (1 - bad / n) + z**2 / 4) / (n + z**2)
    levels = clients.unpivot("target", list(categories), "category", "level")
    return count_outcomes(levels, "category", "level").select(
        "category",
        "level",
        n.alias("nb_clients"),
        bad.alias("nb_defauts"),
        (bad / n).alias("taux_defaut"),
        (centre - margin).alias("rate_low"),
        (centre + margin).alias("rate_high"),
    )


def compute_information_value(
    risk_mart: DataFrame, features: Sequence[str] = RISK_INDICATORS
) -> DataFrame:
    """Compute each feature's weight of evidence per decile and its information value. Bin 0 holds nulls."""
    rounded = risk_mart.withColumn("avg_payment", F.round("avg_payment", 2))
    values = rounded.unpivot(
        "target", [F.col(name).cast("double") for name in features], "feature", "value"
    )
    is_not_null = F.col("value").isNotNull()
    counts = count_outcomes(values, "feature", "value").withColumn(
        "filled", F.when(is_not_null, F.col("n")).otherwise(0)
    )
    bin_no = F.when(
        is_not_null, _decile(F.col("filled_before"), F.col("filled_total"))
    ).otherwise(0)
    bins = (
        with_running_totals(counts, ["value"], ["filled"], ["feature"])
        .groupBy("feature", bin_no.alias("bin"))
        .agg(
            F.sum(F.col("n") - F.col("bad")).alias("n_good"),
            F.sum("bad").alias("n_bad"),
        )
    )
    feature_window = Window.partitionBy("feature")
    good_share, bad_share = (
        (F.col(name) + 0.5) / F.sum(F.col(name) + 0.5).over(feature_window)
        for name in ("n_good", "n_bad")
    )
    woe_bins = bins.withColumns(
        {"woe": F.log(good_share / bad_share), "gap": good_share - bad_share}
    )
    information_value = F.sum(F.col("gap") * F.col("woe")).over(feature_window)
    return woe_bins.withColumn("information_value", information_value).drop("gap")


def compute_correlations(
    risk_mart: DataFrame, features: Sequence[str] = ("target", *RISK_INDICATORS)
) -> DataFrame:
    """Compute the Pearson correlation of each feature pair over the rows where both values are non-null.

    Each column in a pair is first scaled by its maximum absolute value to prevent overflow when squaring.
    """
    pairs = list(combinations(sorted(features), 2))
    values = {name: F.col(name).cast("double") for name in features}
    exploded = materialize(risk_mart.select(*features), "indicators").select(
        explode_rows(
            {"position": index, "x": values[a], "y": values[b]}
            for index, (a, b) in enumerate(pairs)
        )
    )
    complete_pairs = filter_not_null(exploded, "x", "y")
    scale_factors = complete_pairs.groupBy("position").agg(
        *[F.max(F.abs(name)).alias(f"{name}_unit") for name in "xy"]
    )
    x = F.try_divide("x", "x_unit")
    y = F.try_divide("y", "y_unit")
    both_have_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    pair_stats = (
        complete_pairs.join(F.broadcast(scale_factors), "position")
        .groupBy("position")
        .agg(
            F.count("*").alias("n_clients"),
            F.when(both_have_variance, correlation).alias("correlation"),
        )
    )
    return join_labels(pair_stats, pairs, "feature_a string, feature_b string").fillna(
        0, ["n_clients"]
    )


def compute_auc_ks(
    scored: DataFrame, risk_col: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the ROC AUC and Kolmogorov-Smirnov statistic of ``risk_col``, where higher values mean more risk.

    Ties count as one half in the AUC. Both metrics are null for a group with only one outcome class.
    """
    counts = count_outcomes(scored, *group_keys, risk_col).withColumn(
        "good", F.col("n") - F.col("bad")
    )
    good, bad = F.col("good"), F.col("bad")
    concordance = F.try_divide(F.col("good_before") + good / 2, "good_total")
    good_cdf = F.try_divide(F.col("good_before") + good, "good_total")
    bad_cdf = F.try_divide(F.col("bad_before") + bad, "bad_total")
    return (
        with_running_totals(counts, [risk_col], ["good", "bad"], group_keys)
        .groupBy(*group_keys)
        .agg(
            F.sum("n").alias("n_clients"),
            F.sum(bad).alias("n_defaults"),
            F.try_divide(F.sum(bad * concordance), F.sum(bad)).alias("auc"),
            F.max(F.abs(good_cdf - bad_cdf)).alias("ks"),
        )
    )


def evaluate_external_scores(
    clients: DataFrame, score_cols: Sequence[str] = EXTERNAL_SCORES
) -> DataFrame:
    """Compute the AUC and KS statistic of each external score; a lower score means more risk."""
    scored = clients.unpivot("target", list(score_cols), "score_name", "score").filter(
        F.col("score").isNotNull()
    )
    metrics = compute_auc_ks(
        scored.withColumn("risk", -F.col("score")), "risk", ["score_name"]
    )
    score_names = create_literal_df(
        clients.sparkSession, [(name,) for name in score_cols], "score_name string"
    )
    return score_names.join(metrics, "score_name", "left").fillna(
        0, ["n_clients", "n_defaults"]
    )


def approval_cutoffs(
    clients: DataFrame, score_col: str, step_percent: int = 5
) -> DataFrame:
    """Simulate approving the top-scoring clients in increments of ``step_percent``; a higher score means less risk.

    ``cutoff`` is the highest inclusive score threshold that reaches the target approval rate.
    Clients with a null score are excluded.
    """
    counts = count_outcomes(filter_not_null(clients, score_col), score_col)
    approved = F.col("n_before") + F.col("n")
    defaults = F.col("bad_before") + F.col("bad")

    def count_steps(n_clients: Column) -> Column:
        return integer_divide(100 * n_clients, F.col("n_total") * step_percent)

    first_step = count_steps(F.col("n_before")) + 1
    last_step = count_steps(approved)
    return (
        with_running_totals(counts, [score_col], ["n", "bad"], descending=True)
        .filter(first_step <= last_step)
        .withColumn("step", F.explode(F.sequence(first_step, last_step)))
        .select(
            (F.col("step") * step_percent).cast("int").alias("approval_percent"),
            F.col(score_col).alias("cutoff"),
            approved.alias("n_approved"),
            defaults.alias("n_defaults"),
            (defaults / approved).alias("default_rate"),
            (1 - F.try_divide(defaults, "bad_total")).alias("defaults_avoided"),
        )
    )
