"""Model features, preprocessed to be robust to heavy tails, missing values and unseen categories."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.models.scorecard import Term

# Gender is deliberately excluded: it must not influence who is offered or granted credit.
_CATEGORICAL_COLUMNS = (
    "name_contract_type",
    "flag_own_realty",
    "name_income_type",
    "name_education_type",
)

_APPLICATION_FEATURES = {
    "income": "ln(amt_income_total)",
    "credit_to_income": "ln(amt_credit) - ln(amt_income_total)",
    "annuity_to_credit": "ln(amt_annuity) - ln(amt_credit)",
    "goods_price_to_credit": "ln(amt_goods_price) - ln(amt_credit)",
    "children": "asinh(cnt_children)",
    "age": "days_birth / -365.25",
    "years_employed": "if(days_employed <= 0, asinh(days_employed / -365.25), NULL)",
    "not_employed": "days_employed > 0",
    "ext_source_1": "ext_source_1",
    "ext_source_2": "ext_source_2",
    "ext_source_3": "ext_source_3",
}

# Proportions are used as is; counts, days and amounts use asinh, a log-like transform that accepts negative values.
_HISTORY_FEATURES = {
    "nb_credits_externes": "asinh(nb_credits_externes)",
    "external_credit_age": "try_divide(total_days_credit, nb_credits_externes)",
    "n_active": "asinh(n_active)",
    "debt_to_income": "asinh(debt_to_income)",
    "n_late_months": "asinh(n_late_months)",
    "worst_level": "worst_level",
    "n_requests": "asinh(n_requests)",
    "refusal_rate": "refusal_rate",
    "nb_paiements": "asinh(nb_paiements)",
    "avg_payment": "asinh(avg_payment)",
    "late_share": "late_share",
    "max_delay": "asinh(max_delay)",
    "current_balance": "asinh(current_balance / amt_income_total)",
    "utilisation": "asinh(utilisation)",
    "instalments_left": "asinh(instalments_left)",
    "worst_dpd": "asinh(worst_dpd)",
}

# One indicator per history table, null if and only if the client has no history in that table.
_PRESENCE_INDICATORS = (
    "nb_credits_externes",
    "n_late_months",
    "n_requests",
    "nb_paiements",
    "current_balance",
    "instalments_left",
)


@dataclass(frozen=True)
class PreprocessingConfig:
    """Feature preprocessing settings. Neither setting drops rows.

    Numeric features are clipped to ``clip`` standard deviations from their mean; ``math.inf`` disables clipping.
    A category is one-hot encoded only if it covers at least ``least_level_share`` of the training rows, which
    bounds the model size.
    """

    clip: float = 4.0
    least_level_share: float = 0.02


def _build_numeric_terms(expressions: dict[str, str], clip: float) -> list[Term]:
    return [
        Term(name, name, expression, clip=clip)
        for name, expression in expressions.items()
    ]


def _build_one_hot_terms(
    train_df: DataFrame, columns: Sequence[str], min_frequency: float
) -> list[Term]:
    min_count = train_df.select(F.count("*") * min_frequency).scalar()
    level_counts = (
        train_df.unpivot([], list(columns), "column", "level")
        .groupBy("column", "level")
        .count()
    )
    frequent_levels = level_counts.filter(
        F.col("level").isNotNull() & (F.col("count") >= min_count)
    )
    return [
        Term(f"{column}={level}", column, column, level)
        for column, level, _ in sorted(frequent_levels.collect())
    ]


def build_application_terms(
    train_df: DataFrame, preprocessing: PreprocessingConfig = PreprocessingConfig()
) -> list[Term]:
    """Build terms from application data only. Categories that are rare in ``train_df`` map to the baseline."""
    one_hot_terms = _build_one_hot_terms(
        train_df, _CATEGORICAL_COLUMNS, preprocessing.least_level_share
    )
    return (
        _build_numeric_terms(_APPLICATION_FEATURES, preprocessing.clip) + one_hot_terms
    )


def build_history_terms(
    preprocessing: PreprocessingConfig = PreprocessingConfig(),
) -> list[Term]:
    """Build terms from the credit history indicators in the wide risk mart."""
    missing_indicators = [
        Term(f"{name} missing", name, f"{name} IS NULL")
        for name in _PRESENCE_INDICATORS
    ]
    return (
        _build_numeric_terms(_HISTORY_FEATURES, preprocessing.clip) + missing_indicators
    )
