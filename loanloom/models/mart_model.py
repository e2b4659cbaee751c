"""Training and cross-validation of a small, explainable default-risk model that uses only the risk mart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.models.logistic import fit_scorecard, fit_scorecards
from loanloom.models.scorecard import Term
from loanloom.operators.frames import create_literal_df
from loanloom.plans.risk import RISK_INDICATORS, compute_auc_ks
from loanloom.schemas import CLIENT_ID
from loanloom.sources.workspace import materialize

TERMS = (
    *[Term(name, name, f"coalesce({name}, 0)") for name in RISK_INDICATORS],
    Term("no_history", "no_history", "nb_credits_externes IS NULL"),
)


def log_loss(log_odds: Column, target: Column) -> Column:
    """Return the per-row log loss in a numerically stable form that avoids overflow and underflow."""
    return (
        F.greatest(log_odds, F.lit(0.0))
        + F.log1p(F.exp(-F.abs(log_odds)))
        - target * log_odds
    )


def fit_odds_ratios(
    risk_mart: DataFrame, model_dir: str, penalty: float = 0.01
) -> DataFrame:
    """Fit and save the model, and return each term's odds ratio per standard deviation.

    The result is empty unless the mart contains both defaulting and non-defaulting clients.
    """
    model = fit_scorecard(risk_mart, TERMS, F.col("target"), penalty)
    model.save(risk_mart.sparkSession, model_dir)
    odds_ratios = model.as_table(risk_mart.sparkSession).select(
        F.col("name").alias("term"), F.exp("weight").alias("odds_ratio")
    )
    return odds_ratios.filter(F.lit(bool(model.terms)))


def cross_validate(
    risk_mart: DataFrame,
    penalties: Sequence[float] = (0.001, 0.01, 0.1),
    n_folds: int = 5,
) -> DataFrame:
    """Return the log loss and ROC AUC for each penalty and fold. Folds are assigned by client ID."""
    clients = materialize(
        risk_mart.withColumn("fold", F.pmod(CLIENT_ID, F.lit(n_folds)).cast("int")),
        "risk",
    )
    models = fit_scorecards(
        clients,
        TERMS,
        F.col("target"),
        penalties,
        fold=F.col("fold"),
        held_out=range(n_folds),
    )
    coefficients = [
        (
            penalty,
            fold,
            model.intercept,
            [term.mean for term in model.terms],
            [term.slope for term in model.terms],
        )
        for (penalty, fold), model in models.items()
    ]
    schema = "penalty double, fold int, intercept double, means array<double>, slopes array<double>"
    coefficients_df = create_literal_df(risk_mart.sparkSession, coefficients, schema)

    contributions = [
        (term.value() - F.col("means")[i]) * F.col("slopes")[i]
        for i, term in enumerate(TERMS)
    ]
    predictions = clients.join(F.broadcast(coefficients_df), "fold").select(
        "penalty",
        "fold",
        "target",
        sum(contributions, F.col("intercept")).alias("log_odds"),
    )
    keys = ["penalty", "fold"]
    mean_loss = F.avg(log_loss(F.col("log_odds"), F.col("target"))).alias("log_loss")
    metrics = compute_auc_ks(predictions, "log_odds", keys).join(
        predictions.groupBy(*keys).agg(mean_loss), keys
    )
    return metrics.select(*keys, "n_clients", "n_defaults", "log_loss", "auc")
