"""Model each client's default probability from the application and all six history tables."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numeric import array_sum
from loanloom.models import features
from loanloom.models.features import PreprocessingConfig
from loanloom.models.logistic import fit_scorecard
from loanloom.models.scorecard import Scorecard
from loanloom.plans.history import WIDE_INDICATORS, with_all_indicators
from loanloom.plans.risk import compute_auc_ks
from loanloom.plans.silver import HISTORY_MEASURES
from loanloom.plans.validation import valid_applications
from loanloom.schemas import APPLICATION_SOURCE, CLIENT_ID
from loanloom.sources.lake import overwrite_and_read_table
from loanloom.sources.workspace import materialize

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


def build_client_features(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return valid clients with their indicators and ``is_holdout``, materialized once for training and scoring."""
    clients = valid_applications(sources[APPLICATION_SOURCE])
    is_holdout = (F.col(CLIENT_ID) % HOLDOUT_MODULUS == 0).alias("is_holdout")
    client_features = with_all_indicators(clients, sources)
    return materialize(
        client_features.select(
            *clients.columns, *HISTORY_MEASURES, *WIDE_INDICATORS, is_holdout
        ),
        "features",
    )


def train(
    clients: DataFrame,
    model_dir: str,
    reg_param: float = 0.005,
    preprocessing: PreprocessingConfig = PreprocessingConfig(),
) -> None:
    """Fit and save the model. Holdout clients are excluded when fitting both the weights and the preprocessing."""
    training = clients.filter(~F.col("is_holdout"))
    terms = features.build_application_terms(
        training, preprocessing
    ) + features.build_history_terms(preprocessing)
    fit_scorecard(training, terms, F.col("target"), reg_param).save(
        clients.sparkSession, model_dir
    )


def score(clients: DataFrame, model_dir: str) -> DataFrame:
    """Score all ``clients`` with the saved model and write the scores to ``model_dir``."""
    model = Scorecard.load(clients.sparkSession, model_dir)
    scores = clients.select(
        CLIENT_ID, "target", "is_holdout", model.probability().alias("p_default")
    )
    return overwrite_and_read_table(scores, model_dir, "scores")


def record_holdout_metrics(scores: DataFrame, model_dir: str) -> DataFrame:
    """Write and return discrimination (AUC, KS) and calibration metrics for the holdout set."""
    holdout = scores.filter("is_holdout")
    mean_score = holdout.select(F.avg("p_default")).scalar()
    metrics = compute_auc_ks(holdout, "p_default").withColumns(
        {
            "default_rate": F.col("n_defaults") / F.col("n_clients"),
            "mean_p_default": mean_score,
        }
    )
    saved_metrics = overwrite_and_read_table(metrics, model_dir, "holdout_quality")
    log.info(
        "Held-out quality of the default model: %s", saved_metrics.first().asDict()
    )
    return saved_metrics


def get_reason_codes(
    clients: DataFrame, model_dir: str, max_reasons: int = 3
) -> DataFrame:
    """Return up to ``max_reasons`` indicators per client that most increase default risk under the saved model.

    ``odds_factor`` is the indicator's multiplier on the client's odds relative to an average client. The
    model is additive in the log odds, so this is its exact contribution to the score. A client with no
    risk-increasing indicators gets one row with a null reason.
    """
    model = Scorecard.load(clients.sparkSession, model_dir)
    contributions = model.contributions()
    client_effects = clients.select(
        CLIENT_ID,
        F.array(*contributions.values()).cast("array<double>").alias("effect"),
        F.lit(list(contributions)).cast("array<string>").alias("indicator"),
    )
    log_odds = model.intercept + array_sum("effect")
    adverse_reasons = F.filter(
        F.arrays_zip("effect", "indicator"), lambda reason: reason["effect"] > 0
    )
    top_reasons = F.slice(F.sort_array(adverse_reasons, asc=False), 1, max_reasons)
    return (
        client_effects.select(
            CLIENT_ID,
            (1 / (1 + F.exp(-log_odds))).alias("p_default"),
            top_reasons.alias("reasons"),
        )
        .select(
            CLIENT_ID,
            "p_default",
            F.posexplode_outer("reasons").alias("position", "reason"),
        )
        .select(
            CLIENT_ID,
            "p_default",
            (F.col("position") + 1).alias("reason_no"),
            "reason.indicator",
            F.exp("reason.effect").alias("odds_factor"),
        )
    )
