"""Model training and scoring queries."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.models import (
    calibration,
    default_risk,
    fairness,
    mart_model,
    propensity,
    segments,
)
from loanloom.queries import inputs
from loanloom.queries.inputs import resolve_output_dir
from loanloom.queries.quality import valid_applications
from loanloom.sources.tables import read_sources, read_table


def _train_default_model(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, str]:
    clients = default_risk.build_client_features(read_sources(spark, data_dir))
    model_dir = f"{resolve_output_dir(spark, output_dir)}/default_model"
    default_risk.train(clients, model_dir)
    return clients, model_dir


def default_risk_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the default risk model, record its holdout metrics, and return every client's score."""
    clients, model_dir = _train_default_model(spark, data_dir, output_dir)
    scores = default_risk.score(clients, model_dir)
    default_risk.record_holdout_metrics(scores, model_dir)
    return scores


def default_score_reasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each client's reason codes: the three features that increase predicted default risk most."""
    return default_risk.get_reason_codes(
        *_train_default_model(spark, data_dir, output_dir)
    )


def default_score_fairness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refuse_above: float = 0.1,
) -> DataFrame:
    """Compute fairness metrics by gender and age band for a threshold on the default risk score."""
    clients, model_dir = _train_default_model(spark, data_dir, output_dir)
    return fairness.compute_fairness_metrics(
        default_risk.score(clients, model_dir), clients, refuse_above
    )


def default_logistic_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a logistic regression on the risk mart, and return each feature's odds ratio for default."""
    model_dir = f"{resolve_output_dir(spark, output_dir)}/mart_model"
    return mart_model.fit_odds_ratios(inputs.load_risk_mart(spark, data_dir), model_dir)


def default_model_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the risk mart's logistic regression with three regularisation settings."""
    return mart_model.cross_validate(inputs.load_risk_mart(spark, data_dir))


def first_credit_propensity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability of taking up a credit offer for each client without credit history."""
    bureau, previous_applications = (
        read_table(spark, data_dir, name) for name in ("bureau", "previous_application")
    )
    model_dir = f"{resolve_output_dir(spark, output_dir)}/take_up_model"
    return propensity.score_prospects(
        valid_applications(spark, data_dir), bureau, previous_applications, model_dir
    )


def prospect_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster marketing mart clients by credit and income."""
    return segments.segment_prospects(inputs.load_prospects(spark, data_dir), count)


def external_score_calibration(
    spark: SparkSession, data_dir: str, score: str = "ext_source_2"
) -> DataFrame:
    """Return a calibrated default probability for each value of an external score."""
    return calibration.calibrate_score(
        inputs.load_clients(spark, data_dir, score), score
    )
