"""Propensity model that predicts credit offer take-up for clients without credit history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.models import features
from loanloom.models.logistic import fit_scorecard
from loanloom.models.scorecard import Scorecard
from loanloom.plans.history import OFFERED_STATUSES, has_status
from loanloom.plans.silver import aggregate_by_client
from loanloom.schemas import CLIENT_ID
from loanloom.sources.lake import overwrite_and_read_table
from loanloom.sources.workspace import materialize

# Assumed correlation between a client's responses to different offers.
_INTRA_CLIENT_CORRELATION = 0.05


def _with_offers(
    clients: DataFrame, bureau: DataFrame, previous_applications: DataFrame
) -> DataFrame:
    """Add offer counts and a credit history flag to each client.

    An offer is an application that the lender did not refuse; it counts as taken if it ended as approved.
    """
    offers = previous_applications.filter(has_status(*OFFERED_STATUSES)).distinct()
    offer_counts = aggregate_by_client(
        offers,
        F.count("*").alias("n_offers"),
        F.count_if(has_status("Approved")).alias("n_taken"),
    )
    history_flags = aggregate_by_client(bureau, F.lit(True).alias("has_history"))
    joined = clients.join(offer_counts, CLIENT_ID, "left").join(
        history_flags, CLIENT_ID, "left"
    )
    return joined.fillna({"n_offers": 0, "n_taken": 0, "has_history": False})


def score_prospects(
    clients: DataFrame,
    bureau: DataFrame,
    previous_applications: DataFrame,
    model_dir: str,
    penalty: float = 0.005,
    preprocessing: features.PreprocessingConfig = features.PreprocessingConfig(),
) -> DataFrame:
    """Train a take-up model on clients with credit history, then score those without and save the scores.

    Each client contributes one training row, labelled with their take-up rate. Offers to the same client are
    correlated, so rows are weighted by effective sample size; this stops a pooled account from dominating the fit.
    """
    population = materialize(
        _with_offers(clients, bureau, previous_applications), "offers"
    )
    n_offers = F.col("n_offers")
    train_df = population.filter(F.col("has_history") & (n_offers > 0))
    effective_offers = n_offers / (1 + (n_offers - 1) * _INTRA_CLIENT_CORRELATION)
    terms = features.build_application_terms(train_df, preprocessing)
    model = fit_scorecard(
        train_df, terms, F.col("n_taken") / n_offers, penalty, effective_offers
    )
    model.save(clients.sparkSession, model_dir)

    p_take_up = (
        Scorecard.load(clients.sparkSession, model_dir).probability().alias("p_take_up")
    )
    prospects = population.filter(~F.col("has_history")).select(
        CLIENT_ID, "n_offers", "n_taken", p_take_up
    )
    return overwrite_and_read_table(prospects, model_dir, "scored_prospects")
