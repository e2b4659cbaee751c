"""The Silver client table: one valid application per client, with a regional rank and history measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.operators.joins import join_null_safe
from loanloom.operators.ordering import filter_top_ranked, with_descending_rank
from loanloom.schemas import CLIENT_ID, EXTERNAL_CREDIT_ID, LOAN_ID, REGION

RANK = "rank_credit_region"
HISTORY_MEASURES = (
    "nb_credits_externes",
    "total_days_credit",
    "avg_payment",
    "nb_paiements",
)


def aggregate_by_client(history: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate a batch or streaming history table to one row per non-null client ID."""
    return (
        history.filter(F.col(CLIENT_ID).isNotNull()).groupBy(CLIENT_ID).agg(*measures)
    )


def external_credit_measures() -> list[Column]:
    return [
        F.count(EXTERNAL_CREDIT_ID).alias("nb_credits_externes"),
        F.sum("days_credit").alias("total_days_credit"),
    ]


def payment_measures() -> list[Column]:
    return [
        F.avg("amt_payment").alias("avg_payment"),
        F.count(LOAN_ID).alias("nb_paiements"),
    ]


def aggregate_external_credits(bureau: DataFrame) -> DataFrame:
    """Return the external credit count and the sum of ``days_credit`` for each client."""
    return aggregate_by_client(bureau, *external_credit_measures())


def aggregate_payments(payments: DataFrame) -> DataFrame:
    """Return the mean instalment payment and the payment count for each client."""
    return aggregate_by_client(payments, *payment_measures())


def with_history_measures(
    clients: DataFrame, bureau: DataFrame, payments: DataFrame, may_be_few: bool = False
) -> DataFrame:
    """Add ``HISTORY_MEASURES``. They are null, not 0, for a client without rows in the history table.

    History is aggregated before the join, which reduces a hot key such as a pooled account to one row. All
    three inputs are already partitioned by client ID from their aggregations, so the joins need no extra
    shuffle. With ``may_be_few``, a semi join filters out other clients' history right after the scan,
    provided that Spark considers ``clients`` small enough to broadcast.
    """
    enriched = clients
    for aggregates in (
        aggregate_external_credits(bureau),
        aggregate_payments(payments),
    ):
        client_measures = (
            aggregates.join(clients.select(CLIENT_ID), CLIENT_ID, "left_semi")
            if may_be_few
            else aggregates
        )
        enriched = enriched.join(client_measures, CLIENT_ID, "left")
    return enriched


def with_credit_rank(clients: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Add each client's regional rank by descending credit amount; null regions are ranked as one group."""
    ranked = with_descending_rank(clients, "amt_credit", [REGION], RANK, among)
    return ranked.withColumn(RANK, F.col(RANK).cast("int"))


def compute_credit_ranks(clients: DataFrame) -> DataFrame:
    """Return only client ID and rank, so wide rows already partitioned by client ID can join without a reshuffle."""
    return with_credit_rank(clients.select(CLIENT_ID, REGION, "amt_credit")).select(
        CLIENT_ID, RANK
    )


def compute_subset_credit_ranks(subset: DataFrame, among: DataFrame) -> DataFrame:
    """Like ``compute_credit_ranks`` for a small subset, but count larger credits instead of ranking all clients."""
    population_credits = among.select(REGION, F.col("amt_credit").alias("other_credit"))
    rank = F.count_if(F.col("other_credit") > F.col("amt_credit")) + 1
    return (
        join_null_safe(subset, population_credits, [REGION])
        .groupBy(CLIENT_ID)
        .agg(rank.cast("int").alias(RANK))
    )


def silver_credits(
    clients: DataFrame, bureau: DataFrame, payments: DataFrame
) -> DataFrame:
    """Enrich validated ``clients`` with their regional rank and history measures."""
    enriched = with_history_measures(clients, bureau, payments).join(
        compute_credit_ranks(clients), CLIENT_ID, "left"
    )
    return enriched.select(*clients.columns, RANK, *HISTORY_MEASURES)


def top_credits_per_region(clients: DataFrame, max_rank: int = 10) -> DataFrame:
    """Return the largest credits in each region up to ``max_rank``, including ties."""
    top_ranked = filter_top_ranked(clients, "amt_credit", [REGION], RANK, max_rank)
    return top_ranked.select(CLIENT_ID, REGION, "amt_credit", "target", RANK)
