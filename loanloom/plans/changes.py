"""Change data capture (CDC) for applications. Each change upserts a client's main values or deletes the client."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.rules import has_valid_values
from loanloom.operators.dedup import last_per_key
from loanloom.operators.frames import filter_not_null
from loanloom.plans.silver import (
    HISTORY_MEASURES,
    RANK,
    compute_credit_ranks,
    with_history_measures,
)
from loanloom.schemas import CLIENT_ID, MAIN_VALUES, REGION

INTAKE_MEASURES = ("n_accepted", "n_rejected", "n_deleted", "n_late", "accepted_credit")


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return each client's latest change by event time, regardless of late or duplicate delivery.

    This is a plain aggregation, so it works on both batch and streaming DataFrames.
    """
    order_cols = ["changed_at", "change_id", "is_deleted", *MAIN_VALUES]
    return last_per_key(filter_not_null(feed, CLIENT_ID), [CLIENT_ID], order_cols)


def is_valid_upsert() -> Column:
    """Return whether a change is an upsert whose values pass validation."""
    return ~F.col("is_deleted") & has_valid_values()


def merge_changes(
    silver: DataFrame, feed: DataFrame, bureau: DataFrame, payments: DataFrame
) -> DataFrame:
    """Merge ``feed`` into ``silver``, setting each row's ``origin`` to ``kept``, ``updated`` or ``inserted``.

    History measures are preserved for existing clients and computed for new ones. All ranks are recomputed,
    since one changed amount affects the ranks of other clients in the region.
    """
    columns = [name for name in silver.columns if name != "origin"]
    changes = get_latest_changes(feed).select(
        CLIENT_ID,
        F.struct(*MAIN_VALUES).alias("_new"),
        is_valid_upsert().alias("_stays"),
    )
    is_existing = F.col("_known").isNotNull()
    has_change = F.col("_stays").isNotNull()
    values = {
        name: F.when(has_change, F.col("_new")[name]).otherwise(F.col(name))
        for name in MAIN_VALUES
    }
    measures = {
        name: F.when(is_existing, F.col(name)).otherwise(F.col("_history")[name])
        for name in HISTORY_MEASURES
    }
    origin = (
        F.when(~has_change, "kept").when(is_existing, "updated").otherwise("inserted")
    )
    enriched_changes = with_history_measures(
        changes, bureau, payments, may_be_few=True
    ).select(*changes.columns, F.struct(*HISTORY_MEASURES).alias("_history"))
    rank_input_cols = [CLIENT_ID, REGION, "amt_credit"]
    unchanged = silver.join(changes, CLIENT_ID, "left_anti").select(*rank_input_cols)
    upserts = (
        changes.filter("_stays").select(CLIENT_ID, "_new.*").select(*rank_input_cols)
    )
    return (
        compute_credit_ranks(unchanged.union(upserts))
        .join(silver.drop(RANK).withColumn("_known", F.lit(True)), CLIENT_ID, "left")
        .join(enriched_changes, CLIENT_ID, "left")
        .withColumns({**values, **measures, "origin": origin})
        .select(*columns, "origin")
    )


def classify_intake(feed: DataFrame) -> DataFrame:
    """Return each delivered change's event-time hour and its contribution to that hour's ``INTAKE_MEASURES``.

    A change is late if it took more than an hour to arrive.
    """
    is_accepted = F.col(CLIENT_ID).isNotNull() & is_valid_upsert()
    count_conditions = {
        "n_accepted": is_accepted,
        "n_rejected": ~is_accepted & ~F.col("is_deleted"),
        "n_deleted": F.col("is_deleted"),
        "n_late": F.col("received_at")
        > F.col("changed_at") + F.expr("INTERVAL 1 HOUR"),
    }
    return feed.select(
        "change_id",
        F.window("changed_at", "1 hour")["start"].alias("hour_start"),
        *[
            condition.cast("bigint").alias(name)
            for name, condition in count_conditions.items()
        ],
        F.when(is_accepted, F.col("amt_credit"))
        .otherwise(0.0)
        .alias("accepted_credit"),
    )
