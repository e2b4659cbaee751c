"""Identify the rows in the seven sources that belong to deleted clients."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.frames import union_all_by_name, filter_not_null
from loanloom.plans.changes import get_latest_changes
from loanloom.schemas import CLIENT_ID, EXTERNAL_CREDIT_ID, LOAN_ID
from loanloom.sources.workspace import materialize


def find_ids_to_erase(
    sources: Mapping[str, DataFrame], feed: DataFrame
) -> dict[str, DataFrame]:
    """Materialize, per key column, the IDs of clients whose latest change is a delete and of their credits and loans.

    A credit or loan is not erased if any row also links it to a retained client.
    """
    deleted_clients = materialize(
        get_latest_changes(feed).filter("is_deleted").select(CLIENT_ID),
        "erased-clients",
    )
    ids_to_erase = {CLIENT_ID: deleted_clients}
    for key in (EXTERNAL_CREDIT_ID, LOAN_ID):
        if id_pairs := [
            df.select(CLIENT_ID, key)
            for df in sources.values()
            if {CLIENT_ID, key} <= set(df.columns)
        ]:
            flagged = union_all_by_name(id_pairs).join(
                deleted_clients.withColumn("goes", F.lit(True)), CLIENT_ID, "left"
            )
            erasure_flags = (
                filter_not_null(flagged, CLIENT_ID, key)
                .groupBy(key)
                .agg(F.bool_and(F.isnotnull("goes")).alias("goes"))
            )
            ids_to_erase[key] = materialize(
                erasure_flags.filter("goes").select(key), "erased-ids"
            )
    return ids_to_erase


def with_erasure_type(
    source: DataFrame, ids_to_erase: Mapping[str, DataFrame]
) -> DataFrame:
    """Add an ``erasure`` column: ``direct`` for rows of an erased client, ``indirect`` for rows with no client ID
    whose credit or loan is erased, and null for retained rows.
    """
    join_keys = [key for key in ids_to_erase if key in source.columns]
    flagged = source
    for key in join_keys:
        flagged = flagged.join(
            ids_to_erase[key].withColumn(f"_{key}_goes", F.lit(True)), key, "left"
        )
    has_no_client = F.isnull(CLIENT_ID) if CLIENT_ID in join_keys else F.lit(True)
    erasure_types = [
        F.when(
            F.col(f"_{key}_goes"),
            F.lit("direct") if key == CLIENT_ID else F.when(has_no_client, "indirect"),
        )
        for key in join_keys
    ]
    return flagged.select(*source.columns, F.coalesce(*erasure_types).alias("erasure"))
