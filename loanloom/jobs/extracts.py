"""Incremental jobs that maintain historical tables from dated full extracts."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.jobs.ledger import DONE, PENDING, StageStatusStore
from loanloom.plans.extracts import (
    DATE,
    application_history,
    extend_scd2_history,
    build_portfolio_by_date,
)
from loanloom.plans.marts import PORTFOLIO
from loanloom.sources import files
from loanloom.sources.lake import DATE_PARTS, DatePartitionedDataset, overwrite_parquet

log = logging.getLogger(__name__)


def _collect_ingest_dates(extracts: DataFrame) -> list[date]:
    return sorted(row[DATE] for row in extracts.select(DATE).distinct().collect())


def backfill_portfolio(
    extracts: DataFrame,
    gold_dir: str,
    rebuild: Sequence[date] = (),
    dates_per_pass: int = 31,
) -> DataFrame:
    """Backfill the mart for pending dates in ``extracts`` and dates in ``rebuild``; return the full stored mart.

    Dates are batched to share a pass over the extracts. An interruption loses at most the current batch.
    """
    spark = extracts.sparkSession
    mart_dir = f"{gold_dir}/{PORTFOLIO}_by_date"
    status_store = StageStatusStore(spark, f"{mart_dir}/_ledger")
    portfolio_df = build_portfolio_by_date(extracts)

    def read_stored_mart() -> DataFrame:
        return (
            spark.read.schema(portfolio_df.schema)
            .parquet(mart_dir)
            .select(*portfolio_df.columns)
        )

    for day in rebuild:
        status_store.record(str(day), PENDING)
    pending_dates = sorted(
        day
        for day in {*_collect_ingest_dates(extracts), *rebuild}
        if not status_store.is_done(str(day))
    )

    for offset in range(0, len(pending_dates), dates_per_pass):
        batch_dates = pending_dates[offset : offset + dates_per_pass]
        for day in batch_dates:
            # Dynamic partition overwrite would leave stale rows for a date that no longer has valid clients.
            if files.exists(spark, partition_path := f"{mart_dir}/{DATE}={day}"):
                overwrite_parquet(portfolio_df.drop(DATE).limit(0), partition_path)
        batch_filter = F.col(DATE).isin(batch_dates)
        writer = (
            portfolio_df.filter(batch_filter)
            .hint("rebalance", DATE)
            .write.option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy(DATE).parquet(mart_dir, mode="overwrite")
        row_counts = dict(
            read_stored_mart().filter(batch_filter).groupBy(DATE).count().collect()
        )
        for day in batch_dates:
            status_store.record(str(day), DONE, row_counts.get(day, 0))
        log.info(
            "Portfolio mart rebuilt for %s to %s: %d rows",
            batch_dates[0],
            batch_dates[-1],
            sum(row_counts.values()),
        )
    return read_stored_mart() if files.exists(spark, mart_dir) else portfolio_df


def update_history(extracts: DataFrame, silver_dir: str) -> DataFrame:
    """Update the stored SCD Type 2 client history through the latest extract and return it.

    The history is stored under the date of its latest extract. Incremental updates read only newer extracts,
    so previously processed ones may be omitted. A late-arriving extract with an earlier date forces a full
    rebuild, which requires all extracts.
    """
    spark = extracts.sparkSession
    dataset = DatePartitionedDataset(spark, f"{silver_dir}/application_history")
    manifest_path = f"{dataset.path}/_extract_dates"
    processed_dates = set(
        map(
            date.fromisoformat,
            files.read_text(spark, manifest_path, default="").split(),
        )
    )
    input_dates = set(_collect_ingest_dates(extracts))
    new_dates = input_dates - processed_dates

    if processed_dates and all(day > max(processed_dates) for day in new_dates):
        existing_history = dataset.read(max(processed_dates)).drop(*DATE_PARTS)
        if not new_dates:
            return existing_history
        history = extend_scd2_history(existing_history, max(processed_dates), extracts)
    elif missing_dates := processed_dates - input_dates:
        raise ValueError(
            f"the late extract of {min(new_dates)} needs all others again, such as {min(missing_dates)}"
        )
    elif not input_dates:
        return application_history(extracts)
    else:
        history = application_history(extracts)
        # Clear the manifest so that no extract counts as processed until the rebuild completes.
        files.write_text(spark, manifest_path, "")

    n_rows = dataset.replace(history, max(input_dates))
    files.write_text(
        spark, manifest_path, "\n".join(map(str, sorted(processed_dates | input_dates)))
    )
    log.info(
        "Application history up to %s: %d versions, %d new extracts",
        max(input_dates),
        n_rows,
        len(new_dates),
    )
    return dataset.read(max(input_dates)).drop(*DATE_PARTS)
