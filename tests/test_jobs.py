"""Test that batch jobs write the same tables when rerun, resumed after an interruption, or run incrementally."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from loanloom.jobs import extracts, silver
from loanloom.schemas import MAIN_VALUES, SOURCES
from loanloom.sources.lake import DATE_PARTS
from loanloom.sources.tables import read_sources, read_table
from tests.helpers import assert_matches_query, assert_same_rows

DAY = date(2026, 1, 5)


def _list_data_files(directory) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_change_feed_merge_is_idempotent(spark, awkward_dir, tmp_path):
    sources = read_sources(spark, awkward_dir)
    feed_df = read_table(spark, awkward_dir, "application_feed")
    silver_dir = str(tmp_path)
    days = [DAY, date(2026, 1, 19), date(2026, 2, 1)]
    silver.write_silver(sources, silver_dir, DAY)
    for base_day, day in [days[:2], days[:2], days[1:]]:
        silver.merge_change_feed(feed_df, sources, silver_dir, base_day, day)
    base_df, merged_df, replayed_df = (
        silver.read_silver(spark, silver_dir, day).drop(*DATE_PARTS) for day in days
    )
    assert_same_rows(replayed_df.drop("origin"), merged_df.drop("origin"))

    unchanged_cols = [
        name for name in SOURCES["application_train"].names if name not in MAIN_VALUES
    ]
    assert_same_rows(
        merged_df.select(unchanged_cols),
        merged_df.select(unchanged_cols[0])
        .join(base_df, unchanged_cols[0], "left")
        .select(unchanged_cols),
    )
    with pytest.raises(ValueError, match="after"):
        silver.merge_change_feed(feed_df, sources, silver_dir, DAY, DAY)


class TestExtracts:
    @pytest.fixture
    def stacked(self, spark, awkward_dir):
        return read_table(spark, awkward_dir, "application_snapshots")

    def test_rebuilding_one_date_preserves_other_partitions(self, stacked, tmp_path):
        day = date(2026, 1, 9)
        expected = (
            extracts.backfill_portfolio(stacked, str(tmp_path))
            .filter(F.col("ingest_date") != day)
            .collect()
        )
        invalid_df = stacked.withColumn("target", F.lit(2))
        assert_same_rows(
            extracts.backfill_portfolio(invalid_df, str(tmp_path), rebuild=[day]),
            expected,
        )

    def test_incremental_scd2_history_matches_full_build(
        self, stacked, awkward_dir, tmp_path
    ):
        days = sorted(
            row[0] for row in stacked.select("ingest_date").distinct().collect()
        )
        for batch_days in [
            days[:1],
            days[1:2],
            days[1:4],
            days[4:5],
            days[5:6],
            days[6:],
            days[2:3],
            days,
        ]:
            history_df = extracts.update_history(
                stacked.filter(F.col("ingest_date").isin(batch_days)), str(tmp_path)
            )
        assert_matches_query("application_history", history_df, awkward_dir)

    def test_late_arriving_snapshot_requires_full_history_rebuild(
        self, stacked, awkward_dir, tmp_path
    ):
        is_late = F.col("ingest_date") == date(2025, 10, 1)
        extracts.update_history(stacked.filter(~is_late), str(tmp_path))
        with pytest.raises(ValueError, match="needs all others"):
            extracts.update_history(stacked.filter(is_late), str(tmp_path))
        assert_matches_query(
            "application_history",
            extracts.update_history(stacked, str(tmp_path)),
            awkward_dir,
        )
