"""Test that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import random
import shutil
from datetime import date, datetime
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from loanloom.queries.streams import stream_dm_bi
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.lake import DatePartitionedDataset
from loanloom.sources.tables import read_table
from loanloom.streaming import applications, arrears, bronze, history, portfolio
from loanloom.streaming.runner import read_stream
from tests.helpers import (
    make_application,
    make_arrow_table,
    assert_matches_query,
    assert_same_rows,
    settings,
    stopping,
    table,
    write_tables,
)

DAY = date(2026, 1, 5)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def feed_in_pieces(spark, awkward_dir, tmp_path):
    """Return a helper that streams randomly ordered rows in four batches over three runs, failing the second batch."""

    def run_stream(table_name: str, start_query, failure_context=None) -> None:
        source_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        row_order = random.Random(4).sample(range(len(source_table)), len(source_table))
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()

        def process_batches(*batch_ids: int) -> None:
            for batch_id in batch_ids:
                pq.write_table(
                    source_table.take(row_order[batch_id::4]),
                    input_dir / f"{batch_id}.parquet",
                )
            start_query(
                read_stream(spark, str(input_dir), table_name, files_per_batch=1)
            ).awaitTermination()

        with failure_context or stopping(
            KeyedTable, "upsert", lambda *args: args[2] == 2, after=True
        ):
            process_batches(0, 1, 2)
        process_batches(3)
        process_batches()

    return run_stream


def test_current_applications(spark, awkward_dir, feed_in_pieces, out):
    feed_in_pieces(
        "application_feed",
        lambda feed: applications.start_applications_stream(feed, out),
    )
    result_df = applications.get_current_applications_table(spark, out).read()
    assert_matches_query("stream_application_upsert", result_df, awkward_dir)


def test_hourly_intake_in_dst_time_zone(spark, awkward_dir, feed_in_pieces, out):
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        feed_in_pieces(
            "application_feed", lambda feed: applications.monitor_intake(feed, out)
        )
        assert_matches_query(
            "stream_intake_quality",
            applications.get_hourly_intake_table(spark, out).read(),
            awkward_dir,
        )


def test_deduplicates_changes_within_batch_across_batches_and_on_replay(
    spark, tmp_path, out
):
    input_dir = tmp_path / "inbox"
    noon = datetime(2026, 1, 5, 12)
    input_dir.mkdir()
    change = make_application(1, changed_at=noon, received_at=noon, is_deleted=False)

    def process_batch(batch_name: str, *change_ids: int) -> None:
        rows = [change | {"change_id": change_id} for change_id in change_ids]
        pq.write_table(
            make_arrow_table("application_feed", rows),
            input_dir / f"{batch_name}.parquet",
        )
        applications.monitor_intake(
            read_stream(spark, str(input_dir), "application_feed"), out
        ).awaitTermination()

    process_batch("first", 1, 1, 1)
    with stopping(KeyedTable, "upsert", after=True):
        process_batch("second", 1, 2, 2)
    process_batch("third", 1, 2)
    assert_same_rows(
        applications.get_hourly_intake_table(spark, out).read(),
        [(noon, 2, 0, 0, 0, 2000.0)],
    )


def test_payment_measures(spark, awkward_dir, feed_in_pieces, out):
    feed_in_pieces(
        "installments_payments",
        lambda payments: history.start_payment_measures_stream(payments, out),
    )
    assert_matches_query(
        "stream_payment_totals",
        history.get_payment_measures_table(spark, out).read(),
        awkward_dir,
    )


def test_arrears_watchlist(spark, awkward_dir, feed_in_pieces, out):
    cards = read_stream(
        spark, f"{awkward_dir}/credit_card_balance.parquet", "credit_card_balance"
    )
    feed_in_pieces(
        "pos_cash_balance",
        lambda statements: arrears.start_watchlist_stream(statements, cards, out),
    )
    assert_matches_query(
        "stream_arrears_watchlist",
        arrears.get_watchlist_table(spark, out).read(),
        awkward_dir,
    )


def test_bronze_ingest_of_csv_files(spark, csv_dir, tiny_dir, out, tmp_path):
    output_dirs = (f"{out}/bronze", f"{out}/quarantine")
    input_dir = tmp_path / "in box"

    def copy_and_ingest(**copy_options) -> None:
        shutil.copytree(csv_dir, input_dir, dirs_exist_ok=True, **copy_options)
        (input_dir / "notes.csv").write_text("not a source")
        bronze.ingest_files(
            bronze.stream_file_paths(spark, str(input_dir)), *output_dirs, DAY
        ).awaitTermination()

    with stopping(
        DatePartitionedDataset,
        "append_once",
        lambda *args: args[0].path.endswith("/bureau"),
    ):
        copy_and_ingest(ignore=shutil.ignore_patterns("*1.csv", "pos_*"))
    copy_and_ingest()
    assert_matches_query(
        "stream_bronze_ingest",
        bronze.describe_files(spark, *output_dirs, DAY),
        tiny_dir,
    )


def test_retracting_huge_credit_leaves_no_rounding_error_or_empty_group(
    spark, tmp_path, out
):
    base_df = table(
        spark,
        "application_train",
        [
            make_application(1, amt_credit=0.1),
            make_application(2, name_contract_type="X"),
        ],
    )
    changes = [
        make_application(2, amt_credit=1e300),
        make_application(2, amt_credit=1e16),
        {"sk_id_curr": 2},
    ]
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for change_id, (change, expected_total) in enumerate(
        zip(changes, [1e300, 1e16, 0.1])
    ):
        metadata = {
            "change_id": change_id,
            "changed_at": datetime(2026, 1, 5),
            "is_deleted": "target" not in change,
        }
        pq.write_table(
            make_arrow_table("application_feed", [change | metadata]),
            input_dir / f"{change_id}.parquet",
        )
        portfolio.start_portfolio_stream(
            read_stream(spark, str(input_dir), "application_feed"), base_df, out
        ).awaitTermination()
        assert [
            row.total_credit
            for row in portfolio.read_current_portfolio(spark, out).collect()
        ] == [expected_total]


def test_retracting_largest_credit_preserves_precision_of_huge_and_tiny_credits(
    spark, tmp_path, out
):
    credits = [(1, "A", 1e300), (2, "A", 1e18), (3, "A", 256.0), (4, "B", 1e-11)]
    clients = [
        make_application(key, name_contract_type=contract_type, amt_credit=amount)
        for key, contract_type, amount in credits
    ]
    deletion = {
        "sk_id_curr": 1,
        "change_id": 1,
        "changed_at": datetime(2026, 1, 5),
        "is_deleted": True,
    }
    mart = stream_dm_bi(
        spark,
        write_tables(tmp_path, application_train=clients, application_feed=[deletion]),
        out,
    )
    assert dict(mart.select("name_contract_type", "total_credit").collect()) == {
        "A": 1e18 + 256,
        "B": 1e-11,
    }
    assert (
        "RocksDB"
        in (tmp_path / "out/live_dm_bi/clients/_progress/offsets/0").read_text()
    )


def test_partition_date_defaults_to_date_of_first_batch_attempt(spark, tmp_path, out):
    input_dir = tmp_path / "inbox"
    output_dirs = (f"{out}/bronze", f"{out}/quarantine")
    input_dir.mkdir()

    def ingest_on_day(day: int) -> None:
        line = {
            "source_name": "bureau_balance",
            "file_name": f"{day}.csv",
            "line_no": 2,
            "line_text": f"{day},0,C",
        }
        pq.write_table(
            make_arrow_table("csv_lines", [line]), input_dir / f"{day}.parquet"
        )
        with patch.object(
            bronze, "date", Mock(wraps=date, today=lambda: date(2026, 1, day))
        ):
            bronze.ingest_lines(
                read_stream(spark, str(input_dir), "csv_lines"), *output_dirs, None
            ).awaitTermination()

    with stopping(DatePartitionedDataset, "append_once"):
        ingest_on_day(5)
    ingest_on_day(6)
    assert_same_rows(
        spark.read.parquet(f"{output_dirs[0]}/bureau_balance").select(
            "sk_id_bureau", "day"
        ),
        [(5, 5), (6, 6)],
    )
