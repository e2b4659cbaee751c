"""End-to-end CLI tests on real CSV files, chaining commands as an operator would."""

import json
import shutil

import pytest

from loanloom.cli import main
from loanloom.queries.specifications import build_specification
from loanloom.schemas import SOURCES
from loanloom.sources.scratch import get_scratch_database, create_scratch_namespace
from loanloom.streaming import applications
from tests.helpers import assert_matches_query, assert_same_rows, run_sql


def run(command: str, *args, **options) -> None:
    flags = [
        part
        for name, value in options.items()
        for part in (f"--{name.replace('_', '-')}", value)
    ]
    main([command, *map(str, [*args, *flags])])


def _make_database_options(spark) -> dict[str, str]:
    database = get_scratch_database(spark)
    return {"db_url": database.url, "db_user": database.user, "db_connections": 2}


@pytest.fixture(scope="module")
def table(spark) -> str:
    return f"{create_scratch_namespace(spark)}.silver_credits"


@pytest.fixture(scope="module")
def lake(csv_dir, tmp_path_factory, table):
    lake_dir = tmp_path_factory.mktemp("lake")
    run(
        "daily",
        source_dir=csv_dir,
        lake_dir=lake_dir,
        ingest_date="2026-01-05",
        table=table,
    )
    return lake_dir


@pytest.fixture(scope="module")
def with_feed(delivered_dir, tiny_dir, tmp_path_factory):
    """Return a directory containing the source tables and the sample change feed."""
    tables_dir = shutil.copytree(
        delivered_dir, tmp_path_factory.mktemp("feed") / "tables"
    )
    shutil.copyfile(
        f"{tiny_dir}/application_feed.parquet", tables_dir / "application_feed.parquet"
    )
    return tables_dir


def test_missing_source_fails_after_other_sources_are_ingested(
    spark, csv_dir, tmp_path
):
    incomplete_dir = shutil.copytree(
        csv_dir, tmp_path / "delivery", ignore=shutil.ignore_patterns("pos_*")
    )
    with pytest.raises(RuntimeError, match="pos_cash_balance"):
        run(
            "bronze",
            source_dir=incomplete_dir,
            bronze_dir=tmp_path / "bronze",
            quarantine_dir=tmp_path / "bad",
        )
    assert {path.name for path in (tmp_path / "bronze").iterdir()} == set(SOURCES) - {
        "pos_cash_balance"
    }


def test_query_runs_on_bronze(spark, lake, delivered_dir, tmp_path):
    run("query", "bureau_exposure", data_dir=lake / "bronze", output_dir=tmp_path)
    result_df = spark.read.parquet(str(tmp_path / "results" / "bureau_exposure"))
    assert_matches_query("bureau_exposure", result_df, delivered_dir)


def test_merge_changes_updates_catalog_table(spark, lake, table, with_feed):
    dir_options = {"bronze_dir": lake / "bronze", "silver_dir": lake / "silver"}
    run(
        "merge-changes",
        feed=with_feed / "application_feed.parquet",
        as_of="2026-01-19",
        table=table,
        **dir_options,
    )
    columns = run_sql(with_feed, build_specification("silver_upsert")).columns
    assert_matches_query("silver_upsert", spark.table(table).select(columns), with_feed)


def test_file_stream_fails_on_invalid_header_and_recovers_after_fix(spark, tmp_path):
    csv_path = tmp_path / "inbox" / "bureau_balance.csv"
    csv_path.parent.mkdir()
    dir_options = {
        "input": csv_path.parent,
        "bronze_dir": tmp_path / "bronze",
        "quarantine_dir": tmp_path / "bad",
    }
    # Synthetic input file, initially with two columns swapped.
    csv_path.write_text("months_balance,sk_id_bureau,status\n-1,8,C")
    with pytest.raises(Exception, match="header of bureau_balance.csv"):
        run("stream-bronze", "--csv", **dir_options)
    csv_path.write_text("sk_id_bureau,months_balance,status\n8,-1,C")
    run("stream-bronze", "--csv", ingest_date="2026-01-05", **dir_options)
    bronze_df = spark.read.parquet(str(tmp_path / "bronze" / "bureau_balance"))
    assert_same_rows(bronze_df, [("bureau_balance.csv", 8, -1, "C", 2026, 1, 5)])


def test_query_accepts_only_known_parameters(spark, tiny_dir, tmp_path):
    run(
        "query",
        "page_bi",
        "--set",
        "page=2",
        "--set",
        "size=3",
        data_dir=tiny_dir,
        output_dir=tmp_path,
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "results" / "page_bi")).select("row_no"),
        [(4,), (5,), (6,)],
    )
    with pytest.raises(ValueError, match="no parameter colour"):
        run("query", "page_bi", "--set", "colour=red", data_dir=tiny_dir)
