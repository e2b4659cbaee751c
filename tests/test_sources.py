"""Test lossless round trips through files, the data lake, the catalog and a database, including after failures."""

import gzip
import os
import subprocess
import sys
import zipfile
from datetime import date
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from loanloom.operators.frames import create_literal_df
from loanloom.sources import files, workspace
from loanloom.sources.csv_files import read_lines
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.lake import DATE_PARTS, DatePartitionedDataset
from loanloom.sources.scratch import get_scratch_database
from tests.helpers import assert_same_rows, get_physical_plan, settings, stopping

DAY = date(2026, 1, 5)

# Wraps Derby behind a custom JDBC URL prefix that only this driver class accepts.
FAKE_JDBC_DRIVER_SOURCE = """
public class MadeUp extends org.apache.derby.jdbc.EmbeddedDriver {
    public boolean acceptsURL(String url) { return url.startsWith("jdbc:derby2:"); }
    public java.sql.Connection connect(String url, java.util.Properties info) throws java.sql.SQLException {
        return acceptsURL(url) ? super.connect(url.replace("derby2", "derby"), info) : null;
    }
}
"""
JAR_LOAD_SCRIPT = """
from loanloom.session import build_session
from loanloom.sources.database import Database

spark = build_session("jar", {"spark.master": "local[1]", "spark.jars": "made-up.jar"})
database = Database("jdbc:derby2:memory:marts;create=true", connections=1, driver_class="MadeUp")
assert database.replace(spark.range(3), "numbers", "id") == database.read_in_ranges(spark, "numbers", "id").count()
"""


def _make_failing_df(spark):
    return spark.range(40).select(
        F.when(F.col("id") < 39, F.col("id"))
        .otherwise(F.raise_error("lost"))
        .alias("id")
    )


class TestCsvFiles:
    def test_lines_are_numbered_across_splits_without_a_shuffle(self, spark, tmp_path):
        lines_by_file = {
            name: [
                f"{name} {line_no}" if line_no % 7 else "" for line_no in range(1, 900)
            ]
            for name in ("bureau.csv", "BUREAU_01.csv", "bureau_02.csv.gz")
        }
        for name, lines in lines_by_file.items():
            content = "\r\n".join(lines).encode()
            (tmp_path / name).write_bytes(
                gzip.compress(content) if name.endswith(".gz") else content
            )
        (tmp_path / "bureau_balance.csv").write_text("another source")
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
            result_df = read_lines(spark, str(tmp_path), "bureau").select(
                "file_name", "line_no", "line_text"
            )
            expected = [
                (name, *line)
                for name, lines in lines_by_file.items()
                for line in enumerate(lines, start=1)
            ]
            assert_same_rows(result_df, expected)
            assert result_df.rdd.getNumPartitions() > 20
            assert "hashpartitioning" not in get_physical_plan(result_df)


class TestDatedDataset:
    @pytest.fixture
    def dataset(self, spark, tmp_path):
        return DatePartitionedDataset(spark, f"{tmp_path}/a dataset")

    def test_latest_partition_is_selected_chronologically(self, spark, dataset):
        days = [date(2026, 1, 10), date(2025, 12, 31), date(2026, 1, 9)]
        for num_rows, day in enumerate(days, start=1):
            assert dataset.replace(spark.range(num_rows), day) == num_rows
        assert dataset.dates() == sorted(days)
        assert_same_rows(dataset.read(), [(0, 2026, 1, 10)])
        assert all("day=10" in path for path in dataset.read().inputFiles())

    def test_overwrites_only_target_partition_even_with_empty_input(
        self, spark, dataset
    ):
        df = spark.range(4).withColumn(
            "stamp", F.date_add(F.lit(DAY), (F.col("id") % 2).cast("int"))
        )
        assert dataset.replace_dates(df, "stamp") == [DAY, date(2026, 1, 6)]
        dataset.replace_dates(df.filter("id = 3"), "stamp")
        assert_same_rows(dataset.read(DAY).drop(*DATE_PARTS), [(0,), (2,)])
        dataset.replace(spark.range(0), DAY)
        assert_same_rows(spark.read.parquet(dataset.path), [(3, 2026, 1, 6)])

    def test_writes_one_file_per_small_partition_from_many_tasks(self, spark, dataset):
        date_col = F.date_add(F.lit(DAY), (F.col("id") % 3).cast("int"))
        dataset.replace_dates(
            spark.range(0, 300, numPartitions=20).withColumn("stamp", date_col), "stamp"
        )
        assert len(spark.read.parquet(dataset.path).inputFiles()) == 3

    def test_failed_write_is_not_visible_to_readers(self, spark, dataset):
        dataset.replace(spark.range(2), DAY)
        with pytest.raises(Exception, match="lost"):
            dataset.replace(_make_failing_df(spark), date(2026, 1, 6))
        assert dataset.dates() == [DAY]
        with pytest.raises(FileNotFoundError):
            dataset.read(date(2026, 1, 6))

    def test_partial_append_completes_exactly_once_on_retry(self, spark, dataset):
        move_into = files.move_into
        df = spark.range(0, 40, numPartitions=4)
        with patch.object(
            files,
            "move_into",
            lambda session, paths, dest: move_into(session, paths[:2], dest),
        ):
            dataset.append_once(df, DAY, "1")
        for _ in range(2):
            dataset.append_once(df, DAY, "1")
        dataset.append_once(spark.range(40, 50), DAY, "2")
        assert_same_rows(dataset.read().drop(*DATE_PARTS), spark.range(50))


class TestKeyedTable:
    def test_every_version_matches_reference_dict(self, spark, tmp_path):
        keyed_table = KeyedTable(spark, str(tmp_path), "key", snapshot_every=3)
        keyed_table.create_if_missing(
            create_literal_df(spark, [(0, 0), (1, 0)], "key int, value int")
        )
        states = [{0: 0, 1: 0}]
        for version in range(1, 9):
            changes = [
                (version % 4, version),
                ((version + 1) % 4, None),
                ((version + 2) % 4, -1),
            ]
            for _ in range(2 if version in (3, 4) else 1):
                changes_df = create_literal_df(spark, changes, "key int, value int")
                keyed_table.upsert(
                    changes_df, version, removed=F.col("value").eqNullSafe(-1)
                )
            states.append(
                {
                    key: value
                    for key, value in (states[-1] | dict(changes)).items()
                    if value != -1
                }
            )
        keyed_table.create_if_missing(spark.range(5))
        for version, state in enumerate(states):
            assert_same_rows(keyed_table.read(version), state.items())
        keys_df = create_literal_df(spark, [(0,), (0,), (2,), (9,)], "key int")
        assert_same_rows(
            keyed_table.read(keys=keys_df),
            [row for row in states[-1].items() if row[0] in (0, 2)],
        )
        superseded = [
            folder.removeprefix(f"{tmp_path}/")
            for folder in keyed_table.superseded_folders()
        ]
        assert superseded == [
            "snapshots/version=0",
            *[f"changes/version={number}" for number in (1, 2, 3)],
        ]

    def test_single_key_reads_and_rewrites_only_its_bucket(self, spark, tmp_path):
        keyed_table = KeyedTable(spark, str(tmp_path), "id", snapshot_every=1)
        keyed_table.create_if_missing(spark.range(1000))
        initial_files = set(keyed_table.read().inputFiles())
        lookup_df = keyed_table.read(keys=create_literal_df(spark, [(7,)], "id int"))
        assert_same_rows(lookup_df, [(7,)])
        assert len(lookup_df.inputFiles()) == 1 < len(initial_files)
        for version in (1, 2):
            keyed_table.upsert(spark.range(7, 8), version, removed=True)
        assert initial_files - set(keyed_table.read().inputFiles()) == set(
            lookup_df.inputFiles()
        )
        assert keyed_table.read().count() == 999
        assert (
            f"{keyed_table.superseded_folders()[0]}/part-" in lookup_df.inputFiles()[0]
        )


class TestDatabase:
    @pytest.fixture
    def database(self, spark):
        return get_scratch_database(spark)

    def test_partitioned_read_returns_each_row_once_for_any_bounds(
        self, spark, database
    ):
        keys = [None, None, -(2**63), 2**63 - 1, 5, 5, *range(100)]
        rows = [(key, None if key == 7 else f' "Ü,😀" {key} ' * 5000) for key in keys]
        database.replace(
            create_literal_df(spark, rows, "KEY bigint, Note string"), "notes"
        )
        for bounds, num_partitions in [
            (None, None),
            ((0, 100), 8),
            ((40, 41), 5),
            ((900, 100), 3),
            ((5, 5), 1),
        ]:
            result_df = database.read_in_ranges(
                spark, "notes", "key", bounds, num_partitions
            )
            assert result_df.columns == ["key", "note"]
            assert_same_rows(result_df, rows)
        assert (
            database.read_in_ranges(
                spark, "notes", "key", (0, 100), 8
            ).rdd.getNumPartitions()
            == 8
        )

    def test_outlier_key_does_not_skew_partitions(self, spark, database):
        database.replace(
            spark.range(799).union(spark.range(2**62, 2**62 + 1)), "numbers", key="id"
        )
        result_df = database.read_in_ranges(spark, "numbers", "id", ranges=8)
        assert_same_rows(
            result_df.groupBy(F.spark_partition_id()).count(),
            [(part, 100) for part in range(8)],
        )
        with database.connect(spark) as connection:
            assert (
                connection.getMetaData()
                .getIndexInfo(None, database.user.upper(), "NUMBERS", False, True)
                .next()
            )

    def test_read_slice_pushes_down_sort_and_pagination(self, spark, database):
        database.replace(spark.range(50), "numbers", key="id")
        page_df = database.read_slice(spark, "numbers", "id", size=3, skip=2, after=9)
        assert_same_rows(page_df, [(12,), (13,), (14,)])
        assert (
            'ORDER BY "id" OFFSET 2 ROWS FETCH NEXT 3 ROWS ONLY'
            in get_physical_plan(page_df)
        )

    def test_failed_load_preserves_existing_rows(self, spark, database):
        database.replace(spark.range(3), "numbers")
        with pytest.raises(Exception, match="lost"):
            database.replace(_make_failing_df(spark), "numbers")
        with stopping(type(database), "_swap"):
            database.replace(spark.range(9), "numbers")
        assert_same_rows(database.read(spark, "numbers"), spark.range(3))
        assert database.replace(spark.range(5), "numbers") == 5
        assert_same_rows(database.read(spark, "numbers"), spark.range(5))

    def test_repr_omits_password(self, database):
        # Dummy password used only in this test.
        assert "not-a-secret" not in repr(
            type(database)("jdbc:x", "someone", "not-a-secret")
        )


class TestWorkspace:
    @staticmethod
    def _cluster(**conf):
        session = Mock()
        session.conf.get = ({"spark.master": "yarn"} | conf).get
        session.sparkContext.getCheckpointDir.return_value = None
        return session

    def test_materialize_writes_to_checkpoint_dir(self, spark):
        materialized_df = workspace.materialize(spark.range(3), "numbers")
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert all(
            checkpoint_dir.removeprefix("file:") in path
            for path in materialized_df.inputFiles()
        )

    def test_temporary_folder_cleanup_preserves_sibling_dirs(self, spark):
        sibling_dir = workspace.create_work_dir(spark, "rows")
        with workspace.temporary_folder(spark, "rows") as temp_dir:
            files.write_text(spark, f"{temp_dir}/note", "")
        assert files.exists(spark, sibling_dir) and not files.exists(spark, temp_dir)

    def test_cluster_never_falls_back_to_local_storage(self):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.create_work_dir(self._cluster(), "rows")
        with pytest.raises(RuntimeError, match="all executors can reach"):
            get_scratch_database(self._cluster())
