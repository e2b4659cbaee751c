"""Test helpers for building small tables and comparing results regardless of row order."""

import math
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from loanloom.queries.specifications import build_specification
from loanloom.schemas import SOURCES, TABLES

SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the schema of input table ``name``, filling missing columns with nulls."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[name]))


def table(spark, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLES[name])


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet and return the directory. Tables not in ``tables`` are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_application(client_id, **values) -> dict:
    """Build an application row with valid defaults, overridden by ``values``."""
    return {
        "sk_id_curr": client_id,
        "target": 0,
        "amt_credit": 1000.0,
        "amt_income_total": 500.0,
    } | values


def run_sql(data_dir, sql: str):
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection.sql(sql)


def write_csv_files(output_dir: Path, data_dir) -> str:
    """Reconstruct the CSV files from the ``csv_lines`` table and return their directory."""
    output_dir.mkdir(parents=True, exist_ok=True)
    sql = "SELECT file_name, list(line_text ORDER BY line_no) FROM csv_lines GROUP BY file_name"
    for file_name, lines in run_sql(data_dir, sql).fetchall():
        (output_dir / file_name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(output_dir)


def write_tables_from_csv_lines(output_dir: Path, data_dir) -> str:
    """Write the input tables, filling the seven sources with the valid ``csv_lines`` as parsed by DuckDB."""
    write_tables(output_dir)
    for name, schema in SOURCES.items():
        columns = [
            f"fields[{i}]::{field.dataType.simpleString()} AS {field.name}"
            for i, field in enumerate(schema, 1)
        ]
        from_sql = f"FROM ({build_specification('checked_lines')}) WHERE source_name = '{name}' AND reason IS NULL"
        run_sql(data_dir, f"SELECT {', '.join(columns)} {from_sql}").write_parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


def _sort_key(row: tuple) -> tuple:
    """Return a sort key with non-float values first, so floating-point error in a sum cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.9g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_same_rows(found, expected) -> None:
    found, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (found, expected)
    )
    for found_row, expected_row in zip(found, expected):
        assert len(found_row) == len(expected_row), f"{found_row} != {expected_row}"
        assert all(
            map(_values_match, found_row, expected_row)
        ), f"{found_row} != {expected_row}"
    assert len(found) == len(expected), f"{len(found)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir, sql: str) -> None:
    """Assert that ``result_df`` has the same column names, types and rows as the DuckDB result of ``sql``."""
    expected = run_sql(data_dir, sql)
    types = [
        SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert result_df.dtypes == list(
        zip(expected.columns, types)
    ), f"{result_df.dtypes} != {expected.description}"
    assert_same_rows(result_df, expected.fetchall())


def assert_matches_query(name: str, result_df: DataFrame, data_dir) -> None:
    """Assert that ``result_df`` matches the SQL specification of query ``name`` run on ``data_dir``."""
    assert_matches_sql(result_df, data_dir, build_specification(name))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After ``df.collect()``, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_sizes(df: DataFrame) -> list[list[int]]:
    """Execute the plan and return the partition sizes, in bytes, of each shuffle."""

    def collect_sizes(node) -> list[list[int]]:
        node_name = node.nodeName()
        if node_name.endswith("QueryStage"):
            stats = node.mapStats() if node_name == "ShuffleQueryStage" else None
            stage_sizes = (
                [list(stats.get().bytesByPartitionId())]
                if stats and stats.isDefined()
                else []
            )
            return stage_sizes + collect_sizes(node.plan())
        children = node.children()
        return [
            sizes
            for index in range(children.size())
            for sizes in collect_sizes(children.apply(index))
        ]

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return collect_sizes(execution.executedPlan().executedPlan())


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


class Stop(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stopping(owner, name: str, when=lambda *args: True, after: bool = False):
    """Patch ``owner.name`` to raise ``Stop`` on calls matching ``when``, running the original first if ``after``."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stop

    with patch.object(owner, name, inject_failure), pytest.raises(
        Exception
    ) as exc_info:
        yield
    assert "Stop" in f"{exc_info.typename} {exc_info.value}"
