"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.frames import create_literal_df

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "key doc copy copies words hash start position keep kept n_lines n_dropped text_hash size shard slot "
    "fingerprint score rejected held_out ids draw row spans first length pretoken n_tokens a.b"
).split()


def generate_words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 8)))
        for _ in range(count)
    ]


def generate_text(word_count: int, seed: object) -> str:
    return " ".join(generate_words(word_count, seed))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, empty, blank, long and duplicate texts, and null, duplicate, negative and huge IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n "),
        (9004, "\n".join(generate_text(20, line_no) for line_no in range(3000))),
        (9005, generate_text(60, "twice")),
        (9005, generate_text(60, "twice")),
        (9005, generate_text(70, "same id")),
        (None, generate_text(55, "no id")),
        (None, None),
        (-7, "Ünïcödé ÀB 東京 😀 don't\x0b\x00end"),
        (2**62, "x"),
    ]


def documents(
    spark,
    rows: list[tuple],
    schema: str = "doc_id bigint, text string",
    partitions: int = 3,
) -> DataFrame:
    """Build a DataFrame from ``rows`` and append ``CONFLICTING_COLUMNS`` to expose name collisions."""
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMNS]
    return (
        create_literal_df(spark, rows, schema)
        .select("*", *extra_columns)
        .repartition(partitions)
    )


def check_and_drop_extra_columns(docs_df: DataFrame) -> list[tuple]:
    """Assert that the extra columns added by ``documents`` are unchanged, and return the rows without them."""
    n_data_columns = len(docs_df.columns) - len(CONFLICTING_COLUMNS)
    rows = docs_df.collect()
    assert docs_df.columns[n_data_columns:] == CONFLICTING_COLUMNS
    assert all(list(row[n_data_columns:]) == CONFLICTING_COLUMNS for row in rows)
    return [tuple(row[:n_data_columns]) for row in rows]


def plain_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(ASCII_LOWER))


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection.sql(sql).fetchall()
