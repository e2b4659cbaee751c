"""Remove boilerplate lines that appear in many documents.

Only line hashes are shuffled. They are range-partitioned by hash and document and sorted by position, which
avoids skew: a line that makes up a third of the corpus is spread over a third of the tasks. Each task counts the
first occurrence per document in a streaming pass, and the result is one small keep bitmap per document.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.documents import document_key, unwrap_documents, wrap_documents
from loanloom.llm.text import ascii_lower, select_elements_in_runs, encode_keep_runs
from loanloom.operators.skew import get_slice_count
from loanloom.sources.workspace import materialize

# Two halves of a 128-bit hash: a 64-bit hash would have collisions at 10^12 lines.
_HASH_COLUMNS = ["high", "low"]


def _split_lines(text_column: str) -> Column:
    return F.split(F.coalesce(text_column, F.lit("")), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.select(document_key(), _split_lines("text").alias("lines")).withColumn(
        "n_lines", F.size("lines")
    )
    return (
        lines.select(
            "key", "n_lines", F.posexplode_outer("lines").alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(string.whitespace)))
        .withColumn("line", ascii_lower(F.col("line")))
        .select(
            "key",
            "n_lines",
            "position",
            (F.length("line") >= min_chars).alias("counts"),
            F.xxhash64("line").alias("high"),
            F.xxhash64(F.lit(1), "line").alias("low"),
        )
    )


def _find_lines_to_drop(
    lines: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the ``key`` and ``position`` of each line to drop. The join back to ``lines`` is salted by document."""
    lines = lines.select(
        *_HASH_COLUMNS,
        "key",
        "position",
        F.pmod(F.hash("key"), F.lit(get_slice_count(lines))).alias("salt")
    )
    frequent_lines = (
        lines.repartitionByRange(*_HASH_COLUMNS, "key")
        .sortWithinPartitions(*_HASH_COLUMNS, "key", "position")
        .withColumn(
            "previous",
            F.lag("position").over(
                Window.partitionBy(*_HASH_COLUMNS, "key").orderBy("position")
            ),
        )
        .filter(F.col("previous").isNull())
        .groupBy(*_HASH_COLUMNS)
        .agg(
            F.count("*").alias("n_documents"),
            F.min(F.struct("key", "position")).alias("first"),
            F.collect_set("salt").alias("salts"),
        )
        .filter(F.col("n_documents") >= min_documents)
        .select(*_HASH_COLUMNS, "first", F.explode("salts").alias("salt"))
    )
    lines_to_drop = lines.join(frequent_lines, [*_HASH_COLUMNS, "salt"])
    if keep_first:
        lines_to_drop = lines_to_drop.filter(
            F.struct("key", "position") != F.col("first")
        )
    return lines_to_drop.select("key", "position")


def build_keep_bitmaps(
    docs: DataFrame,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Return ``n_lines``, ``n_dropped`` and ``keep``, a run-length encoded bitmap of kept lines, per document ``key``.

    Text is split on line feeds, and a null or empty text counts as one empty line. Lines are normalized by trimming
    ASCII whitespace and lowercasing A to Z. A normalized line with at least ``min_chars`` code points that occurs in
    at least ``min_documents`` documents is dropped from all of them. Repeats within a document and duplicate rows
    count once. ``keep_first`` retains the line's first occurrence in the document with the smallest id.
    """
    lines = materialize(_hash_lines(docs, min_chars), "line-hashes")
    line_counts = lines.filter("position = 0").select("key", "n_lines")
    return (
        _find_lines_to_drop(lines.filter("counts"), min_documents, keep_first)
        .unionByName(line_counts, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.max("n_lines").alias("n_lines"),
            F.sort_array(F.collect_set("position")).alias("dropped"),
        )
        .select(
            "key",
            F.col("n_lines").cast("bigint"),
            F.size("dropped").cast("bigint").alias("n_dropped"),
            encode_keep_runs(F.col("dropped"), F.col("n_lines")).alias("keep"),
        )
    )


def _with_filtered_text(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Join documents to their bitmaps and add the filtered text as ``kept``.

    Materialized bitmaps have a known size and no partitioning, so Spark can broadcast them or split a skewed key.
    """
    changed_bitmaps = materialize(
        bitmaps.filter("n_dropped > 0").select("key", "n_dropped", "keep"),
        "line-bitmaps",
    )
    filtered_text = F.array_join(
        select_elements_in_runs(F.col("keep"), _split_lines("doc.text")), "\n"
    )
    joined = wrap_documents(docs).join(changed_bitmaps, "key", "left")
    return joined.withColumn(
        "kept",
        F.when(F.col("keep").isNull(), F.col("doc.text")).otherwise(filtered_text),
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the bitmap-filtered ``text`` for each row."""
    return _with_filtered_text(docs, bitmaps).select(
        "key.doc_id",
        F.size(_split_lines("doc.text")).cast("bigint").alias("n_lines"),
        F.zeroifnull("n_dropped").alias("n_dropped"),
        F.col("kept").alias("text"),
    )


def drop_frequent_lines(docs: DataFrame, **options) -> DataFrame:
    """Remove the lines that ``build_keep_bitmaps`` marks as dropped, preserving all rows.

    Null text stays null, and a text that loses all its lines becomes empty.
    """
    return unwrap_documents(
        _with_filtered_text(docs, build_keep_bitmaps(docs, **options)), F.col("kept")
    )
