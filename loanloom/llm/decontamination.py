"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows are broadcast as a hash table. Every document window is looked up by a single
64-bit hash, and each hit is verified word by word. Only hits are shuffled, never the corpus.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.documents import (
    document_key,
    explode_copies,
    unwrap_documents,
    wrap_documents,
)
from loanloom.llm.text import (
    NOT_ALPHANUMERIC,
    keep_words_in_runs,
    encode_keep_runs,
    runs_to_positions,
    tokenize_words,
)
from loanloom.operators.frames import union_all_by_name
from loanloom.sources.workspace import materialize

# Upper bounds on the broadcast overhead per row and per string, excluding the characters themselves.
_ROW_BYTES, _STRING_BYTES = 96, 16


def _hash_tokens(tokens_col: str) -> Column:
    return F.transform(tokens_col, lambda word: F.xxhash64(word))


def _window_starts(width: Column) -> Column:
    """Explode to one row per window start in ``words``. Position 0 is emitted even if there are too few words."""
    return F.explode(
        F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct ``phrase`` with its ``hash``, the ``items`` containing it and an upper bound on its ``bytes``."""
    strings = F.concat("phrase", "items")
    return (
        benchmark.select(
            F.col("item_id").cast("string"),
            tokenize_words(NOT_ALPHANUMERIC).alias("words"),
        )
        .filter(F.size("words") > 0)
        .withColumn("start", _window_starts(F.lit(window)))
        .groupBy(F.slice("words", F.col("start") + 1, window).alias("phrase"))
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
        .withColumn("hash", F.xxhash64(_hash_tokens("phrase")))
        .withColumn(
            "bytes",
            F.octet_length(F.array_join(strings, ""))
            + F.size(strings) * _STRING_BYTES
            + _ROW_BYTES,
        )
    )


def _scan_for_matches(
    docs: DataFrame, windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Return verified hits, plus one marker row (``opens``) per input row so clean documents need no second scan."""
    start, width = F.col("start"), F.col("width")
    is_hit = F.col("phrase").isNotNull() & (
        F.slice("words", start + 1, width) == F.col("phrase")
    )
    is_first_window = (start == 0) & (width == widths[0])
    return (
        docs.select(document_key(), tokenize_words(NOT_ALPHANUMERIC).alias("words"))
        .withColumn("hashes", _hash_tokens("words"))
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn("start", _window_starts(width))
        .withColumn("hash", F.xxhash64(F.slice("hashes", start + 1, width)))
        .join(F.broadcast(windows), "hash", "left")
        .filter(is_hit | is_first_window)
        .select(
            "key",
            is_first_window.alias("opens"),
            F.size("words").alias("n_words"),
            F.when(is_hit, F.struct("start", F.size("phrase").alias("length"))).alias(
                "span"
            ),
            F.when(is_hit, F.col("items")).alias("items"),
        )
    )


def _find_contaminated_words(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = 128 << 20,
) -> DataFrame:
    windows = materialize(
        _build_benchmark_windows(benchmark, window), "benchmark-windows"
    )
    total_bytes, widths = windows.agg(
        F.sum("bytes"), F.collect_set(F.size("phrase"))
    ).first()
    num_passes = math.ceil((total_bytes or 1) / broadcast_bytes)
    chunks = [
        windows.filter(F.pmod("hash", F.lit(num_passes)) == pass_index)
        for pass_index in range(num_passes)
    ]
    matches = union_all_by_name(
        materialize(
            _scan_for_matches(docs, chunk, widths or [window]), "benchmark-hits"
        )
        for chunk in chunks
    )
    return matches.groupBy("key").agg(
        (F.count_if("opens") / num_passes).cast("bigint").alias("copies"),
        F.max("n_words").alias("n_words"),
        runs_to_positions(F.collect_set("span")).alias("hit_words"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
            "items"
        ),
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, contaminated positions (``hit_words``) and matched ``items`` (sorted strings).

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of letters, digits and non-ASCII characters,
    with A to Z lowercased; a null text has none. Any ``window`` (default 10) consecutive words of an item form a
    window, and a shorter item forms a single window. A document word is contaminated if it lies in an occurrence
    of a window. Duplicate items count once, and an item without an id produces hits but is not listed.

    If the windows exceed ``broadcast_bytes`` (default 128 MB), they are split into chunks of that size, and the
    corpus is scanned once per chunk.
    """
    contamination = explode_copies(_find_contaminated_words(docs, benchmark, **options))
    return contamination.select(
        "key.doc_id", F.col("n_words").cast("bigint"), "hit_words", "items"
    )


def _find_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    contaminated = _find_contaminated_words(docs, benchmark, **options).filter(
        F.size("hit_words") > 0
    )
    return materialize(
        contaminated.select(
            "key", encode_keep_runs(F.col("hit_words"), F.col("n_words")).alias("keep")
        ),
        "leaks",
    )


def drop_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` flags any word."""
    return unwrap_documents(
        wrap_documents(docs).join(
            _find_contaminated_documents(docs, benchmark, **options), "key", "left_anti"
        )
    )


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Remove the words flagged by ``find_contamination``, keeping all rows and leaving other text unchanged."""
    text, keep_runs = F.col("doc.text"), F.col("keep")
    joined = wrap_documents(docs).join(
        _find_contaminated_documents(docs, benchmark, **options), "key", "left"
    )
    return unwrap_documents(
        joined,
        F.when(keep_runs.isNull(), text).otherwise(
            keep_words_in_runs(keep_runs, text, NOT_ALPHANUMERIC)
        ),
    )
