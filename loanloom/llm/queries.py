"""Queries that run each operator on a data directory with production settings, plus DuckDB SQL where expressible."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.decontamination import find_contamination
from loanloom.llm.language import identify_languages
from loanloom.llm.line_dedup import build_keep_bitmaps, apply_keep_bitmaps
from loanloom.llm.neighbours import find_nearest_neighbours
from loanloom.llm.packing import SequenceLimits, pack_documents
from loanloom.llm.passages import summarize_repeats
from loanloom.llm.sharding import build_shard_manifest
from loanloom.llm.simhash import find_near_duplicate_components
from loanloom.llm.token_counts import count_tokens
from loanloom.sources.tables import table_path

BOILERPLATE_OPTIONS = {"min_documents": 10, "min_chars": 1}
NEAR_DUPLICATE_OPTIONS = {"shingle": 3, "max_distance": 2}
BENCHMARK_WINDOW = 10
PACKING_OPTIONS = {
    "end_id": 1,
    "limits": SequenceLimits(tokens=2048, segments=256, loss_tokens=2048),
}


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE vocabulary, based on the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
judged AS (
    SELECT *, line_key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS goes FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's boilerplate lines (those in ten or more documents) and hash the remaining text."""
    docs = read(spark, data_dir, "documents")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return (
        apply_keep_bitmaps(docs, build_keep_bitmaps(docs, **BOILERPLATE_OPTIONS))
        .withColumn("kept_sha256", digest)
        .drop("text")
    )


def token_counts(
    spark: SparkSession, data_dir: str, max_tokens: int = 512
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed ``max_tokens``."""
    counts = count_tokens(read(spark, data_dir, "documents"), default_tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark),
split AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
sized AS (
    SELECT *, unnest(CASE WHEN is_item THEN [least(len(words), 10)]
                     ELSE (SELECT list(DISTINCT least(len(words), 10)) FROM split WHERE is_item) END) AS width
    FROM split),
windows AS (
    SELECT id, is_item, width, unnest(range(1, len(words) - width + 2)) AS word_no,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM sized WHERE width > 0),
hit_words AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.word_no, doc.word_no + doc.width)) AS word_no
    FROM windows doc JOIN windows item USING (phrase) WHERE item.is_item AND NOT doc.is_item),
hits AS (
    SELECT id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hit_words GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.id IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram of a benchmark item, and hash the matching item ids."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, window=BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 40
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, partitioned by language, source and length."""
    manifest = build_shard_manifest(
        read(spark, data_dir, "documents"),
        ["lang", "source", "n_chars"],
        shards=num_shards,
    )
    return manifest.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "cast(NULL AS int) AS grown_shard",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the minimum id in its near-duplicate component."""
    components = find_near_duplicate_components(
        read(spark, data_dir, "documents"), **NEAR_DUPLICATE_OPTIONS
    )
    return components.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def similar_embeddings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Search all embeddings for the ``k`` nearest neighbours of each one whose id is a multiple of 50."""
    embeddings = read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify_languages(read(spark, data_dir, "documents"), held_out).drop(
        "text_hash"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each segment's position and token id checksum."""
    segments = pack_documents(
        read(spark, data_dir, "documents"), default_tokenizer_path(), **PACKING_OPTIONS
    )
    return segments.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and its passages of 50+ words that exactly or nearly match an earlier document."""
    return summarize_repeats(read(spark, data_dir, "documents"))
