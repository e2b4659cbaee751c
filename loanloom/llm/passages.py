"""Exact and near-duplicate passage detection across documents.

1. Index each text as compact windows under a few hash functions, excluding duplicate texts.
2. Generate candidates from windows with the same min-hash. An interval join finds the regions of a document
   whose windows collide with those of a single earlier document under enough hash functions.
3. Extract the words of the candidate regions and verify their similarity.

A min-hash shared by very many windows is *hot*, and its windows are paired with the earliest one only. To avoid
missing matches, hot regions are also compared with each other without min-hashes: verbatim and by their
shingles (see ``crowds``).

Each step drops its shuffle files and temporary tables once the next step's inputs are materialized.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.alignment import (
    PassageSearchConfig,
    as_exact_matches,
    drop_nested_passages,
    verified,
)
from loanloom.llm.arrays import slice_batches, ranges
from loanloom.llm.collisions import find_colliding_regions, index_windows
from loanloom.llm.crowds import find_missing_hot_region_links, find_hot_region_links
from loanloom.llm.documents import (
    KEY_FIELDS,
    document_key,
    unwrap_documents,
    wrap_documents,
)
from loanloom.llm.text import (
    WHITE_SPACE,
    keep_words_in_runs,
    encode_keep_runs,
    runs_to_positions,
    text_or_empty,
)
from loanloom.llm.verbatim import find_verbatim_passages
from loanloom.llm.word_hashes import split_words
from loanloom.operators.graph import connected_components
from loanloom.operators.joins import salted_join
from loanloom.sources.workspace import (
    Store,
    materialize,
    short_lived_shuffles,
    temporary_tables,
)

_SLICE_BYTES = 1 << 20


def _with_originals(indexed: DataFrame, store: Store) -> DataFrame:
    """Add an ``original`` column with the key and row of the first document that has the same words."""
    rows = indexed.drop("windows")
    originals = rows.groupBy("digest").agg(
        F.min(F.struct("key", "row")).alias("original")
    )
    return salted_join(store(originals, "originals"), rows, "digest", "inner").drop(
        "digest"
    )


def _extract_excerpts(
    docs: DataFrame, regions: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Extract the words of each distinct ``span`` in ``regions``, tokenizing each document only once.

    Hot regions get separate rows with a non-null ``hides_copies`` flag. It is null for spans of candidate pairs.
    """
    hides_copies = F.when(F.isnull("other"), F.col("hides_copies")).alias(
        "hides_copies"
    )
    spans = regions.select(
        F.inline(F.array_compact(F.array("own", "other"))), hides_copies
    )
    spans_by_key = spans.groupBy("key").agg(
        F.collect_set(F.struct("first", "last", "hides_copies")).alias("spans")
    )
    schema = f"span {regions.schema['own'].dataType.simpleString()}, words string, n_words int, hides_copies boolean"

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            words = split_words(batch["text"])
            row_indices = np.arange(len(batch)).repeat(batch["spans"].value_lengths())
            first, last, hides_copies_flags = batch["spans"].flatten().flatten()
            starts = words.offsets.to_numpy()[row_indices] + first.to_numpy()
            lengths = last.to_numpy() - first.to_numpy() + config.min_words
            span_words = pa.ListArray.from_arrays(
                [0, *lengths.cumsum().tolist()],
                words.values.take(ranges(starts, lengths)),
            )
            excerpts = pc.binary_join(span_words, pa.scalar(" ", words.type.value_type))
            spans = pa.StructArray.from_arrays(
                [batch["key"].take(row_indices), first, last], ["key", "first", "last"]
            )
            yield pa.record_batch(
                {
                    "span": spans,
                    "words": excerpts,
                    "n_words": lengths,
                    "hides_copies": hides_copies_flags,
                }
            )

    # Match the join key type up front: any mismatch, even in nullability, adds a cast that shuffles all texts again.
    key = document_key().cast(spans_by_key.schema["key"].dataType).alias("key")
    return (
        docs.select(key, text_or_empty().alias("text"))
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy("key").orderBy("key"))
        )
        .filter("copy = 1")
        .join(spans_by_key, "key")
        .select("key", "spans", "text")
        .mapInArrow(extract_spans, schema)
    )


def _find_candidates(
    docs: DataFrame, config: PassageSearchConfig, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return each text with its original, and the regions where originals collide. Regions are saved to ``store``."""
    with temporary_tables(docs.sparkSession) as temp_store:
        with temporary_tables(docs.sparkSession) as index_store:
            indexed = index_store(index_windows(docs, config), "compact-windows")
            texts = materialize(_with_originals(indexed, index_store), "texts")
            duplicates = index_store(
                texts.filter("row != original.row").select("row"), "copies"
            )
            regions = find_colliding_regions(
                indexed.join(duplicates, "row", "anti"), config, temp_store
            )
        return texts, store(regions, "regions")


def _find_matches(
    docs: DataFrame, regions: DataFrame, config: PassageSearchConfig, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the verified and verbatim matches, and the hot regions. Hot regions are saved to ``store``."""
    with temporary_tables(docs.sparkSession) as temp_store:
        excerpts = temp_store(_extract_excerpts(docs, regions, config), "excerpts")
        words = excerpts.filter("hides_copies IS NULL").select("span", "words")
        pairs = regions.join(words.toDF("other", "other_words"), "other")
        matches = materialize(
            verified(pairs.join(words.toDF("own", "own_words"), "own"), config),
            "verified",
        )
        hot_regions = excerpts.filter("hides_copies IS NOT NULL")
        hot_regions = store(
            hot_regions.withColumn("region", F.monotonically_increasing_id()),
            "crowded-regions",
        )
    return (
        matches.union(
            materialize(
                find_verbatim_passages(hot_regions.filter("hides_copies"), config),
                "runs",
            )
        ),
        hot_regions,
    )


def _find_passages(
    docs: DataFrame, config: PassageSearchConfig, every_link: bool = False
) -> DataFrame:
    """Find enough matches to cover all repeated words and connect each class, or all pairs with ``every_link``."""
    with short_lived_shuffles(docs.sparkSession), temporary_tables(
        docs.sparkSession
    ) as temp_store:
        texts, regions = _find_candidates(docs, config, temp_store)
        matches, hot_regions = _find_matches(docs, regions, config, temp_store)
        if every_link:
            matches = drop_nested_passages(
                matches.union(find_hot_region_links(hot_regions, config)),
                "key",
                "source",
            )
        else:
            matches = matches.union(
                find_missing_hot_region_links(hot_regions, matches, config)
            )

    duplicates = (
        texts.filter("key != original.key")
        .select("key", "n_words", "original.key")
        .toDF("key", "length", "source")
    )
    full_text_matches = as_exact_matches(
        duplicates.distinct().withColumns({"start": F.lit(0), "source_start": F.lit(0)})
    )
    return matches.union(full_text_matches)


def _to_node_id(key_col: str) -> Column:
    """Encode a document key as a string that sorts by ``doc_id``, nulls first, and ends with that id."""
    doc_id = F.col(f"{key_col}.doc_id")
    sort_prefix = F.lpad(F.hex(doc_id.bitwiseXOR(-(1 << 63))), 16, "0")
    return F.array_join(
        F.array(sort_prefix, F.hex(f"{key_col}.text_hash"), doc_id.cast("string")),
        " ",
        "",
    )


def summarize_repeats(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, the ``n_repeated`` word count and ``passages`` for each input row.

    A class is a connected component of documents that share passages, identified by its first id. A word is
    repeated if it is part of a passage found in an earlier document. ``passages`` covers exactly these words, in
    order, each with one source and the fields of ``find_repeated_passages``. Passages may overlap but never nest.
    A null or short text forms its own class, and duplicate rows get the same result.
    """
    matches = _find_passages(docs, config)
    end = F.col("start") + F.col("length")
    edges = matches.select("key", "source").distinct()
    with short_lived_shuffles(docs.sparkSession):
        components = connected_components(
            edges.select(
                _to_node_id("key").alias("own"), _to_node_id("source").alias("other")
            )
        )
    source_doc_id = F.col("source.doc_id").alias("source_doc_id")
    passage = F.struct(
        "start", "length", source_doc_id, "source_start", "source_length", "similarity"
    )
    doc_window = Window.partitionBy(*KEY_FIELDS).orderBy("start")
    repeats = (
        drop_nested_passages(matches.select("key.*", "*").drop("key"), *KEY_FIELDS)
        .withColumn("added", end - F.greatest("start", F.lag(end).over(doc_window)))
        .groupBy(*KEY_FIELDS)
        .agg(
            F.sum("added").alias("n_repeated"),
            F.sort_array(F.collect_list(passage)).alias("passages"),
        )
        .withColumn("key", F.struct(*KEY_FIELDS))
        .select(_to_node_id("key").alias("node"), "n_repeated", "passages")
    )
    doc_nodes = docs.select(document_key()).select(
        "key.doc_id", _to_node_id("key").alias("node")
    )
    return (
        doc_nodes.join(repeats, "node", "left")
        .join(components, "node", "left")
        .select(
            "doc_id",
            F.substring_index(F.coalesce("component", "node"), " ", -1)
            .try_cast("bigint")
            .alias("class_id"),
            F.zeroifnull("n_repeated").alias("n_repeated"),
            F.coalesce("passages", F.array()).alias("passages"),
        )
    )


def find_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per passage of ``doc_id`` also found in the earlier ``source_doc_id``, with its ``similarity``.

    ``start``, ``length``, ``source_start`` and ``source_length`` are measured in words, which are split on ASCII
    whitespace and compared after lowercasing A-Z. Documents are ordered by id, nulls first, with ties broken by
    text hash. A full-text duplicate gets a single row pointing to the first occurrence, which holds the links to
    other texts. Likewise, a passage shared verbatim by very many documents points to its first occurrence,
    which holds the links to its near duplicates.
    Null and short texts, duplicate rows, and repeats within a single document produce no rows.

    Distinct near duplicates of a text produce one row per pair. Use ``summarize_repeats`` for one row per document.
    """
    id_columns = {name: F.col(f"{name}.doc_id") for name in ("key", "source")}
    passages = _find_passages(docs, config, every_link=True).withColumns(id_columns)
    return passages.withColumnsRenamed({"key": "doc_id", "source": "source_doc_id"})


def cut_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove the passages reported by ``find_repeated_passages``, keeping all rows and each first occurrence."""
    spans = (
        _find_passages(docs, config)
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "length")).alias("spans"))
    )
    text = F.col("doc.text")
    keep_runs = encode_keep_runs(
        runs_to_positions(F.col("spans")),
        F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")),
    )
    docs_with_spans = wrap_documents(docs).join(
        materialize(spans, "repeats"), "key", "left"
    )
    return unwrap_documents(
        docs_with_spans,
        F.when(F.isnull("spans"), text).otherwise(
            keep_words_in_runs(keep_runs, text, WHITE_SPACE)
        ),
    )
