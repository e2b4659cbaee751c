"""Index documents by their compact windows and find regions whose min-hashes collide."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm import records
from loanloom.llm.alignment import PassageSearchConfig
from loanloom.llm.arrays import find_equal_runs, slice_batches, ranges
from loanloom.llm.compact_windows import HASH_FUNCTION_BITS, build_compact_windows
from loanloom.llm.documents import document_key
from loanloom.llm.records import KEY_DTYPE, KEY_TYPE, PACKED_SCHEMA
from loanloom.llm.text import text_or_empty
from loanloom.llm.word_hashes import digest, hash_words, split_words
from loanloom.operators.frames import union_all_by_name
from loanloom.operators.joins import salted_join
from loanloom.operators.skew import hot_keys
from loanloom.sources.workspace import Store

_HashPredicate = Callable[[np.ndarray], np.ndarray]

_SLICE_BYTES = 1 << 22
_SLICE_WORDS = 1 << 16
# Windows take twice as much shuffle space as their texts, so they are shuffled in multiple passes.
_WINDOW_PASSES = 3
# Hot min-hashes are detected on a 1-in-N sample of the documents.
_SAMPLE_STEP = 31

_WINDOW_DTYPE = np.dtype([("min_hash", "i8"), ("first", "i4"), ("last", "i4")])
_KEYED_WINDOW_DTYPE = np.dtype([("window", _WINDOW_DTYPE), ("key", KEY_DTYPE)])
# A collision pairs a window with a source window or marks it as hot. ``functions`` is a bitmask of hash functions.
_RANGE_DTYPE = np.dtype([("key", KEY_DTYPE), ("first", "i4"), ("last", "i4")])
_COLLISION_DTYPE = np.dtype(
    [
        ("own", _RANGE_DTYPE),
        ("other", _RANGE_DTYPE),
        ("has_source", "?"),
        ("functions", "u2"),
    ]
)
_SPAN_SCHEMA = f"key {KEY_TYPE}, first int, last int"
_HASH_FUNCTION_MASK = (1 << HASH_FUNCTION_BITS) - 1


def index_windows(docs: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return a ``row`` number, word ``digest`` and ``windows`` for each document of at least ``min_words`` words."""

    def build_index_batch(chunk: pa.RecordBatch) -> pa.RecordBatch:
        windows = build_compact_windows(
            chunk["hashes"], config.shingle, config.min_words, config.functions
        )
        window_records = records.as_records(
            _WINDOW_DTYPE, *(field.to_numpy() for field in windows.values.flatten())
        )
        hashes = chunk["hashes"].values.to_numpy()
        bounds = pairwise(chunk["hashes"].offsets.to_pylist())
        columns = {
            "key": records.keys_to_arrow(records.keys_from_arrow(chunk["key"])),
            "row": chunk["row"],
            "n_words": chunk["hashes"].value_lengths(),
            "digest": [digest(hashes[start:end]) for start, end in bounds],
            "windows": records.serialize_records(
                window_records, windows.offsets.to_numpy()[:-1]
            ),
        }
        return pa.record_batch(columns)

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            hashes = [
                hash_words(split_words(chunk["text"]))
                for chunk in slice_batches([batch], "text", _SLICE_BYTES)
            ]
            hashed = batch.drop_columns("text").append_column(
                "hashes", pa.concat_arrays(hashes)
            )
            eligible = hashed.filter(
                hashed["hashes"].value_lengths().to_numpy() >= config.min_words
            )
            yield from map(
                build_index_batch, slice_batches([eligible], "hashes", _SLICE_WORDS)
            )

    keyed_docs = docs.select(
        document_key(),
        F.monotonically_increasing_id().alias("row"),
        text_or_empty().alias("text"),
    )
    return keyed_docs.mapInArrow(
        index_batches,
        f"key {KEY_TYPE}, row bigint, n_words int, digest string, windows binary",
    )


def _iter_keyed_windows(
    batches: Iterator[pa.RecordBatch], predicate: _HashPredicate
) -> Iterator[np.ndarray]:
    """Yield the windows whose min-hash satisfies ``predicate``, each with its document key."""
    for chunk in slice_batches(batches, "windows", 4 * _SLICE_BYTES):
        windows = records.unpack_records(chunk["windows"], _WINDOW_DTYPE)
        doc_indices = np.arange(len(chunk)).repeat(
            pc.binary_length(chunk["windows"]).to_numpy() // _WINDOW_DTYPE.itemsize
        )
        selected = np.flatnonzero(predicate(windows["min_hash"]))
        yield records.as_records(
            _KEYED_WINDOW_DTYPE,
            windows.take(selected),
            records.keys_from_arrow(chunk["key"]).take(doc_indices[selected]),
        )


def _windows_to_ranges(keyed: np.ndarray) -> np.ndarray:
    return records.as_records(
        _RANGE_DTYPE, keyed["key"], keyed["window"]["first"], keyed["window"]["last"]
    )


def _spans_to_arrow(
    spans: np.ndarray, is_null: pa.Array | None = None
) -> pa.StructArray:
    fields = [
        records.keys_to_arrow(spans["key"]),
        spans["first"].copy(),
        spans["last"].copy(),
    ]
    return pa.StructArray.from_arrays(fields, list(_RANGE_DTYPE.names), mask=is_null)


def _spans_from_arrow(spans: pa.StructArray) -> np.ndarray:
    keys, *bounds = spans.flatten()
    return records.as_records(
        _RANGE_DTYPE,
        records.keys_from_arrow(keys),
        *(bound.to_numpy() for bound in bounds),
    )


def _explode_windows(indexed: DataFrame, predicate: _HashPredicate) -> DataFrame:
    """Return one row per window whose min-hash satisfies ``predicate``."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keyed in _iter_keyed_windows(batches, predicate):
            yield pa.record_batch(
                {
                    "min_hash": keyed["window"]["min_hash"].copy(),
                    "own": _spans_to_arrow(_windows_to_ranges(keyed)),
                }
            )

    return indexed.mapInArrow(
        explode_batches, f"min_hash bigint, own struct<{_SPAN_SCHEMA}>"
    )


def _bucket_by_document(collisions: np.ndarray, num_buckets: int) -> pa.Table:
    return records.pack_by_bucket(
        collisions,
        collisions["own"]["key"]["text_hash"] % (num_buckets * _WINDOW_PASSES),
    )


def _find_bucket_collisions(bucket: pa.Table, crowd: int) -> np.ndarray:
    """Pair each window with the windows of earlier documents that share its min-hash.

    If more than ``crowd`` windows share a min-hash, each is paired only with the first, and with itself as a hot marker.
    """
    keyed = records.unpack_records(bucket["records"], _KEYED_WINDOW_DTYPE)
    order = np.argsort(min_hashes := keyed["window"]["min_hash"].copy())
    _, run_lengths = find_equal_runs(min_hashes[order])
    keyed = keyed.take(order[(run_lengths > 1).repeat(run_lengths)])
    windows = keyed["window"]
    keyed = keyed.take(
        np.lexsort(
            [windows["first"], *records.lexsort_keys(keyed["key"]), windows["min_hash"]]
        )
    )

    run_starts, run_lengths = find_equal_runs(keyed["window"]["min_hash"])
    first_indices = run_starts.repeat(run_lengths)
    is_hot = (run_lengths > crowd).repeat(run_lengths)
    indices = np.arange(len(keyed))
    pair_counts = np.where(is_hot, 1, indices - first_indices)
    spans = _windows_to_ranges(keyed)
    own, other = indices.repeat(pair_counts), ranges(first_indices, pair_counts)
    is_earlier_doc = other < np.repeat(*find_equal_runs(keyed["key"]))[own]
    own, other = (
        np.concatenate([side[is_earlier_doc], indices[is_hot]]) for side in (own, other)
    )
    function_bits = 1 << (keyed["window"]["min_hash"][own] & _HASH_FUNCTION_MASK)
    return records.as_records(
        _COLLISION_DTYPE,
        spans.take(own),
        spans.take(other),
        own != other,
        function_bits,
    )


def _find_collisions_bucketed(
    indexed: DataFrame,
    pass_index: int,
    num_buckets: int,
    hot_hashes: list[int],
    crowd: int,
) -> DataFrame:
    """Find the collisions for one pass by shuffling windows by min-hash and pairing them within each bucket."""

    def is_in_pass(min_hashes: np.ndarray) -> np.ndarray:
        return (
            (min_hashes >> HASH_FUNCTION_BITS) % _WINDOW_PASSES == pass_index
        ) & ~np.isin(min_hashes, np.int64(hot_hashes))

    def bucket_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keyed in _iter_keyed_windows(batches, is_in_pass):
            yield from records.pack_by_bucket(
                keyed, (keyed["window"]["min_hash"] >> 32) % num_buckets
            ).to_batches()

    grouped = indexed.mapInArrow(bucket_windows, PACKED_SCHEMA).groupBy("bucket")
    return grouped.applyInArrow(
        lambda bucket: _bucket_by_document(
            _find_bucket_collisions(bucket, crowd), num_buckets
        ),
        PACKED_SCHEMA,
    )


def _find_collisions_salted(
    windows: DataFrame, num_buckets: int, crowd: int, store: Store
) -> DataFrame:
    """Find collisions with a salted join, for min-hashes that have too many windows for one task."""

    def bucket_collisions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, other = (_spans_from_arrow(batch[side]) for side in ("own", "other"))
            function_bits = 1 << (batch["min_hash"].to_numpy() & _HASH_FUNCTION_MASK)
            collisions = records.as_records(
                _COLLISION_DTYPE, own, other, own != other, function_bits
            )
            yield from _bucket_by_document(collisions, num_buckets).to_batches()

    members, own = F.col("members"), F.col("own")
    earliest_windows = (
        windows.withColumn(
            "place", F.row_number().over(Window.partitionBy("min_hash").orderBy(own))
        )
        .filter(F.col("place") <= crowd + 1)
        .groupBy("min_hash")
        .agg(F.sort_array(F.collect_list(own)).alias("members"))
    )
    is_hot = F.size(members) > crowd
    earlier = F.filter(
        members,
        lambda member, index: (member["key"] < own["key"]) & (~is_hot | (index == 0)),
    )
    others = F.when(is_hot, F.concat(earlier, F.array(own))).otherwise(earlier)
    joined = salted_join(
        store(earliest_windows, "min-hashes"), windows, "min_hash", "inner"
    )
    return joined.select("min_hash", own, F.explode(others).alias("other")).mapInArrow(
        bucket_collisions, PACKED_SCHEMA
    )


def _merge_collisions(bucket: pa.Table, config: PassageSearchConfig) -> pa.Table:
    """Merge collisions with overlapping or adjacent ``own`` ranges, per document and source, in a single sweep.

    A document's hot markers are merged the same way.
    """
    collisions = records.unpack_records(bucket["records"], _COLLISION_DTYPE)
    own = collisions["own"]
    other = collisions["other"]
    collisions = collisions.take(
        np.lexsort(
            [
                own["first"],
                *records.lexsort_keys(other["key"]),
                *records.lexsort_keys(own["key"]),
            ]
        )
    )
    own = collisions["own"]
    other = collisions["other"]
    pair_offsets = np.repeat(*find_equal_runs(own["key"], other["key"])) << 32
    running_max_end = np.maximum.accumulate(pair_offsets + own["last"])
    region_starts = np.flatnonzero(
        pair_offsets + own["first"] > np.append(-2, running_max_end[:-1]) + 1
    )

    regions = collisions.take(region_starts)
    for side in "own", "other":
        regions[side]["first"] = np.minimum.reduceat(
            collisions[side]["first"], region_starts
        )
        regions[side]["last"] = np.maximum.reduceat(
            collisions[side]["last"], region_starts
        )
    has_source = regions["has_source"]
    function_counts = np.bitwise_count(
        np.bitwise_or.reduceat(collisions["functions"], region_starts)
    )
    columns = {
        "own": _spans_to_arrow(regions["own"]),
        "other": _spans_to_arrow(regions["other"], pa.array(~has_source)),
        "hides_copies": ~has_source
        & (function_counts > config.functions - config.agreeing),
    }
    return pa.table(columns).filter(~has_source | (function_counts >= config.agreeing))


def find_colliding_regions(
    indexed: DataFrame, config: PassageSearchConfig, store: Store
) -> DataFrame:
    """Run an interval join to find ranges of start positions, ``own`` and ``other``, where enough hash functions collide.

    ``other`` is null for a hot region. Such a region has ``hides_copies`` set if too few hash functions remain to
    reach the agreement threshold.
    """
    windows_per_pass = (
        F.sum("n_words") * 2 * config.functions / (config.width + 1) / _WINDOW_PASSES
    )
    num_buckets, indexed = records.bucket_count(
        indexed, indexed.agg(windows_per_pass).first()[0]
    ), indexed.select("key", "windows")
    sample = indexed.filter(F.col("key.text_hash") % _SAMPLE_STEP == 0)
    hot_hashes = hot_keys(
        _explode_windows(sample, np.ones_like), "min_hash", num_buckets
    )

    pass_results = [
        _find_collisions_bucketed(
            indexed, pass_index, num_buckets, hot_hashes, config.crowd
        )
        for pass_index in range(_WINDOW_PASSES)
    ]
    if hot_hashes:
        windows = store(
            _explode_windows(
                indexed, lambda min_hashes: np.isin(min_hashes, hot_hashes)
            ),
            "hot-windows",
        )
        pass_results.append(
            _find_collisions_salted(windows, num_buckets, config.crowd, store)
        )
    grouped = union_all_by_name(
        store(df, "shared-windows") for df in pass_results
    ).groupBy("bucket")
    schema = f"own struct<{_SPAN_SCHEMA}>, other struct<{_SPAN_SCHEMA}>, hides_copies boolean"
    return grouped.applyInArrow(
        lambda bucket: _merge_collisions(bucket, config), schema
    )
