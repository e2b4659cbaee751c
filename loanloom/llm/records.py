"""Pack small fixed-width records into binary values so that Spark shuffles one row per bucket, not per record."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

PACKED_SCHEMA = "bucket bigint, records binary"
# Spark and NumPy types for ``documents.document_key``.
KEY_TYPE = "struct<doc_id bigint, text_hash bigint>"
KEY_DTYPE = np.dtype([("has_id", "?"), ("doc_id", "i8"), ("text_hash", "i8")])

_RECORDS_PER_BUCKET = 1 << 19
_BUCKETS_PER_CORE = 4


def bucket_count(df: DataFrame, num_records: float | None) -> int:
    """Return a bucket count high enough that each bucket fits in a task and every core gets several."""
    min_buckets = _BUCKETS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    return max(int(num_records or 0) // _RECORDS_PER_BUCKET + 1, min_buckets)


def as_records(dtype: np.dtype, *fields) -> np.ndarray:
    """Build a structured array from ``fields``. The first must be an array; the others may be scalars."""
    records = np.empty(len(fields[0]), dtype)
    for name, field in zip(dtype.names, fields, strict=True):
        records[name] = field
    return records


def keys_from_arrow(keys: pa.StructArray) -> np.ndarray:
    ids, text_hashes = keys.flatten()
    return as_records(
        KEY_DTYPE,
        np.asarray(ids.is_valid()),
        ids.fill_null(0).to_numpy(),
        text_hashes.to_numpy(),
    )


def keys_to_arrow(keys: np.ndarray) -> pa.StructArray:
    ids = pa.array(keys["doc_id"].copy(), mask=~keys["has_id"])
    return pa.StructArray.from_arrays(
        [ids, keys["text_hash"].copy()], ["doc_id", "text_hash"]
    )


def lexsort_keys(keys: np.ndarray) -> list[np.ndarray]:
    """Return the ``np.lexsort`` sort keys that reproduce Spark's ordering of document keys."""
    return [keys[name] for name in reversed(KEY_DTYPE.names)]


def serialize_records(records: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Split ``records`` at the indices in ``starts`` and serialize each slice as one binary value."""
    offsets = pa.array(np.append(starts, len(records)) * records.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(starts), [None, offsets.buffers()[1], pa.py_buffer(records)]
    )


def pack_by_bucket(records: np.ndarray, buckets: np.ndarray) -> pa.Table:
    """Pack ``records`` into one row per non-empty bucket."""
    order = np.argsort(buckets)
    starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    bucket_ids = buckets[order[starts]].astype(np.int64)
    return pa.table(
        {
            "bucket": bucket_ids,
            "records": serialize_records(records.take(order), starts),
        }
    )


def unpack_records(blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)


def map_with_global_lookup(
    regions: DataFrame,
    dtype: np.dtype,
    build_requests: Callable[[pa.Table, int], np.ndarray],
    resolve_requests: Callable[[np.ndarray], np.ndarray],
    finalize: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Map each partition of the materialized ``regions`` using a table-wide lookup of the hashes it contains.

    ``build_requests`` emits at most one record per ``hash`` in a partition, with the partition id in ``part``, so
    frequent hashes cause no skew. ``resolve_requests`` receives all records for a hash together, and the records
    it returns are passed to ``finalize`` along with their partition.
    """
    num_buckets = bucket_count(regions, regions.agg(F.sum("n_words")).first()[0])

    def emit_requests(partition: pa.Table) -> pa.Table:
        records = build_requests(partition, partition["bucket"][0].as_py())
        return pack_by_bucket(records, records["hash"] % num_buckets)

    def emit_responses(bucket: pa.Table) -> pa.Table:
        records = resolve_requests(unpack_records(bucket["records"], dtype))
        return pack_by_bucket(records, records["part"])

    def finalize_partition(partition: pa.Table, responses: pa.Table) -> pa.Table:
        return finalize(partition, unpack_records(responses["records"], dtype))

    def group_regions() -> GroupedData:
        return (
            regions.toDF(*regions.columns)
            .withColumn("bucket", F.pmod(F.xxhash64("span"), num_buckets))
            .groupBy("bucket")
        )

    responses = (
        group_regions()
        .applyInArrow(emit_requests, PACKED_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(emit_responses, PACKED_SCHEMA)
        .groupBy("bucket")
    )
    return group_regions().cogroup(responses).applyInArrow(finalize_partition, schema)
