"""Partition documents into shards of roughly equal byte size, clustered by metadata to enable data skipping.

Shards are the leaves of a k-d tree. All nodes of a level are split at once, each at the weighted median of its
widest dimension. Exact medians are found by refining histograms, without sorting or shuffling the rows.
Only a few values per node are collected and broadcast, and ``MAX_SHARDS`` bounds the number of nodes.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from loanloom.functions.numeric import is_finite
from loanloom.llm.documents import document_key, wrap_documents
from loanloom.operators.frames import create_literal_df
from loanloom.operators.joins import salted_join
from loanloom.operators.ordering import with_row_number
from loanloom.schemas import quoted
from loanloom.sources.workspace import materialize

MAX_SHARDS = 1_000_000
RECORD_OVERHEAD_BYTES = 16

# Identical texts are co-located as long as they take up no more than this fraction of a shard.
_MAX_GROUP_FRACTION = 0.01
_NUM_BUCKETS = 4096
# A position along an axis stores the value in the high bits and a tie-breaking hash in the low bits.
_VALUE_BITS, _TIE_BITS = 30, 32
_MIXING_STEPS = 1 << 20


def _to_coordinate(docs: DataFrame, col_name: str) -> Column:
    """Map a column to a coordinate, halved so differences cannot overflow. Only numbers and times keep their order.

    Values of other types are hashed.
    """
    value = F.col(quoted(col_name))
    data_type = docs.schema[col_name].dataType
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        value = value.cast("timestamp")
    elif not isinstance(data_type, NumericType):
        value = F.xxhash64(value)
    return F.when(is_finite(value.cast("double")), value.cast("double") / 2)


def _broadcast_join_nodes(
    points: DataFrame, node_rows: list[tuple], schema: str, how: str
) -> DataFrame:
    return points.join(
        F.broadcast(
            create_literal_df(points.sparkSession, node_rows, f"shard int, {schema}")
        ),
        "shard",
        how,
    )


def _build_points(metadata: DataFrame, max_group_bytes: float) -> DataFrame:
    """Give identical texts the same coordinates and, unless they exceed ``max_group_bytes``, the same tie-breaker."""
    groups = metadata.groupBy("text_hash").agg(
        F.min("at").alias("at"), F.sum("size").alias("bytes")
    )
    tie_breaker = F.xxhash64(
        "text_hash", F.when(F.col("bytes") > max_group_bytes, F.col("doc_id"))
    )
    points = salted_join(
        materialize(groups, "equal-texts"), metadata.drop("at"), "text_hash", "inner"
    )
    return points.withColumns(
        {"tie": F.pmod(tie_breaker, F.lit(1 << _TIE_BITS)), "shard": F.lit(0)}
    ).drop("bytes")


def _compute_bounding_boxes(points: DataFrame, num_axes: int) -> list[Row]:
    """Collect each node's total ``bytes`` and per-axis ``lows`` and ``widths``, keyed by its first ``shard``."""
    coordinates = [F.col("at")[axis] for axis in range(num_axes)]
    lows = F.array(*[F.min(value) for value in coordinates]).alias("lows")
    widths = F.array(
        *[F.zeroifnull(F.max(value) - F.min(value)) for value in coordinates]
    ).alias("widths")
    return (
        points.groupBy("shard")
        .agg(F.sum("size").alias("bytes"), lows, widths)
        .collect()
    )


def _project_onto_widest_axes(
    points: DataFrame, boxes: list[Row], root_box: Row
) -> DataFrame:
    """Add each point's ``position`` along the axis where its node is widest relative to ``root_box``."""
    split_axes = []
    for box in boxes:
        relative_widths = [
            width / (root_width or 1)
            for width, root_width in zip(box.widths, root_box.widths)
        ]
        axis = relative_widths.index(max(relative_widths))
        split_axes.append((box.shard, axis, box.lows[axis], box.widths[axis]))
    normalized = F.zeroifnull(
        F.try_divide(F.get("at", F.col("axis")) - F.col("low"), F.col("width"))
    )
    position = F.shiftleft(F.floor(normalized * (1 << _VALUE_BITS)), _TIE_BITS) + F.col(
        "tie"
    )
    with_axes = _broadcast_join_nodes(
        points, split_axes, "axis int, low double, width double", "left"
    )
    return with_axes.select(*points.columns, position.alias("position"))


def _compute_weighted_medians(
    points: DataFrame, target_left_bytes: dict[int, float]
) -> dict[int, int]:
    """Find each node's split position such that the bytes below it are closest to its ``target_left_bytes``."""
    search_ranges = [
        (node, 0, 2**63 - 1, target) for node, target in target_left_bytes.items()
    ]
    splits = {}
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("shard").orderBy("low")
    ) - F.col("bytes")
    while search_ranges:
        median_buckets = (
            _broadcast_join_nodes(
                points, search_ranges, "low bigint, high bigint, need double", "inner"
            )
            .filter("position BETWEEN low AND high")
            .groupBy(
                "shard",
                "need",
                F.expr(f"(position - low) div ((high - low) div {_NUM_BUCKETS} + 1)"),
            )
            .agg(
                F.min("position").alias("low"),
                F.max("position").alias("high"),
                F.sum("size").alias("bytes"),
            )
            .select(
                "shard",
                "low",
                "high",
                (F.col("need") - preceding_bytes).alias("need"),
                "bytes",
            )
            .filter("need > 0 AND need <= bytes")
            .collect()
        )
        splits |= {
            bucket.shard: bucket.low + (2 * bucket.need >= bucket.bytes)
            for bucket in median_buckets
        }
        search_ranges = [
            bucket[:4] for bucket in median_buckets if bucket.low < bucket.high
        ]
    return splits


def _assign_shards(points: DataFrame, num_axes: int, shards: int) -> DataFrame:
    """Assign each point the ``shard`` of its leaf. Nodes with an odd leaf count are split proportionally."""
    leaf_counts, root_box = {0: shards}, None
    while boxes := [
        box
        for box in _compute_bounding_boxes(points, num_axes)
        if leaf_counts[box.shard] > 1
    ]:
        root_box = root_box or boxes[0]
        projected = materialize(
            _project_onto_widest_axes(points, boxes, root_box), "tree-level"
        )
        left_counts = {box.shard: leaf_counts[box.shard] // 2 for box in boxes}
        splits = _compute_weighted_medians(
            projected,
            {
                box.shard: box.bytes * left_counts[box.shard] / leaf_counts[box.shard]
                for box in boxes
            },
        )
        for node, count in left_counts.items():
            leaf_counts[node], leaf_counts[node + count] = (
                count,
                leaf_counts[node] - count,
            )
        shard_offset = F.when(
            F.col("position") >= F.col("cut"), F.col("step")
        ).otherwise(0)
        with_splits = _broadcast_join_nodes(
            projected,
            [(node, splits[node], left_counts[node]) for node in left_counts],
            "cut bigint, step int",
            "left",
        )
        points = with_splits.withColumn("shard", F.col("shard") + shard_offset).select(
            *points.columns
        )
    return points


def build_shard_manifest(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 1 << 30,
    shards: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``size``, ``text_crc32``, and zero-based ``shard`` and ``slot``.

    The tree is split until its leaves are down to ``target_bytes``, or into exactly ``shards`` leaves. A row's size
    is the UTF-8 byte length of its text (0 for null) plus 16. Each split is off by at most half a row or half a
    group of identical texts, so shards are empty only if there are fewer rows than shards or rows exceed a shard.

    ``dimensions`` lists the metadata columns. Null and non-finite numbers are treated as the minimum, and ties are
    broken by hash, so a hot source is spread over several shards. Identical texts share a shard unless they total
    more than 1% of one; duplicate rows with the same id always do. Slots order the rows of a shard by hash.
    """
    if not dimensions:
        raise ValueError("name at least one metadata dimension")
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    keyed_metadata = docs.select(
        document_key(),
        (F.octet_length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_bytes).alias("text_crc32"),
        F.array(*[_to_coordinate(docs, name) for name in dimensions]).alias("at"),
    )
    metadata = materialize(
        keyed_metadata.select("key.*", "size", "text_crc32", "at"), "metadata"
    )
    total_bytes = metadata.agg(F.sum("size")).first()[0] or 1
    shards = math.ceil(total_bytes / target_bytes) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(
            f"{shards} shards were asked for, but there can be 1 to {MAX_SHARDS}"
        )

    root_points = materialize(
        _build_points(metadata, _MAX_GROUP_FRACTION * total_bytes / shards), "tree-root"
    )
    points = _assign_shards(root_points, len(dimensions), shards)
    sort_hash = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(_MIXING_STEPS))
    assigned = points.select(
        "doc_id", "text_hash", "size", "text_crc32", "shard", sort_hash.alias("mix")
    )
    return with_row_number(
        assigned, ["mix", "doc_id", "text_hash"], "slot", ["shard"]
    ).select(
        "doc_id",
        "text_hash",
        "size",
        "text_crc32",
        "shard",
        (F.col("slot") - 1).alias("slot"),
    )


def write_shards(docs: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write one Parquet file per shard to the new directory ``path``, with rows as ``doc`` structs in slot order."""
    assignments = manifest.groupBy(
        F.struct("doc_id", "text_hash").alias("key"), "shard"
    ).agg(F.min("slot").alias("slot"))
    sorted_docs = (
        wrap_documents(docs)
        .join(assignments, "key")
        .repartition("shard")
        .sortWithinPartitions("shard", "slot")
    )
    sorted_docs.select("shard", "doc").write.partitionBy("shard").parquet(path)
