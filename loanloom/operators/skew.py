"""Detection and handling of hot keys: keys with enough rows to cause a straggler task that delays its stage."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A task easily handles a key with up to this many rows, so it is not considered hot even in a small table.
HARMLESS_ROWS = 10_000
# A task that runs several aggregations and windows uses about 1 KB of memory per row.
ROWS_PER_TASK = 250_000
_SLICES_PER_PARTITION = 4
_MAX_SLICES = 20_000
# Expected number of sampled rows for the smallest hot key, and number of keys a sketch reports per slice.
_SAMPLES_PER_HOT_KEY = 400
_SKETCH_SLACK = 4


def get_slice_count(df: DataFrame, min_partitions: int = 1) -> int:
    """Return the number of equal slices to split a table into so that each shuffle partition gets a few."""
    n_partitions = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), min_partitions
    )
    return min(n_partitions * _SLICES_PER_PARTITION, _MAX_SLICES)


def hot_keys(df: DataFrame, key: str, min_partitions: int = 1) -> list:
    """Return the values of ``key``, including null, that account for more than about one slice of the rows.

    This triggers a job that scans only the key column. Each task summarises a sample of its keys in a frequent-items
    sketch, so the raw keys are not shuffled. At most one key per slice is collected, regardless of table size.
    """
    n_slices = get_slice_count(df, min_partitions)
    sample_rate = min(_SAMPLES_PER_HOT_KEY / max(HARMLESS_ROWS, 1), 1.0)
    sketch = F.expr(
        f"approx_top_k(key, {n_slices * _SKETCH_SLACK}, {n_slices * _SKETCH_SLACK**2})"
    )
    total_entry = F.struct(F.lit(None).alias("item"), F.count("*").alias("count"))
    counts = (
        df.select(F.col(key).alias("key"))
        .sample(sample_rate, seed=0)
        .groupBy(F.spark_partition_id())
        .agg(F.concat(F.array(total_entry), sketch).alias("counts"))
        .select(F.posexplode("counts"))
        .groupBy((F.col("pos") == 0).alias("is_total"), "col.item")
        .agg((F.sum("col.count") / sample_rate).alias("rows"))
        .orderBy(F.desc("is_total"), F.desc("rows"))
        .take(n_slices + 1)
    )
    return [
        row.item
        for row in counts[1:]
        if row.rows > max(counts[0].rows / n_slices, HARMLESS_ROWS)
    ]


def isin_null_safe(key: str, values: Sequence) -> Column:
    """Like ``isin``, but treat null as a regular value."""
    non_null_values = [value for value in values if value is not None]
    if None in values:
        return F.col(key).isNull() | F.col(key).isin(non_null_values)
    return F.col(key).isNotNull() & F.col(key).isin(non_null_values)


def apply_with_single_shuffle(
    df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the same rows as ``transform(df)``, shuffling non-hot keys only once.

    Every aggregation and window in ``transform`` must include ``key`` in its grouping columns. By default each
    step shuffles by its own columns, which spreads hot keys but reshuffles all rows repeatedly. Only hot keys
    take that path here; all other rows are repartitioned by ``key`` once.

    Rows are counted eagerly so that the partition count scales with them. Spark would size partitions by compressed
    shuffle bytes, which greatly understate memory use, and would never exceed its configured partition count.
    """
    n_partitions = math.ceil(df.count() / ROWS_PER_TASK)
    hot_values = hot_keys(df, key, n_partitions)

    def repartition_by_key(input_df: DataFrame) -> DataFrame:
        if n_partitions <= 1:
            return input_df.repartition(key)
        return input_df.repartition(
            max(n_partitions, df.sparkSession.sparkContext.defaultParallelism), key
        )

    if not hot_values:
        return transform(repartition_by_key(df))
    is_hot = isin_null_safe(key, hot_values)
    return transform(repartition_by_key(df.filter(~is_hot))).unionByName(
        transform(df.filter(is_hot))
    )
