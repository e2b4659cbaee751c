"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the ``keys`` and ``order_by`` columns of the first row per key. Nulls sort first and NaN last.

    Partial aggregation means each task shuffles at most one row per key.
    """
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like ``first_per_key``, but return the last row in sort order."""
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def flag_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], flag_col: str
) -> DataFrame:
    """Keep all rows, and set ``flag_col`` on exactly one copy of the row that ``first_per_key`` selects.

    Rows are ranked within each input partition, then only the top row of each is ranked globally. A window
    therefore holds at most one input partition, or one row per input partition.
    """
    is_first = (
        F.row_number().over(Window.partitionBy(*keys, "_heat").orderBy(*order_by)) == 1
    )
    return (
        df.withColumn("_heat", F.spark_partition_id())
        .withColumn("_heat", F.when(~is_first, F.col("_heat")))
        .withColumn(flag_col, F.col("_heat").isNull() & is_first)
        .drop("_heat")
    )
