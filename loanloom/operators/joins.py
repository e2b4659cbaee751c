"""Joins on nullable and skewed keys."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.frames import filter_not_null
from loanloom.operators.skew import hot_keys, isin_null_safe, get_slice_count


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping only the ``left`` copy of the key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _with_salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    key: str,
    hot_values: list,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign each hot-key row one salt in ``skewed_df`` and every salt in ``replicated_df``. Other rows get salt 0.

    Hashing the partition ID spreads even identical rows. The salt does not depend on row order, so it is
    stable across task retries.
    """
    is_hot = isin_null_safe(key, hot_values)
    n_salts = get_slice_count(skewed_df)
    row_salt = F.when(
        is_hot, F.pmod(F.hash(F.spark_partition_id(), "*"), F.lit(n_salts))
    ).otherwise(0)
    all_salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(n_salts - 1))).otherwise(
        F.array(F.lit(0))
    )
    return skewed_df.withColumn(salt_col, row_salt), replicated_df.withColumn(
        salt_col, F.explode(all_salts)
    )


def _broadcast_join_hot_keys(
    left: DataFrame, right: DataFrame, key: str, how: str, hot_values: list
) -> DataFrame:
    """Broadcast the ``left`` rows whose keys are hot in ``right``, and shuffle only the remaining keys."""
    is_hot = isin_null_safe(key, hot_values)
    # Every hot key has matches, so the inner join drops no rows from ``left``.
    hot_joined = F.broadcast(left.filter(is_hot)).join(right.filter(is_hot), key)
    return (
        left.filter(~is_hot)
        .join(right.filter(~is_hot), key, how)
        .unionByName(hot_joined)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: Literal["inner", "left"],
    left_repeats: bool = False,
    left_unique: bool = False,
) -> DataFrame:
    """Return the same rows as ``left.join(right, key, how)``, spreading each hot key across many tasks.

    Adaptive query execution cannot split the right side of a left join, or a join that reuses an aggregation's
    partitioning. Here, rows whose key is hot in ``right`` are salted, and the matching ``left`` rows are
    replicated for each salt. With ``left_repeats``, keys that are hot in ``left``, including null, are salted
    the same way in the opposite direction. If there are no hot keys, this is a regular join.

    Set ``left_unique`` only if ``left`` has one row per key. It then has at most 20,000 hot-key rows regardless of
    table size, and these are broadcast instead of salted. This costs an extra scan of both sides, but hot-key
    rows in ``right`` are never shuffled, and the remaining keys reuse the partitioning of ``left``.

    Hot keys are detected eagerly, so any side that may be skewed should be a materialized table.
    """
    output_cols = [*left.columns, *[name for name in right.columns if name != key]]
    right, join_keys = filter_not_null(right, key).withColumn("_found", F.lit(True)), [
        key
    ]
    hot_left = hot_keys(left, key) if left_repeats else []
    hot_right = hot_keys(right, key)
    if hot_right and left_unique:
        return _broadcast_join_hot_keys(left, right, key, how, hot_right).select(
            *output_cols
        )
    if hot_left:
        left, right = _with_salt(left, right, key, hot_left, "_left_salt")
        join_keys.append("_left_salt")
    if hot_right:
        right, left = _with_salt(right, left, key, hot_right, "_right_salt")
        join_keys.append("_right_salt")
    # A key that is hot in ``right`` always has matches, so an unmatched replica just hit an empty salt bucket.
    is_unmatched_replica = isin_null_safe(key, hot_right) & F.col("_found").isNull()
    return (
        left.join(right, join_keys, how)
        .filter(~is_unmatched_replica)
        .select(*output_cols)
    )
