"""Exact running totals, ranks and row numbers that never sort a whole group in one task.

The sort key range is split into nested buckets. A row's prefix sum is its prefix sum within the finest
bucket, plus the totals of the preceding buckets at each coarser level. Every level uses a window of
bounded size, because a 64-bit key limits the number of sub-buckets per bucket. Bucket boundaries do not
depend on the data, so they need no sampling and are stable across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from loanloom.operators.joins import join_null_safe
from loanloom.schemas import quoted

# Number of low bits dropped from the sort key at each bucket level, coarsest first. This limits each window
# to about four million rows.
_INTEGER_LEVELS = (46, 28, 10)
_DOUBLE_LEVELS = (22, 0)
_POSITIONS_PER_LOG_UNIT = float(2**32)
# Bounds on the natural logarithm of any positive finite double.
_LEAST_LOG, _GREATEST_LOG = -746.0, 710.0

_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def _double_to_sort_key(value: Column) -> Column:
    """Map ``value`` to a monotonically non-decreasing integer sort key, preserving nulls."""
    magnitude = F.least(F.log(F.abs(value)), F.lit(_GREATEST_LOG)) - _LEAST_LOG
    quantised = F.floor(magnitude * _POSITIONS_PER_LOG_UNIT)
    return F.when(value > 0, quantised).when(value < 0, -quantised).when(value == 0, 0)


def _exclusive_prefix_sums(weight_cols: Sequence[str], window: str) -> list[str]:
    return [
        f"sum({name}) OVER ({window} {_RUNNING_FRAME}) - {name} AS {name}_before"
        for name in weight_cols
    ]


def _window_spec_sql(partition_by: Sequence[str], order_by: Sequence[str]) -> str:
    partition_clause = (
        f"PARTITION BY {', '.join(map(quoted, partition_by))}" if partition_by else ""
    )
    return f"{partition_clause} ORDER BY {', '.join(order_by)}"


def _compute_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    bucket_cols: Sequence[str],
    order_by: Sequence[str],
    weight_cols: Sequence[str],
    direction: str,
) -> DataFrame:
    """Compute running totals over groups split by nested ``bucket_cols``, coarsest first.

    ``direction`` is ASC or DESC. Each bucket's starting offset is computed recursively at the next coarser
    level and added as the first row of the bucket's window, which avoids a join.
    """
    sort_exprs = [f"{quoted(name)} {direction}" for name in order_by]
    if not bucket_cols:
        group_window = _window_spec_sql(group_by, sort_exprs)
        totals = [
            f"sum({name}) OVER ({group_window} {_UNBOUNDED_FRAME}) AS {name}_total"
            for name in weight_cols
        ]
        return df.selectExpr(
            "*", *_exclusive_prefix_sums(weight_cols, group_window), *totals
        )

    bucket_sums = df.groupBy(*group_by, *bucket_cols).agg(
        *[F.sum(name).alias(name) for name in weight_cols]
    )
    offsets = _compute_running_totals(
        bucket_sums,
        group_by,
        bucket_cols[:-1],
        bucket_cols[-1:],
        weight_cols,
        direction,
    ).selectExpr(
        *map(quoted, group_by),
        *bucket_cols,
        "true AS _opens",
        *[f"{name}_before AS {name}" for name in weight_cols],
        *[f"{name}_total" for name in weight_cols],
    )
    bucket_window = _window_spec_sql(
        [*group_by, *bucket_cols], ["_opens NULLS LAST", *sort_exprs]
    )
    totals = [
        f"first({name}_total) OVER ({bucket_window} {_RUNNING_FRAME}) AS {name}_total"
        for name in weight_cols
    ]
    return (
        df.unionByName(offsets, allowMissingColumns=True)
        .selectExpr(
            *map(quoted, df.columns),
            "_opens",
            *_exclusive_prefix_sums(weight_cols, bucket_window),
            *totals,
        )
        .filter("_opens IS NULL")
        .drop("_opens")
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    weight_cols: Sequence[str],
    group_by: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Add ``<weight>_before`` (sum over the group's preceding rows) and ``<weight>_total`` (sum over the group).

    Rows are sorted by ``order_by``, with null as the smallest value. The first sort column must be numeric. Rows
    that tie on it go to the same task, so pre-aggregate equal values if there may be many.
    Weight columns must hold non-null integers and have names that need no quoting.
    """
    if isinstance(df.schema[order_by[0]].dataType, IntegralType):
        sort_key, levels = F.col(order_by[0]).cast("bigint"), _INTEGER_LEVELS
    else:
        sort_key, levels = _double_to_sort_key(F.col(order_by[0])), _DOUBLE_LEVELS
    buckets = {f"_part_{bits}": F.shiftright(sort_key, bits) for bits in levels}
    direction = "DESC" if descending else "ASC"
    return _compute_running_totals(
        df.withColumns(buckets),
        group_by,
        list(buckets),
        order_by,
        weight_cols,
        direction,
    ).drop(*buckets)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group by ascending ``order_by``. See ``with_running_totals`` for constraints."""
    totals_df = with_running_totals(
        df.withColumn("_n", F.lit(1)), order_by, ["_n"], group_by
    )
    return totals_df.select(*df.columns, (F.col("_n_before") + 1).alias(output_col))


def with_descending_rank(
    df: DataFrame,
    value_col: str,
    group_by: Sequence[str],
    rank_col: str,
    among: DataFrame | None = None,
) -> DataFrame:
    """Add the rank by descending ``value_col`` within each group. As in SQL ``RANK``, ties leave gaps.

    ``among`` is the population to rank against; it must contain the rows of ``df`` and defaults to ``df``. Ranks are
    computed per distinct value and joined back. Neither side of that join reuses an existing partitioning, so
    adaptive query execution can broadcast a small rank table or split a skewed partition.
    """
    counts = (
        (df if among is None else among)
        .groupBy(*group_by, value_col)
        .agg(F.count("*").alias("_n"))
    )
    totals_df = with_running_totals(
        counts, [value_col], ["_n"], group_by, descending=True
    )
    return join_null_safe(
        df,
        totals_df.select(
            *group_by, value_col, (F.col("_n_before") + 1).alias(rank_col)
        ),
        [*group_by, value_col],
    )


def filter_top_ranked(
    df: DataFrame, value_col: str, group_by: Sequence[str], rank_col: str, max_rank: int
) -> DataFrame:
    """Return the rows that ``with_descending_rank`` ranks ``max_rank`` or better, including all ties.

    Each task shuffles only its top ``max_rank`` rows per group. Tied rows are then recovered with a join,
    so they never end up in a single window.
    """
    top_ranks = (
        df.select(
            *group_by,
            value_col,
            F.row_number()
            .over(Window.partitionBy(*group_by).orderBy(F.desc(value_col)))
            .alias(rank_col),
        )
        .filter(F.col(rank_col) <= max_rank)
        .groupBy(*group_by, value_col)
        .agg(F.min(rank_col).alias(rank_col))
    )
    return join_null_safe(df, top_ranks, [*group_by, value_col])
