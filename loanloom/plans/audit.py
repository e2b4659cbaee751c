"""Data quality checks for the raw sources: column profiling, referential integrity and hot key detection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType, StructField

from loanloom.functions.numeric import count_non_null, is_finite, sum_or_zero
from loanloom.operators.frames import (
    explode_rows,
    union_all_by_name,
    filter_not_null,
    join_labels,
)
from loanloom.schemas import APPLICATION_SOURCE, CLIENT_ID, EXTERNAL_CREDIT_ID, LOAN_ID

# Parent table of each key. In every other source, the column is a foreign key to that table.
PARENT_TABLE_BY_KEY = {
    CLIENT_ID: APPLICATION_SOURCE,
    EXTERNAL_CREDIT_ID: "bureau",
    LOAN_ID: "previous_application",
}

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# Enough counters to keep the error in a frequent key's count below 0.1% of the row count.
_MAX_TRACKED_KEYS = 3000


def summarise_load(
    tables: Mapping[str, DataFrame], bad_line_counts: Mapping[str, int]
) -> DataFrame:
    """Report counts of rows, non-null values, distinct first-column keys and rejected lines per loaded table."""
    row_stats = union_all_by_name(
        df.select(F.lit(position), df.columns[0], count_non_null(df.columns)).toDF(
            "position", "key", "n_values"
        )
        for position, df in enumerate(tables.values())
    )
    counts = (
        row_stats.groupBy("position", "key")
        .agg(F.count("*").alias("n_rows"), F.sum("n_values").alias("n_values"))
        .groupBy("position")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_values").alias("n_values"),
            F.count("key").alias("n_keys"),
        )
    )
    summary = join_labels(
        counts,
        [(name, bad_line_counts[name]) for name in tables],
        "table_name string, n_bad bigint",
    )
    return summary.select("table_name", "n_rows", "n_values", "n_keys", "n_bad").fillna(
        0
    )


def _widest_type(field: StructField) -> str:
    """Return the type to widen ``field`` to. Integers use bigint because doubles lose precision on large IDs."""
    if isinstance(field.dataType, IntegralType):
        return "bigint"
    return "double" if isinstance(field.dataType, FractionalType) else "string"


def _profile_columns_of_type(tables: Mapping[str, DataFrame], dtype: str) -> DataFrame:
    """Profile all columns that widen to ``dtype``, unpivoting them so a single aggregation counts their values."""
    labels, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        if columns := [
            field.name for field in df.schema if _widest_type(field) == dtype
        ]:
            exploded = df.select(
                F.posexplode(F.array(*columns).cast(f"array<{dtype}>"))
            )
            unpivoted_dfs.append(
                exploded.selectExpr(f"pos + {len(labels)} AS position", "col AS value")
            )
            labels += [(table_name, column) for column in columns]
    value = (
        F.when(is_finite(F.col("value")), F.col("value"))
        if dtype == "double"
        else F.col("value")
    )
    numeric_value = (F.lit(None) if dtype == "string" else value).cast("double")
    profiles = (
        union_all_by_name(unpivoted_dfs)
        .groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(value.isNull(), F.col("count"))).alias("n_missing"),
            F.count(value).alias("n_distinct"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
    return join_labels(profiles, labels, "table_name string, column_name string")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, missing and exact distinct counts plus min and max for every column, reading each once."""
    dtypes = sorted(
        {_widest_type(field) for df in tables.values() for field in df.schema}
    )
    profiles = union_all_by_name(
        _profile_columns_of_type(tables, dtype) for dtype in dtypes
    )
    return profiles.fillna(0, ["n_rows", "n_missing", "n_distinct"])


def _audit_foreign_key(
    sources: Mapping[str, DataFrame], key: str, parent: str
) -> DataFrame:
    """Check all references to ``parent`` in a single aggregation by key, avoiding join skew from hot or null keys."""
    tables_with_key = [name for name, df in sources.items() if key in df.columns]
    keys = union_all_by_name(
        sources[name].select(key, F.lit(position).alias("holder"))
        for position, name in enumerate(tables_with_key)
    )
    rows_per_key = keys.groupBy(key).agg(
        *[
            F.count_if(F.col("holder") == position).alias(name)
            for position, name in enumerate(tables_with_key)
        ]
    )
    is_orphan = F.col(key).isNotNull() & (F.col(parent) == 0)
    return rows_per_key.select(
        explode_rows(
            {
                "child_table": child,
                "key_column": key,
                "parent_table": parent,
                "n_rows": sum_or_zero(child),
                "n_null_key": sum_or_zero(F.when(F.col(key).isNull(), F.col(child))),
                "n_orphan_rows": sum_or_zero(F.when(is_orphan, F.col(child))),
                "n_orphan_keys": F.count_if(is_orphan & (F.col(child) > 0)),
            }
            for child in tables_with_key
            if child != parent
        )
    )


def find_orphan_keys(sources: Mapping[str, DataFrame]) -> DataFrame:
    """For each foreign key, count the rows whose key is null or missing from the parent table."""
    return union_all_by_name(
        _audit_foreign_key(sources, key, parent)
        for key, parent in PARENT_TABLE_BY_KEY.items()
    )


def estimate_distinct_keys(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct clients, loans and external credits per source. Only HLL sketches are shuffled."""
    return union_all_by_name(
        df.select(
            explode_rows(
                {
                    "table_name": name,
                    "key_column": key,
                    "n_filled": F.count(key),
                    "approx_keys": F.hll_sketch_estimate(
                        F.hll_sketch_agg(key, _DISTINCT_SKETCH_BITS)
                    ),
                }
                for key in PARENT_TABLE_BY_KEY
                if key in df.columns
            )
        )
        for name, df in sources.items()
    )


def find_hot_client_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find clients with roughly 1% or more of a table's rows, such as pooled accounts and faulty IDs.

    A frequent-items sketch finds them in one pass without shuffling the keys. The threshold is 0.75%
    so that sketch error cannot exclude a client whose true share is 1%.
    """
    threshold = 0.0075
    top_keys = F.call_function(
        "approx_top_k",
        F.col(CLIENT_ID),
        F.lit(int(2 / threshold)),
        F.lit(_MAX_TRACKED_KEYS),
    )
    return union_all_by_name(
        filter_not_null(df, CLIENT_ID)
        .agg(top_keys.alias("top"), F.count("*").alias("n_table_rows"))
        .select(
            F.lit(name).alias("table_name"),
            F.inline("top").alias(CLIENT_ID, "approx_rows"),
            "n_table_rows",
        )
        .filter(F.col("approx_rows") >= F.col("n_table_rows") * threshold)
        for name, df in tables.items()
    )
