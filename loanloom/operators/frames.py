"""Helpers to create, union, reshape and filter DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loanloom.schemas import quoted


def union_all_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so Spark knows its size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def join_labels(
    metrics_df: DataFrame, labels: Sequence[tuple], schema: str
) -> DataFrame:
    """Left join ``labels`` to ``metrics_df``, matching each label's index to the ``position`` column.

    This lets aggregations group by a small integer, while empty groups still appear with null metrics.
    """
    indexed_labels = [(position, *label) for position, label in enumerate(labels)]
    labels_df = create_literal_df(
        metrics_df.sparkSession, indexed_labels, f"position int, {schema}"
    )
    return labels_df.join(metrics_df, "position", "left").drop("position")


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Return an expression that explodes each input row into one row per mapping of names to columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return F.inline(F.array(*structs))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.where(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))
