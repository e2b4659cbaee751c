"""Validation, parsing and type inference for raw CSV lines.

Input rows have the columns ``source_name``, ``file_name``, ``line_no`` and ``line_text``. Line 1 of a file is
its header. Multiline fields are not supported.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.functions import csv_fields
from loanloom.functions.csv_fields import FIELD_TYPES
from loanloom.operators.frames import create_literal_df
from loanloom.schemas import SOURCES


def is_data_line() -> Column:
    """Return whether a line is neither a header nor empty."""
    return (F.col("line_no") != 1) & (F.col("line_text") != "")


def _filter_data_lines(lines: DataFrame, sources: Mapping[str, object]) -> DataFrame:
    return lines.filter(F.col("source_name").isin(*sources) & is_data_line())


def _case_by_source(
    sources: Mapping[str, object], build_expr: Callable[..., Column]
) -> Column:
    source = F.col("source_name")
    return F.coalesce(
        *[F.when(source == name, build_expr(spec)) for name, spec in sources.items()]
    )


def schema_error(schemas: Mapping[str, StructType]) -> Column:
    """Return the reason a line fails validation against its source's schema, or null if it is valid."""
    text = F.col("line_text")
    passes_fast_path = _case_by_source(
        schemas, lambda schema: csv_fields.passes_fast_validation(text, schema)
    )
    return F.when(
        ~passes_fast_path,
        csv_fields.classify_line_error(
            text, _case_by_source(schemas, csv_fields.declared_types)
        ),
    )


def validate_lines(
    lines: DataFrame, schemas: Mapping[str, StructType] = SOURCES
) -> DataFrame:
    """Validate data lines against ``schemas``, adding a ``reason`` column that is null for valid lines.

    Headers, empty lines and lines from other sources are dropped. A header repeated later in a file is invalid.
    """
    return _filter_data_lines(lines, schemas).withColumn(
        "reason", schema_error(schemas)
    )


def build_file_report(
    lines: DataFrame, schemas: Mapping[str, StructType] = SOURCES
) -> DataFrame:
    """Report each file's valid and invalid line counts and whether it has the expected header."""
    is_header = _case_by_source(
        schemas, lambda schema: csv_fields.is_header(F.col("line_text"), schema)
    )
    reason = F.col("reason")
    n_data_lines = F.count_if(is_data_line())
    return (
        lines.filter(F.col("source_name").isin(*schemas))
        .withColumn("reason", F.when(is_data_line(), schema_error(schemas)))
        .groupBy("source_name", "file_name")
        .agg(
            F.bool_or((F.col("line_no") == 1) & is_header).alias("has_header"),
            (n_data_lines - F.count(reason)).alias("n_good"),
            F.count_if(reason == "shape").alias("n_bad_shape"),
            F.count_if(reason == "value").alias("n_bad_value"),
            F.min(F.when(reason.isNotNull(), F.col("line_no"))).alias("first_bad_line"),
            F.try_divide(F.count(reason), n_data_lines).alias("bad_share"),
        )
    )


def bad_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines rejected by ``validate_lines``. Each input split has few, so rebalance to avoid small files."""
    return validated_lines.filter(F.col("reason").isNotNull()).hint("rebalance")


def parse_valid_lines(
    validated_lines: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse one source's valid lines, returning the ``keep`` columns followed by the typed fields."""
    fields = csv_fields.split_fields(F.col("line_text")).alias("_fields")
    valid_rows = validated_lines.filter(F.col("reason").isNull()).select(*keep, fields)
    return valid_rows.selectExpr(
        *keep, *csv_fields.build_cast_expressions("_fields", schema)
    )


def infer_column_types(
    lines: DataFrame, headers: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Infer each source column's narrowest type for all values (``strict_type``) and for 99% (``likely_type``).

    ``headers`` maps each source to its column names. Lines with a different field count cannot be aligned
    to columns and are skipped, as are repeated headers.
    """
    text = F.col("line_text")
    fields = F.col("fields")
    column_names = F.col("names")
    is_usable = (F.size(fields) == F.size(column_names)) & (fields != column_names)
    type_counts = (
        _filter_data_lines(lines, headers)
        .filter(csv_fields.is_well_formed(text))
        .withColumns(
            {
                "fields": csv_fields.split_fields(text),
                "names": _case_by_source(headers, lambda header: F.lit(list(header))),
            }
        )
        .select(
            "source_name",
            F.posexplode(F.when(is_usable, fields)).alias("position", "field"),
        )
        .withColumn("narrowest", csv_fields.infer_type_index(F.col("field")))
        .groupBy("source_name", "position")
        .agg(
            *[
                F.count_if(F.col("narrowest") <= type_index).alias(name)
                for type_index, name in enumerate(FIELD_TYPES)
            ]
        )
    )
    all_columns = create_literal_df(
        lines.sparkSession,
        [
            (source, *column)
            for source, header in headers.items()
            for column in enumerate(header)
        ],
        "source_name string, position int, column_name string",
    )
    n_filled = F.col("string")

    def find_narrowest_type(min_percent: int) -> Column:
        candidates = [
            F.when(
                (F.col(name) * 100 >= n_filled * min_percent)
                & ((n_filled > 0) | F.lit(name == "string")),
                F.struct(F.lit(name).alias("name"), F.col(name).alias("n_fitting")),
            )
            for name in FIELD_TYPES
        ]
        return F.coalesce(*candidates)

    strict_type = find_narrowest_type(100)
    likely_type = find_narrowest_type(99)
    return (
        all_columns.join(type_counts, ["source_name", "position"], "left")
        .fillna(0, list(FIELD_TYPES))
        .select(
            "source_name",
            "column_name",
            n_filled.alias("n_filled"),
            strict_type["name"].alias("strict_type"),
            likely_type["name"].alias("likely_type"),
            (n_filled - likely_type["n_fitting"]).alias("n_misfits"),
        )
    )
