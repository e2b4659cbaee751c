"""Strict validation and parsing of CSV lines.

A field is either free of commas and double quotes, or enclosed in double quotes with inner quotes doubled.
Spark's CSV reader repairs stray quotes and accepts numbers such as ``NaN`` or ``1d``, which would let
malformed lines into the lake, so lines are validated with regexes instead. Quantifiers are
possessive, so matching takes linear time and constant stack space regardless of field length.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.functions.numeric import is_finite
from loanloom.schemas import quoted

# Ordered from narrowest to widest: a field that fits one type also fits the later ones.
FIELD_TYPES = ("int", "bigint", "double", "string")

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_FIELD_PATTERN = r'[^,"]*+'
_FIELD_PATTERN = rf'(?>"{_QUOTED_CONTENT_PATTERN}"|{_UNQUOTED_FIELD_PATTERN})'
_FIELD_CAPTURE_PATTERN = (
    rf'"?+((?<="){_QUOTED_CONTENT_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"?+,'
)
_INTEGER_PATTERN = r"[+-]?+[0-9]++"
_FLOAT_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]++)?+(?:[eE]{_INTEGER_PATTERN})?+"

# Numbers with too few digits to overflow their type.
_SHORT_NUMBER_PATTERNS = {
    "int": r"[+-]?+[0-9]{1,9}+",
    "bigint": r"[+-]?+[0-9]{1,18}+",
    "double": r"[+-]?+[0-9]{1,99}+(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]{1,2}+)?+",
}
_SHORT_DECIMAL_PATTERN = r"[+-]?+[0-9]{1,99}+\.[0-9]++"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def is_well_formed(line: Column) -> Column:
    """Check whether the line is syntactically valid CSV, regardless of field count."""
    return _full_match(line, rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+")


def is_header(line: Column, schema: StructType) -> Column:
    """Check whether the line lists the columns of ``schema`` in order, ignoring case and enclosing quotes."""
    return _full_match(
        line,
        "(?i)"
        + ",".join(f'(?:{name}|"{name}")' for name in map(re.escape, schema.names)),
    )


def split_fields(line: Column) -> Column:
    """Split a well-formed line into fields and strip the enclosing quotes. Inner quotes remain doubled."""
    extracted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CAPTURE_PATTERN), 1
    )
    return F.when(line.contains('"'), extracted_fields).otherwise(F.split(line, ","))


def is_number(field: Column) -> Column:
    """Check whether the field parses as a finite number."""
    return _full_match(field, _FLOAT_PATTERN) & is_finite(field.try_cast("double"))


def infer_type_index(field: Column) -> Column:
    """Return the ``FIELD_TYPES`` index of the narrowest matching type, or null for an empty or null field.

    Short numbers are classified by regex alone. Only long numbers and those with an exponent need a cast.
    """
    is_integer = _full_match(field, _INTEGER_PATTERN)
    return (
        F.when(field.isNull() | (field == ""), None)
        .when(
            _full_match(field, _SHORT_NUMBER_PATTERNS["int"]), FIELD_TYPES.index("int")
        )
        .when(_full_match(field, _SHORT_DECIMAL_PATTERN), FIELD_TYPES.index("double"))
        .when(~_full_match(field, _FLOAT_PATTERN), FIELD_TYPES.index("string"))
        .when(
            is_integer & field.cast("double").between(-(2**31), 2**31 - 1),
            FIELD_TYPES.index("int"),
        )
        .when(
            is_integer & field.try_cast("bigint").isNotNull(),
            FIELD_TYPES.index("bigint"),
        )
        .when(F.abs(field.cast("double")) < float("inf"), FIELD_TYPES.index("double"))
        .otherwise(FIELD_TYPES.index("string"))
    )


def declared_types(schema: StructType) -> Column:
    """Return an array with the ``FIELD_TYPES`` index of each column's type."""
    type_indices = [
        str(FIELD_TYPES.index(column.dataType.simpleString())) for column in schema
    ]
    return F.expr(f"array({', '.join(type_indices)})")


def passes_fast_validation(line: Column, schema: StructType) -> Column:
    """Accept nearly all valid lines, and no invalid ones, with one regex. ``classify_line_error`` checks the rest."""
    number_patterns = [
        _SHORT_NUMBER_PATTERNS.get(column.dataType.simpleString()) for column in schema
    ]
    field_patterns = [
        rf'(?>{pattern}|"(?:{pattern})?+"|)' if pattern else _FIELD_PATTERN
        for pattern in number_patterns
    ]
    return _full_match(line, ",".join(field_patterns))


def classify_line_error(line: Column, expected_types: Column) -> Column:
    """Validate a line against ``expected_types``, an array built by ``declared_types``.

    Return ``'shape'`` for invalid syntax or field count, ``'value'`` for a type mismatch, or null if valid.
    """
    fields = split_fields(line)
    type_mismatches = F.zip_with(
        fields,
        expected_types,
        lambda field, expected_type: infer_type_index(field) > expected_type,
    )
    is_malformed = ~is_well_formed(line) | (F.size(fields) != F.size(expected_types))
    return F.when(is_malformed, "shape").when(
        F.array_contains(type_mismatches, True), "value"
    )


def build_cast_expressions(fields_col: str, schema: StructType) -> list[str]:
    """Build SQL expressions that cast a valid line's ``fields_col`` array to ``schema``. Empty fields become null."""
    expressions = []
    for index, column in enumerate(schema):
        field_expr = f"nullif({fields_col}[{index}], '')"
        data_type = column.dataType.simpleString()
        value_expr = (
            f"""replace({field_expr}, '""', '"')"""
            if data_type == "string"
            else f"CAST({field_expr} AS {data_type})"
        )
        expressions.append(f"{value_expr} AS {quoted(column.name)}")
    return expressions
