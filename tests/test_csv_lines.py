"""Test the CSV regex patterns against a character-by-character reference parser."""

import math
from itertools import product

from pyspark.sql.types import StructType

from loanloom.operators.frames import create_literal_df
from loanloom.plans import csv_lines


def _split_fields(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        match state, character:
            case "start" | "plain" | "closed", ",":
                fields.append("")
                state = "start"
            case "start", '"':
                state = "quoted"
            case "quoted", '"':
                state = "closed"
            case ("closed", '"') | ("quoted", _):
                fields[-1] += character
                state = "quoted"
            case ("closed", _) | ("plain", '"'):
                return None
            case _:
                fields[-1] += character
                state = "plain"
    return None if state == "quoted" else fields


def _is_number(text: str) -> bool:
    mantissa, e, exponent = text.partition("e")
    whole, point, fraction = mantissa.removeprefix("-").partition(".")
    parts = [
        whole,
        fraction if point else "0",
        exponent.removeprefix("-") if e else "0",
    ]
    return all(part.isdigit() for part in parts) and math.isfinite(float(text))


def _parse_line(line: str) -> tuple | str:
    """Return ``(number, text)`` for a valid line, or the rejection reason for a malformed one."""
    fields = _split_fields(line)
    if fields is None or len(fields) != 2:
        return "shape"
    number, text = fields
    if number and not _is_number(number):
        return "value"
    return float(number) if number else None, text or None


def test_parsing_matches_reference_for_all_short_lines(spark):
    # Synthetic input: every line of up to six syntactically significant characters. Most are malformed.
    lines = [
        "".join(chars)
        for length in range(1, 7)
        for chars in product('",9.e-', repeat=length)
    ]
    rows = [("pairs", 2, line) for line in lines]
    lines_df = create_literal_df(
        spark, rows, "source_name string, line_no bigint, line_text string"
    ).repartition(4)
    schema = StructType.fromDDL("number double, text string")
    validated_df = csv_lines.validate_lines(lines_df, {"pairs": schema})
    actual = {
        row.line_text: row.reason for row in csv_lines.bad_lines(validated_df).collect()
    }
    actual |= {
        row[0]: row[1:]
        for row in csv_lines.parse_valid_lines(
            validated_df, schema, keep=["line_text"]
        ).collect()
    }
    assert actual == {line: _parse_line(line) for line in lines}
