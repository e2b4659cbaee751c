"""Column expressions for splitting text into words and lines, and reassembling it after filtering."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators, each written as the body of a regex character class: ASCII whitespace, and all
# non-alphanumeric ASCII characters.
WHITE_SPACE = r"\x20\x09-\x0D"
# Listed individually: Java uses a lookup table for single characters but checks ranges in turn, which is far slower.
NOT_ALPHANUMERIC = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)


def text_or_empty(column_name: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column_name, F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def tokenize_words(separators: str) -> Column:
    """Split the ``text`` column into ASCII-lowercased words. Null text gives an empty array."""
    return F.regexp_extract_all(
        ascii_lower(F.coalesce("text", F.lit(""))), F.lit(f"[^{separators}]+"), 0
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body uses it for each element of an array."""
    return F.transform(F.array(value), body)[0]


def encode_keep_runs(dropped_positions: Column, count: Column) -> Column:
    """Run-length encode the positions in ``[0, count)`` that are not in the sorted array ``dropped_positions``."""
    runs = F.zip_with(
        F.array_prepend(dropped_positions, -1),
        F.array_append(dropped_positions, count),
        lambda before, after: F.struct(
            (before + 1).alias("start"), (after - before - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run["length"] > 0)


def runs_to_positions(runs: Column) -> Column:
    """Expand (``start``, ``length``) runs into a sorted array of distinct positions."""
    positions_per_run = F.transform(
        runs, lambda run: F.sequence(run["start"], run["start"] + run["length"] - 1)
    )
    return F.sort_array(F.array_distinct(F.flatten(positions_per_run)))


def select_elements_in_runs(runs: Column, elements: Column) -> Column:
    """Return the elements whose positions fall within the runs."""
    return let(
        elements,
        lambda values: F.transform(
            runs_to_positions(runs), lambda position: values[position]
        ),
    )


def keep_words_in_runs(runs: Column, text: Column, separators: str) -> Column:
    """Filter the text to the words in the runs, unmodified. Trailing separators are kept or dropped with their word."""
    words = F.regexp_extract_all(text, F.lit(f"[^{separators}]+[{separators}]*"), 0)
    return F.concat(
        F.regexp_extract(text, f"^[{separators}]*", 0),
        F.array_join(select_elements_in_runs(runs, words), ""),
    )
