"""The five validation rules for applications, in evaluation order."""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

VALIDATED_COLUMNS = ("amt_credit", "amt_income_total", "target")


class ValidationRule(IntEnum):
    """Rule IDs used in quarantine records and run metrics."""

    KEY_PRESENT = 1
    ONE_ROW_PER_KEY = 2
    POSITIVE_CREDIT = 3
    BINARY_TARGET = 4
    POSITIVE_INCOME = 5


# Predicates for a valid row. Spark orders NaN above infinity, so the upper bound rejects both.
_VALUE_CONDITIONS = {
    ValidationRule.POSITIVE_CREDIT: "amt_credit > 0 AND amt_credit < double('infinity')",
    ValidationRule.BINARY_TARGET: "target IN (0, 1)",
    ValidationRule.POSITIVE_INCOME: "amt_income_total > 0 AND amt_income_total < double('infinity')",
}


def failed_value_rule() -> Column:
    """Return the ID of the first credit, target or income rule that the row fails, or null if all pass."""
    when_clauses = [
        f"WHEN ({condition}) IS NOT TRUE THEN {rule}"
        for rule, condition in _VALUE_CONDITIONS.items()
    ]
    return F.expr(f"CASE {' '.join(when_clauses)} END")


def has_valid_values() -> Column:
    """Check whether the row passes the credit, target and income rules. Never returns null."""
    return failed_value_rule().isNull()
