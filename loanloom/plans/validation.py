"""Application validation: valid rows, rejected rows by rule, and duplicate key conflicts.

Deduplication runs before value checks. A client whose retained row is invalid is therefore dropped even if
another of their rows would pass; ``duplicate_key_conflicts`` reports the affected clients.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numeric import sum_or_zero
from loanloom.functions.rules import (
    VALIDATED_COLUMNS,
    ValidationRule,
    failed_value_rule,
    has_valid_values,
)
from loanloom.operators.dedup import first_per_key, flag_first_per_key
from loanloom.operators.frames import explode_rows, filter_not_null
from loanloom.operators.skew import apply_with_single_shuffle
from loanloom.schemas import CLIENT_ID, CONTRACT_TYPE


def _dedup_order(applications: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the sort columns for deduplication, which keeps the first row per key in ascending order."""
    priority_cols = [*VALIDATED_COLUMNS, CONTRACT_TYPE]
    return priority_cols + [
        name for name in applications.columns if name not in (*keys, *priority_cols)
    ]


def valid_applications(
    applications: DataFrame,
    columns: Sequence[str] | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return one valid application per client, or per client and ``per`` when several extracts are unioned.

    ``columns`` selects the non-key columns to return. Columns that follow all selected and validated columns
    in the deduplication order cannot affect the result, so they are pruned from the scan and the shuffle.
    """
    keys = [*per, CLIENT_ID]
    output_cols = applications.columns if columns is None else [*keys, *columns]
    order_cols = _dedup_order(applications, keys)
    while order_cols[-1] not in (*output_cols, *VALIDATED_COLUMNS):
        order_cols.pop()
    deduplicated = first_per_key(
        filter_not_null(applications, CLIENT_ID), keys, order_cols
    )
    return deduplicated.filter(has_valid_values()).select(*output_cols)


def _find_rejected_rows(applications: DataFrame) -> DataFrame:
    flagged = flag_first_per_key(
        applications, [CLIENT_ID], _dedup_order(applications, [CLIENT_ID]), "_survives"
    )
    rule_no = (
        F.when(F.col(CLIENT_ID).isNull(), ValidationRule.KEY_PRESENT.value)
        .when(~F.col("_survives"), ValidationRule.ONE_ROW_PER_KEY.value)
        .otherwise(failed_value_rule())
    )
    return flagged.select(*applications.columns, rule_no.alias("rule_no")).filter(
        F.col("rule_no").isNotNull()
    )


def rejected_applications(applications: DataFrame) -> DataFrame:
    """Return the rows that ``valid_applications`` drops, each with the first rule it fails."""
    return apply_with_single_shuffle(applications, CLIENT_ID, _find_rejected_rows)


def build_validation_funnel(applications: DataFrame) -> DataFrame:
    """Count the input, dropped and output rows of each validation rule."""
    per_key = (
        applications.groupBy(CLIENT_ID)
        .agg(
            F.count("*").alias("n_rows"),
            F.min(F.struct(*VALIDATED_COLUMNS)).alias("survivor"),
        )
        .select(F.col(CLIENT_ID).isNotNull().alias("has_key"), "n_rows", "survivor.*")
        .withColumn(
            "last_passed",
            F.coalesce(failed_value_rule() - 1, F.lit(max(ValidationRule).value)),
        )
    )
    remaining_counts = per_key.agg(
        sum_or_zero("n_rows").alias("after_0"),
        sum_or_zero(F.when(F.col("has_key"), F.col("n_rows"))).alias(
            f"after_{ValidationRule.KEY_PRESENT}"
        ),
        *[
            F.count_if(F.col("has_key") & (F.col("last_passed") >= rule.value)).alias(
                f"after_{rule}"
            )
            for rule in ValidationRule
            if rule > ValidationRule.KEY_PRESENT
        ],
    )
    steps = remaining_counts.select(
        explode_rows(
            {
                "rule_no": rule.value,
                "rows_in": F.col(f"after_{rule - 1}"),
                "rows_out": F.col(f"after_{rule}"),
            }
            for rule in ValidationRule
        )
    )
    dropped = F.col("rows_in") - F.col("rows_out")
    return steps.select("rule_no", "rows_in", dropped.alias("rows_dropped"), "rows_out")


def _find_conflicts(applications: DataFrame) -> DataFrame:
    value_cols = [name for name in applications.columns if name != CLIENT_ID]
    versions = applications.groupBy(CLIENT_ID, *value_cols).count()
    differing_cols = [
        F.when(
            (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1),
            name,
        )
        for name in value_cols
    ]
    clients = versions.groupBy(CLIENT_ID).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.concat_ws(",", *differing_cols).alias("differing_columns"),
        F.bool_or(has_valid_values()).alias("has_valid_row"),
        F.min(F.struct(*VALIDATED_COLUMNS)).alias("survivor"),
    )
    is_lost_in_dedup = F.col("has_valid_row") & ~has_valid_values()
    return (
        clients.filter(F.col("n_rows") > 1)
        .select("*", "survivor.*")
        .select(
            CLIENT_ID,
            "n_rows",
            "n_versions",
            "differing_columns",
            is_lost_in_dedup.alias("is_lost"),
        )
    )


def duplicate_key_conflicts(applications: DataFrame) -> DataFrame:
    """Return duplicate client IDs, their conflicting columns, and whether an invalid row was kept over a valid one."""
    return apply_with_single_shuffle(
        filter_not_null(applications, CLIENT_ID), CLIENT_ID, _find_conflicts
    )
