"""Client change tracking across unioned full extracts, identified by ``ingest_date``.

Each extract is validated independently. That leaves at most one row per client and date, so the size of a
client's window partition is bounded by the number of extracts.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.numeric import array_sum, sum_or_zero, integer_divide
from loanloom.operators.frames import explode_rows, filter_not_null
from loanloom.operators.ordering import with_running_totals
from loanloom.plans.marts import build_portfolio_mart
from loanloom.plans.validation import valid_applications
from loanloom.schemas import CLIENT_ID, MAIN_VALUES

DATE = "ingest_date"
_DRIFT_BINS = 10


def _validate_per_date(
    extracts: DataFrame, columns: Sequence[str] = MAIN_VALUES
) -> DataFrame:
    return valid_applications(extracts, columns, per=[DATE])


def build_portfolio_by_date(extracts: DataFrame) -> DataFrame:
    """Build a snapshot of the portfolio mart for each ingest date."""
    return build_portfolio_mart(_validate_per_date(extracts), per=[DATE])


def _with_adjacent_extracts(extracts: DataFrame) -> DataFrame:
    """Return one row per valid client and date, with the client's state in the adjacent extracts.

    ``old`` holds the client's values in the previous extract, or null if they had no valid row in it.
    ``stays`` indicates whether they have a valid row in the next extract.
    """
    # At most one row per calendar day, so the dates can be sorted in a single task and broadcast.
    date_window = Window.orderBy(DATE)
    extract_dates = (
        extracts.select(DATE)
        .distinct()
        .withColumns(
            {
                "previous_date": F.lag(DATE).over(date_window),
                "next_date": F.lead(DATE).over(date_window),
            }
        )
    )
    client_window = Window.partitionBy(CLIENT_ID).orderBy(DATE)
    previous_values = F.when(
        F.lag(DATE).over(client_window) == F.col("previous_date"),
        F.lag("new").over(client_window),
    )
    is_in_next_extract = F.coalesce(
        F.lead(DATE).over(client_window) == F.col("next_date"), F.lit(False)
    )
    return (
        _validate_per_date(extracts)
        .select(DATE, CLIENT_ID, F.struct(*MAIN_VALUES).alias("new"))
        .join(F.broadcast(extract_dates), DATE)
        .withColumns({"old": previous_values, "stays": is_in_next_extract})
    )


def _pair_consecutive_extracts(extracts: DataFrame) -> DataFrame:
    """Return ``old`` and ``new`` values per client and pair of consecutive extracts; null if absent or invalid."""
    old, new = F.col("old"), F.col("new")
    current_row = {
        DATE: F.col(DATE),
        "previous_date": F.col("previous_date"),
        "old": old,
        "new": new,
    }
    removal_row = {
        DATE: F.when(~F.col("stays"), F.col("next_date")),
        "previous_date": F.col(DATE),
        "old": new,
        "new": None,
    }
    return filter_not_null(
        _with_adjacent_extracts(extracts).select(
            CLIENT_ID, explode_rows([current_row, removal_row])
        ),
        DATE,
        "previous_date",
    )


def diff_extracts(extracts: DataFrame) -> DataFrame:
    """Return the clients added, removed or changed between consecutive extracts."""
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        _pair_consecutive_extracts(extracts)
        .filter(~old.eqNullSafe(new))
        .select(
            DATE,
            CLIENT_ID,
            "previous_date",
            change_type.alias("change_type"),
            old["amt_credit"].alias("old_credit"),
            new["amt_credit"].alias("new_credit"),
            old["target"].alias("old_target"),
            new["target"].alias("new_target"),
        )
    )


def build_credit_bridge(extracts: DataFrame) -> DataFrame:
    """Reconcile total credit between consecutive extracts: closing = opening + added + raised - lowered - removed."""
    old_credit = F.col("old.amt_credit")
    new_credit = F.col("new.amt_credit")
    amounts = {
        "opening_credit": old_credit,
        "added": F.when(old_credit.isNull(), new_credit),
        "raised": F.when(new_credit > old_credit, new_credit - old_credit),
        "lowered": F.when(new_credit < old_credit, old_credit - new_credit),
        "removed": F.when(new_credit.isNull(), old_credit),
        "closing_credit": new_credit,
    }
    return (
        _pair_consecutive_extracts(extracts)
        .groupBy(DATE)
        .agg(*[sum_or_zero(amount).alias(name) for name, amount in amounts.items()])
    )


def application_history(extracts: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per client version.

    A version spans consecutive extracts in which the client is valid and unchanged. ``valid_to`` is the first
    extract date after that span, or null for the current version.
    """
    is_new_version = ~F.col("old").eqNullSafe(F.col("new"))
    version_no = (
        F.count_if(is_new_version)
        .over(Window.partitionBy(CLIENT_ID).orderBy(DATE))
        .cast("int")
    )
    return (
        _with_adjacent_extracts(extracts)
        .withColumn("version_no", version_no)
        .groupBy(CLIENT_ID, "version_no", "new")
        .agg(
            F.min(DATE).alias("valid_from"),
            F.max_by("next_date", DATE).alias("valid_to"),
        )
        .select(CLIENT_ID, "version_no", "valid_from", "valid_to", "new.*")
    )


def extend_scd2_history(
    history: DataFrame, as_of: date, extracts: DataFrame
) -> DataFrame:
    """Incrementally apply later extracts to a ``application_history`` result whose last extract date is ``as_of``.

    That last extract is reconstructed from the current versions, so no earlier extract is reread.
    """
    current_versions = history.filter(F.col("valid_to").isNull())
    last_extract = current_versions.select(
        CLIENT_ID, *MAIN_VALUES, F.lit(as_of).alias(DATE)
    )
    incremental_history = application_history(
        last_extract.unionByName(extracts.filter(F.col(DATE) > as_of))
    )
    latest_versions = history.groupBy(CLIENT_ID).agg(
        F.max("version_no").alias("last_no"), F.max("valid_from").alias("last_from")
    )
    # A client's first incremental version is their previously current one if and only if it starts on ``as_of``.
    was_current = F.min("valid_from").over(Window.partitionBy(CLIENT_ID)) == as_of
    renumbered = incremental_history.join(
        latest_versions, CLIENT_ID, "left"
    ).withColumns(
        {
            "version_no": F.col("version_no")
            + F.coalesce("last_no", F.lit(0))
            - was_current.cast("int"),
            "valid_from": F.coalesce(
                F.when(F.col("valid_from") == as_of, F.col("last_from")), "valid_from"
            ),
        }
    )
    return history.filter(F.col("valid_to").isNotNull()).unionByName(
        renumbered.select(*history.columns)
    )


def compute_population_drift(
    extracts: DataFrame, features: Sequence[str] = ("amt_credit", "amt_income_total")
) -> DataFrame:
    """Compute each later extract's population stability index (PSI) against the exact deciles of the earliest."""
    values = _validate_per_date(extracts, features).unpivot(
        DATE, list(features), "feature", "value"
    )
    value_counts = values.groupBy(DATE, "feature", "value").agg(F.count("*").alias("n"))
    baseline = value_counts.filter(
        F.col(DATE) == value_counts.select(F.min(DATE)).scalar()
    )

    n, n_before = F.col("n"), F.col("n_before")
    decile_ranks = [
        integer_divide(k * F.col("n_total") + _DRIFT_BINS - 1, _DRIFT_BINS)
        for k in range(1, _DRIFT_BINS)
    ]
    cut_points = [
        F.min(F.when(n_before + n >= rank, F.col("value"))) for rank in decile_ranks
    ]
    bin_edges = (
        with_running_totals(baseline, ["value"], ["n"], ["feature"])
        .groupBy("feature")
        .agg(F.array(*cut_points).alias("cuts"))
    )

    bin_index = sum(
        (F.col("cuts")[k] < F.col("value")).cast("int") for k in range(_DRIFT_BINS - 1)
    )
    bin_shares = [
        (F.sum(F.when(F.col("bin") == k, n).otherwise(0)) + 0.5)
        / (F.sum(n) + 0.5 * _DRIFT_BINS)
        for k in range(_DRIFT_BINS)
    ]
    feature_window = Window.partitionBy("feature").orderBy(DATE)
    psi_terms = F.zip_with(
        "shares",
        "baseline",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    return (
        value_counts.join(F.broadcast(bin_edges), "feature")
        .withColumn("bin", bin_index)
        .groupBy(DATE, "feature")
        .agg(F.sum(n).alias("nb_clients"), F.array(*bin_shares).alias("shares"))
        .withColumns(
            {
                "baseline": F.first("shares").over(feature_window),
                "extract_no": F.row_number().over(feature_window),
            }
        )
        .filter(F.col("extract_no") > 1)
        .select(DATE, "feature", "nb_clients", array_sum(psi_terms).alias("psi"))
    )
