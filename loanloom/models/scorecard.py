"""A logistic regression model stored as a small table of terms and scored with native column expressions."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.frames import create_literal_df
from loanloom.sources.lake import overwrite_parquet

INTERCEPT = "intercept"
_TABLE_SCHEMA = (
    "name string, indicator string, expression string, level string, "
    "clip double, mean double, deviation double, weight double"
)


@dataclass(frozen=True)
class Term:
    """A model feature with its preprocessing parameters and weight.

    ``expression`` is Spark SQL over the client's columns; if ``level`` is set, the feature is a one-hot flag for
    that category. The feature is standardised with ``mean`` and ``deviation``, then clipped to ``clip`` standard
    deviations. Nulls are imputed with the mean. ``indicator`` groups related terms in score explanations.
    """

    name: str
    indicator: str
    expression: str
    level: str | None = None
    clip: float = math.inf
    mean: float = 0.0
    deviation: float = 1.0
    weight: float = 0.0

    @property
    def slope(self) -> float:
        """The weight per unit of the raw, unstandardised feature."""
        return self.weight / self.deviation if self.deviation else 0.0

    def value(self) -> Column:
        """Return the raw, unstandardised feature value."""
        value = F.expr(self.expression)
        return (value if self.level is None else value.eqNullSafe(self.level)).cast(
            "double"
        )

    def contribution(self) -> Column:
        """Return the term's contribution to the log odds."""
        if self.deviation == 0:
            return F.lit(0.0)
        standardised = F.coalesce(
            (self.value() - self.mean) / self.deviation, F.lit(0.0)
        )
        if math.isfinite(self.clip):
            standardised = F.greatest(
                F.least(standardised, F.lit(self.clip)), F.lit(-self.clip)
            )
        return standardised * self.weight


@dataclass(frozen=True)
class Scorecard:
    """A fitted model, saved with its preprocessing parameters as a Parquet table with one row per term."""

    intercept: float
    terms: Sequence[Term] = ()

    def log_odds(self) -> Column:
        return sum((term.contribution() for term in self.terms), F.lit(self.intercept))

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.log_odds()))

    def contributions(self) -> dict[str, Column]:
        """Return each indicator's contribution to the log odds, relative to the average training client."""
        by_indicator = defaultdict(list)
        for term in self.terms:
            by_indicator[term.indicator].append(term.contribution())
        return {indicator: sum(columns) for indicator, columns in by_indicator.items()}

    def as_table(self, spark: SparkSession) -> DataFrame:
        terms = [Term(INTERCEPT, INTERCEPT, "1", weight=self.intercept), *self.terms]
        return create_literal_df(
            spark, [astuple(term) for term in terms], _TABLE_SCHEMA
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        overwrite_parquet(self.as_table(spark).coalesce(1), f"{model_dir}/terms")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Scorecard":
        rows = spark.read.schema(_TABLE_SCHEMA).parquet(f"{model_dir}/terms").collect()
        terms = {row["name"]: Term(**row.asDict()) for row in rows}
        return cls(terms.pop(INTERCEPT).weight, tuple(terms.values()))
