"""L2-regularised (ridge) logistic regression, fitted with Newton's method.

With a few dozen features the Hessian is tiny, and Newton's method converges in about seven passes over
the data. Each pass updates every fold and penalty at once, so cross-validation needs no more scans than
a single fit, whereas one quasi-Newton run per model would need hundreds.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.models.scorecard import Scorecard, Term
from loanloom.sources.workspace import materialize

NO_FOLD = -1
_MAX_ITERATIONS = 100
# Convergence is quadratic, so the error after a step of this size is roughly its square.
_CONVERGENCE_TOLERANCE = 1e-5


@dataclass
class _OptimizerState:
    """Optimizer state for a single model. ``weights[0]`` is the intercept."""

    penalty: float
    held_out: int
    terms: list[Term]
    weights: np.ndarray
    best_weights: np.ndarray | None = None
    best_loss: float = math.inf
    converged: bool = False

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step using the summed derivatives, or halve the previous step if the loss increased."""
        n_weights = len(self.weights)
        _, loss, gradient, hessian = np.split(sums / sums[0], [1, 2, 2 + n_weights])
        ridge = np.r_[0.0, np.full(n_weights - 1, self.penalty)]
        loss = loss.item() + ridge @ self.weights**2 / 2
        if not loss <= self.best_loss + 1e-12:
            self.weights = (self.weights + self.best_weights) / 2
            return
        step = np.linalg.solve(
            hessian.reshape(n_weights, n_weights) + np.diag(ridge),
            gradient + ridge * self.weights,
        )
        self.best_loss, self.best_weights, self.weights = (
            loss,
            self.weights,
            self.weights - step,
        )
        self.converged = np.abs(step).max() < _CONVERGENCE_TOLERANCE

    def scorecard(self) -> Scorecard:
        intercept, *weights = self.weights.tolist()
        return Scorecard(
            intercept,
            tuple(replace(term, weight=w) for term, w in zip(self.terms, weights)),
        )


def _compute_moments(
    examples: DataFrame, held_out: Sequence[int]
) -> dict[int, list[tuple[float, float]]]:
    """Compute the mean and sample standard deviation of the label and features on each fold's training rows.

    Values are scaled by their maximum absolute value in those rows so that sums and squares cannot overflow.
    """
    train_df = examples.withColumn(
        "held_out", F.explode(F.array_remove(F.lit(list(held_out)), F.col("fold")))
    )
    values = train_df.select(
        "held_out", F.posexplode(F.array_prepend("inputs", F.col("label")))
    )
    scales_df = values.groupBy("held_out", "pos").agg(F.max(F.abs("col")).alias("unit"))
    scaled = F.try_divide("col", "unit")
    max_abs = F.col("unit")
    stddev = F.when(F.min("col") < F.max("col"), F.stddev(scaled) * max_abs)
    rows = (
        values.join(F.broadcast(scales_df), ["held_out", "pos"])
        .groupBy("held_out", "pos", "unit")
        .agg((F.avg(scaled) * max_abs).alias("mean"), stddev.alias("deviation"))
        .collect()
    )
    moments = {}
    for row in sorted(rows, key=lambda row: row.pos):
        moments.setdefault(row.held_out, []).append(
            (row.mean or 0.0, row.deviation or 0.0)
        )
    return moments


def _aggregate_derivatives(
    examples: DataFrame, states: Sequence[_OptimizerState]
) -> np.ndarray:
    """Sum the sample weight, log loss, gradient and Hessian in a single pass, returning one row per model."""
    models = [
        (
            s.held_out,
            s.weights,
            *np.array([(t.mean, t.deviation or np.inf, t.clip) for t in s.terms]).T,
        )
        for s in states
    ]
    n_weights = len(states[0].weights)
    shape = (len(models), 2 + n_weights + n_weights * n_weights)

    def aggregate_partition(batches):
        sums = np.zeros(shape)
        for batch in batches:
            features = (
                batch["inputs"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), n_weights - 1)
            )
            label, sample_weight, fold = (
                batch[name].to_numpy() for name in ("label", "importance", "fold")
            )
            for total, (held_out, weights, mean, stddev, clip) in zip(sums, models):
                standardised = np.nan_to_num((features - mean) / stddev).clip(
                    -clip, clip
                )
                standardised[fold == held_out] = 0
                x = np.column_stack([np.ones(len(batch)), standardised])
                train_weight = sample_weight * (fold != held_out)
                log_odds = x @ weights
                softplus = np.logaddexp(0, log_odds)
                p = np.exp(log_odds - softplus)
                hessian = (x.T * (train_weight * p * (1 - p))) @ x
                loss = train_weight @ (softplus - label * log_odds)
                total += np.r_[
                    train_weight.sum(),
                    loss,
                    (train_weight * (p - label)) @ x,
                    hessian.ravel(),
                ]
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    sums_df = (
        examples.mapInArrow(aggregate_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    return np.array([value for _, value in sorted(sums_df.collect())]).reshape(shape)


def fit_scorecards(
    df: DataFrame,
    terms: Sequence[Term],
    label: Column,
    penalties: Sequence[float],
    sample_weight: Column | float = 1.0,
    fold: Column | int = 0,
    held_out: Sequence[int] = (NO_FOLD,),
) -> dict[tuple[float, int], Scorecard]:
    """Fit one model per penalty and held-out fold, standardising and training on the rows outside that fold.

    Each model minimises the mean log loss plus ``penalty / 2`` times the sum of its squared weights; the
    intercept is not penalised. ``label`` must be in [0, 1], and ``sample_weight`` weights each row's loss.
    Folds whose training rows contain only one class have no optimum and are skipped.
    """
    examples = df.select(
        F.array(*[term.value() for term in terms]).alias("inputs"),
        label.cast("double").alias("label"),
        F.lit(sample_weight).cast("double").alias("importance"),
        F.lit(fold).cast("int").alias("fold"),
    )
    examples = materialize(examples, "examples")

    states = []
    for held_out_fold, ((base_rate, _), *moments) in _compute_moments(
        examples, held_out
    ).items():
        if 0 < base_rate < 1:
            scaled_terms = [
                replace(term, mean=mean, deviation=stddev)
                for term, (mean, stddev) in zip(terms, moments)
            ]
            initial_weights = np.r_[
                math.log(base_rate / (1 - base_rate)), np.zeros(len(terms))
            ]
            states += [
                _OptimizerState(penalty, held_out_fold, scaled_terms, initial_weights)
                for penalty in penalties
            ]

    for _ in range(_MAX_ITERATIONS):
        unconverged = [state for state in states if not state.converged]
        if not unconverged:
            return {
                (state.penalty, state.held_out): state.scorecard() for state in states
            }
        for state, sums in zip(
            unconverged, _aggregate_derivatives(examples, unconverged)
        ):
            state.advance(sums)
    raise RuntimeError(
        f"the logistic regression did not converge in {_MAX_ITERATIONS} passes"
    )


def fit_scorecard(
    df: DataFrame,
    terms: Sequence[Term],
    label: Column,
    penalty: float,
    sample_weight: Column | float = 1.0,
) -> Scorecard:
    """Fit a single model on all rows.

    If either class is missing, return an intercept-only model that predicts the smoothed base rate.
    """
    models = fit_scorecards(df, terms, label, [penalty], sample_weight)
    if models:
        return models[penalty, NO_FOLD]
    positive, negative = df.agg(F.sum(label), F.sum(1 - label)).first()
    return Scorecard(math.log(((positive or 0) + 0.5) / ((negative or 0) + 0.5)))
