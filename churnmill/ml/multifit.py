"""Fit multiple logistic regression models using shared passes over the training data.

A hyperparameter search with MLlib scans the data once per iteration per candidate, or thousands of times
for a hundred candidates. With few features, a single pass can aggregate the loss, gradient and Hessian of
all candidates, and Newton's method converges in about ten passes. Candidates trained on the same rows
differ only in regularization strength, so they are warm-started from one shared fit. The objective
matches `churnmill.ml.logistic.fit_logistic`.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from churnmill.functions.conditions import translate
from churnmill.ml.logistic import MAX_ITERATIONS, LogisticModel
from churnmill.ml.training_set import CLASSES, TooFewExamplesError
from churnmill.sources.scratch import cached

# An optimizer has converged when a Newton step's expected relative decrease in the objective is below this.
TOLERANCE, PILOT_TOLERANCE = 1e-9, 1e-4
# Rows per matrix multiplication, sized so that the rows-by-candidates arrays fit in the CPU cache.
BLOCK_ROWS = 512


@dataclass(frozen=True)
class Candidate:
    """A hyperparameter configuration, validated on the `held_out` split and trained on all other splits."""

    c: float
    held_out: Any
    max_iter: int = MAX_ITERATIONS


@dataclass(frozen=True)
class FitResult:
    model: LogisticModel
    validation_rows: int
    correct_rows: int

    @property
    def accuracy(self) -> float:
        return self.correct_rows / self.validation_rows


class _Descent:
    """Damped Newton optimizer for one candidate. Parameters are the coefficients followed by the intercept."""

    def __init__(
        self, candidate: Candidate, cell_weights: np.ndarray, start: np.ndarray
    ):
        self.cell_weights = cell_weights
        self.penalty = np.append(np.full(len(start) - 1, 1 / candidate.c), 0.0)
        self.steps_left = candidate.max_iter
        self.trial, self.promised_gain = start, np.inf
        self.best = start
        self.best_objective = np.inf
        self.best_sums = None
        self.correct_rows = 0

    def is_done(self, tolerance: float) -> bool:
        return (
            self.steps_left < 0 or self.promised_gain < tolerance * self.best_objective
        )

    def fork(self, candidate: Candidate) -> "_Descent":
        """Warm-start an optimizer for `candidate` from the best parameters, reusing their penalty-independent sums."""
        optimizer = _Descent(candidate, self.cell_weights, self.best)
        optimizer.advance(self.best_sums)
        return optimizer

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step using the trial point's sums, or backtrack by half if the objective increased."""
        num_params = len(self.trial)
        (loss, num_correct), gradient, hessian_upper = np.split(
            sums, [2, 2 + num_params]
        )
        objective = loss + self.penalty @ self.trial**2 / 2
        self.steps_left -= 1
        if objective > self.best_objective:
            self.trial, self.promised_gain = (
                self.best + self.trial
            ) / 2, self.promised_gain / 2
            return
        self.best, self.best_objective, self.best_sums, self.correct_rows = (
            self.trial,
            objective,
            sums,
            int(num_correct),
        )
        upper_indices = np.triu_indices(num_params)
        hessian = np.zeros((num_params, num_params))
        hessian[upper_indices] = hessian.T[upper_indices] = hessian_upper
        gradient = gradient + self.penalty * self.best
        step = np.linalg.solve(hessian + np.diag(self.penalty), gradient)
        self.trial, self.promised_gain = self.best - step, gradient @ step / 2


def fit_candidates(
    examples_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    split_col: str,
    candidates: Sequence[Candidate],
) -> list[FitResult]:
    """Fit and evaluate every candidate. `split_col` identifies each example's split or fold."""
    validation_splits = dict.fromkeys(candidate.held_out for candidate in candidates)
    split_indices = {split: index for index, split in enumerate(validation_splits)}
    # For any candidate, a row's weight depends only on its (split, class) cell.
    cell_id = translate(col(split_col), split_indices, len(split_indices)) * len(
        CLASSES
    ) + col(label_col).cast("int")
    columns = [
        cell_id.alias("_cell"),
        *(col(name).cast("double") for name in feature_cols),
        lit(1.0).alias("_one"),
    ]

    with cached(examples_df.select(*columns)) as design_df:
        cell_counts = np.zeros((len(split_indices) + 1, len(CLASSES)))
        for index, count in design_df.groupBy("_cell").count().collect():
            cell_counts.flat[index] = count
        initial_params = np.zeros(len(feature_cols) + 1)
        warm_starts = {
            candidate.held_out: _Descent(
                candidate,
                _balanced_class_weights(cell_counts, split_indices[candidate.held_out]),
                initial_params,
            )
            for candidate in candidates
        }
        _run_optimizers(design_df, list(warm_starts.values()), PILOT_TOLERANCE)
        optimizers = [
            warm_starts[candidate.held_out].fork(candidate) for candidate in candidates
        ]
        _run_optimizers(design_df, optimizers, TOLERANCE)

    return [
        FitResult(
            LogisticModel(
                dict(zip(feature_cols, optimizer.best[:-1].tolist())),
                float(optimizer.best[-1]),
            ),
            int(cell_counts[split_indices[candidate.held_out]].sum()),
            optimizer.correct_rows,
        )
        for candidate, optimizer in zip(candidates, optimizers)
    ]


def _run_optimizers(
    design_df: DataFrame, optimizers: Sequence[_Descent], tolerance: float
) -> None:
    while active := [
        optimizer for optimizer in optimizers if not optimizer.is_done(tolerance)
    ]:
        trial_params = np.stack([optimizer.trial for optimizer in active])
        weights = np.stack([optimizer.cell_weights for optimizer in active])
        for optimizer, sums in zip(
            active, _sum_derivatives(design_df, trial_params, weights)
        ):
            optimizer.advance(sums)


def _balanced_class_weights(
    cell_counts: np.ndarray, validation_index: int
) -> np.ndarray:
    """Return class-balanced weights that average 1 over the training rows and are 0 in the validation split."""
    train_counts = cell_counts.sum(axis=0) - cell_counts[validation_index]
    if not train_counts.all() or not cell_counts[validation_index].any():
        raise TooFewExamplesError(
            "Too few examples to fit on both classes and validate on others"
        )
    weights = np.tile(
        train_counts.sum() / (len(CLASSES) * train_counts), (len(cell_counts), 1)
    )
    weights[validation_index] = 0
    return weights.ravel()


def _sum_derivatives(
    design_df: DataFrame, trial_params: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum each candidate's loss, correct validation predictions, gradient and Hessian upper triangle in one pass."""
    upper_rows, upper_cols = np.triu_indices(trial_params.shape[1])
    shape = (len(trial_params), 2 + trial_params.shape[1] + len(upper_rows))
    weights_by_cell = np.ascontiguousarray(weights.T)

    # Nested functions are pickled by value, so executors do not need this package installed.
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            matrix = np.column_stack([column.to_numpy() for column in batch.columns])
            for block in np.split(matrix, range(BLOCK_ROWS, len(matrix), BLOCK_ROWS)):
                cell_id, x = block[:, 0].astype(int), block[:, 1:]
                y = (cell_id % 2)[:, None]
                weight = weights_by_cell[cell_id]
                logit = x @ trial_params.T
                # Derive both loss and probability from exp(-|logit|), which cannot overflow.
                exp_term = np.exp(-np.abs(logit))
                probability = np.where(logit > 0, 1.0, exp_term) / (1 + exp_term)
                loss = np.log1p(exp_term) + np.maximum(logit, 0) - y * logit
                sums += np.column_stack(
                    [
                        (weight * loss).sum(axis=0),
                        ((weight == 0) & ((logit > 0) == y)).sum(axis=0),
                        (weight * (probability - y)).T @ x,
                        (weight * exp_term / (1 + exp_term) ** 2).T
                        @ (x[:, upper_rows] * x[:, upper_cols]),
                    ]
                )
        yield pa.record_batch({"position": np.arange(sums.size), "value": sums.ravel()})

    totals_df = (
        design_df.mapInArrow(aggregate_partition, "position bigint, value double")
        .groupBy("position")
        .sum("value")
    )
    return np.array([value for _, value in sorted(totals_df.collect())]).reshape(shape)
