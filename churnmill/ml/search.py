"""Hyperparameter tuning for logistic regression using held-out validation data."""

import math
import random
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from churnmill.functions.draws import DEFAULT_SEED
from churnmill.ml.multifit import Candidate, fit_candidates
from churnmill.ml.training_set import TrainingSet
from churnmill.operators.sampling import (
    TEST_SIZE,
    assign_random_splits,
    exact_fraction,
    stratified_folds,
)
from churnmill.sources.local import create_dataframe
from churnmill.sources.scratch import cached

# Search space: the natural log of the inverse regularization strength `c`, and the iteration limit.
LOG_C_RANGE = (-5, 2)
ITERATION_LIMITS = range(100, 1001, 100)
TRIALS = 100
VALIDATION_SIZE = 0.2

TRIALS_DDL = "trial int, c double, max_iter int, validation_rows bigint, accuracy double, is_best boolean"
FOLDS_DDL = """candidate int, fold int, c double, validation_rows bigint, accuracy double,
    mean_accuracy double, is_best boolean"""


def random_search(
    training_set: TrainingSet, num_trials: int = TRIALS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run a random search on one stratified split. `is_best` marks the first trial with the highest accuracy.

    The test split matches the one held out when training with the same seed. It is excluded from the
    search so that the final evaluation of the selected model is unbiased.
    """
    rng = random.Random(seed)
    candidates = [
        Candidate(
            math.exp(rng.uniform(*LOG_C_RANGE)),
            "validation",
            rng.choice(ITERATION_LIMITS),
        )
        for _ in range(num_trials)
    ]
    test_fraction = exact_fraction(TEST_SIZE)
    split_fractions = {
        "test": test_fraction,
        "validation": (1 - test_fraction) * exact_fraction(VALIDATION_SIZE),
    }
    label_col = training_set.label
    with cached(training_set.examples()) as examples_df:
        split_df = assign_random_splits(
            examples_df,
            training_set.keys,
            "data_split",
            split_fractions,
            rest="train",
            strata=[label_col],
            seed=seed,
        )
        train_val_df = split_df.filter(col("data_split") != "test")
        fits = fit_candidates(
            train_val_df, training_set.features, label_col, "data_split", candidates
        )

    best_fit = max(fits, key=lambda fit: fit.correct_rows)
    results = [
        {
            "trial": trial,
            "c": candidate.c,
            "max_iter": candidate.max_iter,
            "validation_rows": fit.validation_rows,
            "accuracy": fit.accuracy,
            "is_best": fit is best_fit,
        }
        for trial, (candidate, fit) in enumerate(zip(candidates, fits), start=1)
    ]
    return create_dataframe(training_set.rows.sparkSession, results, TRIALS_DDL)


def cross_validate(
    training_set: TrainingSet,
    c_values: Sequence[float],
    num_folds: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run stratified k-fold cross-validation and return one row per value of `c` and fold.

    `is_best` marks the first candidate with the highest mean accuracy.
    """
    label_col = training_set.label
    grid = {
        (candidate_id, fold): Candidate(c, fold)
        for candidate_id, c in enumerate(c_values, start=1)
        for fold in range(1, num_folds + 1)
    }
    with cached(training_set.examples()) as examples_df:
        folds_df = stratified_folds(
            examples_df, training_set.keys, label_col, num_folds, seed
        )
        fits = dict(
            zip(
                grid,
                fit_candidates(
                    folds_df,
                    training_set.features,
                    label_col,
                    "fold",
                    list(grid.values()),
                ),
            )
        )

    # Use exact fractions so that ties are not affected by floating-point summation order.
    mean_accuracies = dict.fromkeys(
        (candidate_id for candidate_id, _ in grid), Fraction(0)
    )
    for (candidate_id, _), fit in fits.items():
        mean_accuracies[candidate_id] += Fraction(
            fit.correct_rows, fit.validation_rows * num_folds
        )
    best_candidate_id = max(mean_accuracies, key=mean_accuracies.get)
    results = [
        {
            "candidate": candidate_id,
            "fold": fold,
            "c": grid[candidate_id, fold].c,
            "validation_rows": fit.validation_rows,
            "accuracy": fit.accuracy,
            "mean_accuracy": float(mean_accuracies[candidate_id]),
            "is_best": candidate_id == best_candidate_id,
        }
        for (candidate_id, fold), fit in fits.items()
    ]
    return create_dataframe(training_set.rows.sparkSession, results, FOLDS_DDL)
