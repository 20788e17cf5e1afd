"""Deterministic samples and splits. Row assignment depends on the seed and the keys, not on partitioning."""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from churnmill.functions.conditions import case_when
from churnmill.functions.draws import DEFAULT_SEED, Draws
from churnmill.operators.cumulative import running_totals_by_hash, hash_range_id

TEST_SIZE = 0.2


def exact_fraction(share: float | Fraction) -> Fraction:
    """Convert `share` to an exact fraction to avoid floating-point error, e.g. ``0.29 * 100 < 29``."""
    if not 0 <= share <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {share}")
    return Fraction(str(share))


def keyed_sample(
    df: DataFrame, keys: Sequence[str], fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each key independently with probability `fraction`, without a shuffle."""
    return df.filter(Draws(seed, *keys).chance("sample", fraction))


def exact_sample_condition(
    df: DataFrame, hash_col: Column, share: float | Fraction
) -> Column:
    """Return a predicate matching the lowest ``floor(n * share)`` of the ``n`` distinct `hash_col` values.

    One pass counts the hashes per range, and a second ranks only the range containing the cutoff.
    The full rows are never shuffled or sorted, so this scales to very large and wide tables.
    """
    hashes_df = df.select(hash_col.alias("ticket")).distinct()
    hashes_df = hashes_df.withColumn(
        "range", hash_range_id(df.sparkSession, col("ticket"))
    )
    range_counts = dict(hashes_df.groupBy("range").count().collect())
    remaining = math.floor(sum(range_counts.values()) * exact_fraction(share))
    if not remaining:
        return lit(False)
    for cutoff_range in sorted(range_counts):
        if remaining <= range_counts[cutoff_range]:
            break
        remaining -= range_counts[cutoff_range]
    rank = F.row_number().over(Window.partitionBy("range").orderBy("ticket"))
    ranked_df = hashes_df.filter(col("range") == cutoff_range).withColumn("rank", rank)
    return hash_col <= ranked_df.filter(col("rank") == remaining).first().ticket


def assign_random_splits(
    df: DataFrame,
    keys: Sequence[str],
    split_col: str,
    fractions: Mapping[Any, float | Fraction],
    *,
    rest: Any = None,
    strata: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Randomly assign rows with unique keys to splits of exact size, labeled in a new `split_col`.

    In a stratum of ``n`` rows, the first split gets ``floor(n * fraction)`` rows, and each later split ends
    at the floor of ``n`` times its cumulative fraction. Remaining rows are labeled `rest`. Assignments with
    different `split_col` names are independent.
    """
    hash_col = Draws(seed, *keys).ticket(split_col)
    numbered_df = running_totals_by_hash(
        df.withColumn("_rows", lit(1)), strata, hash_col, ["_rows"]
    )
    row_number = (col("_rows_before") + 1).cast("decimal(18, 0)")
    stratum_size = col("_rows_total").cast("decimal(18, 0)")
    bounds = accumulate(map(exact_fraction, fractions.values()))
    cases = [
        (row_number * bound.denominator <= stratum_size * bound.numerator, split)
        for split, bound in zip(fractions, bounds)
    ]
    return numbered_df.select(*df.columns, case_when(cases, rest).alias(split_col))


def stratified_split(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    test_size: float = TEST_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `data_split`: 'test' for `test_size` of each label's rows (to within one row) and 'train' for the rest."""
    return assign_random_splits(
        df,
        keys,
        "data_split",
        {"test": test_size},
        rest="train",
        strata=[label_col],
        seed=seed,
    )


def stratified_folds(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    num_folds: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `fold`, numbered from 1 to `num_folds`. Within each label, fold sizes differ by at most one row."""
    fractions = {fold: Fraction(1, num_folds) for fold in range(1, num_folds + 1)}
    return assign_random_splits(
        df, keys, "fold", fractions, strata=[label_col], seed=seed
    )
