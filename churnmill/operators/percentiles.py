"""Exact percentiles that, unlike Spark's ``percentile``, do not need all of a group's values in one task.

The caller first counts rows per group and value, along with any other partial sums needed from the same
scan. `rank_values` ranks each value within its group, and `percentile` and `mean` can then be used as
ordinary aggregates::

    counts_df = log.groupBy("day", "latency").agg(F.count("*").alias("rows"))
    rank_values(counts_df, ["day"], "latency").groupBy("day").agg(percentile("latency", 0.95))
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    floor,
    isnotnull,
    percentile_approx,
    try_divide,
    when,
)

from churnmill.operators.cumulative import running_totals

# Approximate percentiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000


def rank_values(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    also_total: Sequence[str] = (),
) -> DataFrame:
    """Add `ranked` (the `rows` count, or 0 for a null value) and its totals `ranked_before` and `ranked_total`.

    The same two totals are added for each column in `also_total`.
    """
    weighted_df = counts_df.withColumn(
        "ranked", when(isnotnull(value_col), col("rows")).otherwise(0)
    )
    return running_totals(weighted_df, group_cols, value_col, ["ranked", *also_total])


def percentile(value_col: str, q: float) -> Column:
    """Aggregate `rank_values` output to the linearly interpolated value at position ``q * (n - 1)``."""
    position = (col("ranked_total") - 1) * q

    def value_at(rank: Column) -> Column:
        return F.max(when(col("ranked_before") <= rank, col(value_col))).cast("double")

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return lower + (upper - lower) * F.max(position - floor(position))


def mean(value_col: str) -> Column:
    """Aggregate `rank_values` output to the mean of the non-null values."""
    return try_divide(
        F.sum(col(value_col).cast("double") * col("ranked")), F.sum("ranked")
    )


def estimated_percentiles(
    value_col: str, quantiles: Mapping[str, float]
) -> list[Column]:
    """Aggregate raw rows to the named approximate quantiles, using a single bounded-size sketch."""
    estimates = percentile_approx(value_col, list(quantiles.values()), SKETCH_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
