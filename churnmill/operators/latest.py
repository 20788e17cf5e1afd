"""Deduplicate to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: Column | str
) -> DataFrame:
    """Return the row with the greatest non-null `order_col` for each key, preserving nulls in its other columns.

    Using an aggregate instead of a window lets each task reduce a hot key to one row before the shuffle.
    One ``max_by`` per column, instead of one over a struct, keeps it a hash aggregate and lets Spark
    prune unused columns. Every ``max_by`` selects the same row, even when there are ties.
    """
    agg_exprs = [
        max_by(name, order_col).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)
