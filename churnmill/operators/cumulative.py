"""Running totals over groups of any size.

A standard window processes each group in a single task. Here, large groups are split into consecutive ranges.
A small table of per-range totals provides each range's starting offset, so the ranges can run in parallel.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    isnull,
    lit,
    shiftright,
    spark_partition_id,
)

from churnmill.operators.reshape import union_by_name
from churnmill.operators.skew import is_small, get_split_count, compute_range_count
from churnmill.sources.scratch import materialize


def running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """For each column ``c`` in `sum_cols`, add ``c_before`` (sum of the group's preceding rows) and ``c_total``.

    Unless the input is small, it is materialized and its group sizes are measured. If a group is too large
    for one task, Spark's range partitioner creates balanced ranges regardless of the value distribution.
    """
    if is_small(df):
        return _running_totals_within_groups(df, group_cols, order_col, sum_cols)
    df = materialize(df)
    num_ranges = compute_range_count(df, group_cols)
    if num_ranges == 1:
        return _running_totals_within_groups(df, group_cols, order_col, sum_cols)
    ranged_df = df.repartitionByRange(num_ranges, *group_cols, order_col)
    # The range partitioner resamples on each evaluation, so materialize the partition IDs before reusing them.
    ranged_df = materialize(ranged_df.withColumn("_range", spark_partition_id()))
    return _running_totals_across_ranges(ranged_df, group_cols, order_col, sum_cols)


def running_totals_by_hash(
    df: DataFrame, group_cols: Sequence[str], hash_col: Column, sum_cols: Sequence[str]
) -> DataFrame:
    """Compute `running_totals` ordered by `hash_col`, a uniform 64-bit hash that is unique per row.

    The leading bits of the hash already form balanced ranges, so no sampling or materialization is needed.
    """
    ranged_df = df.withColumns(
        {"_ticket": hash_col, "_range": hash_range_id(df.sparkSession, hash_col)}
    )
    return _running_totals_across_ranges(
        ranged_df, group_cols, "_ticket", sum_cols
    ).drop("_ticket")


def hash_range_id(spark: SparkSession, hash_col: Column) -> Column:
    """Return a uniform hash's leading bits as an ordered range ID. Each range holds a fraction of one task's rows."""
    return shiftright(hash_col, 64 - get_split_count(spark).bit_length())


def _running_totals_within_groups(
    df: DataFrame, group_cols: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(order_col)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            f"{name}_before": coalesce(F.sum(name).over(preceding_window), lit(0))
            for name in sum_cols
        }
        | {f"{name}_total": F.sum(name).over(full_window) for name in sum_cols}
    )


def _running_totals_across_ranges(
    df: DataFrame, group_cols: Sequence[str], order_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Compute running totals per range, seeding each with an offset row that sums the group's preceding ranges."""
    range_totals_df = df.groupBy(*group_cols, "_range").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    offsets_df = _running_totals_within_groups(
        range_totals_df, group_cols, "_range", sum_cols
    ).select(
        *group_cols,
        "_range",
        *(col(f"{name}_before").alias(name) for name in sum_cols),
        *(f"{name}_total" for name in sum_cols),
        lit(True).alias("_opens"),
    )
    preceding_window = Window.partitionBy("_range", *group_cols).orderBy(
        desc("_opens"), order_col
    )
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    totals_df = union_by_name([df, offsets_df]).withColumns(
        {f"{name}_before": F.sum(name).over(preceding_window) for name in sum_cols}
        | {
            f"{name}_total": first(f"{name}_total").over(preceding_window)
            for name in sum_cols
        }
    )
    return totals_df.filter(isnull("_opens")).drop("_range", "_opens")
