"""Skew detection and partition sizing. These affect only how work is distributed, never the results."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping_id

from churnmill.functions.conditions import all_of, isin_null_safe

# A key or group with at most this many rows is never split.
GROUP_LIMIT_SETTING = "spark.churnmill.maxGroupRows"
DEFAULT_GROUP_LIMIT = 100_000

# A group's splits are hash-partitioned, so several per task are needed to balance the load.
SPLITS_PER_TASK = 8
# Any key outside the 1,000 largest holds under 0.1% of the rows and is joined as usual.
MAX_HOT_KEYS = 1_000
# Expected sample size for a key exactly at the group limit, giving an estimation error of about 10%.
SAMPLED_ROWS_AT_LIMIT = 100


def get_max_group_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_split_count(spark: SparkSession) -> int:
    """Return the number of splits for a large group."""
    return SPLITS_PER_TASK * get_shuffle_partitions(spark)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size.

    Does not trigger a job. PySpark has no public API for this statistic, which Spark uses to pick a join strategy.
    """
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_small(rows: DataFrame) -> bool:
    """Whether Spark estimates the rows to fit any one task, by ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def compute_range_count(rows: DataFrame, group_cols: Sequence[str]) -> int:
    """Return the number of ranges: 1 unless a group exceeds both the group limit and the average rows per task."""
    spark = rows.sparkSession
    largest_size, total_rows = (
        rows.groupBy(*group_cols).count().agg(F.max("count"), F.sum("count")).first()
    )
    if largest_size is None or largest_size <= max(
        get_max_group_rows(spark), total_rows / get_shuffle_partitions(spark)
    ):
        return 1
    return SPLITS_PER_TASK * min(
        get_shuffle_partitions(spark), math.ceil(total_rows / get_max_group_rows(spark))
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are none. Null counts as a key.

    A key is hot if its row count exceeds both the group limit and the table's average rows per split. Only
    the key columns are read, and only a small sample of them is shuffled.
    """
    if is_small(rows):
        return None
    max_group_rows = get_max_group_rows(rows.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_AT_LIMIT / max_group_rows)
    sample_df = rows.select(*keys).sample(fraction, seed=0)
    counts_df = sample_df.groupingSets([keys, []], *keys).agg(
        count("*").alias("_rows"), grouping_id().alias("_is_total")
    )
    over_limit_df = counts_df.filter(col("_rows") > max_group_rows * fraction).orderBy(
        desc("_is_total"), desc("_rows")
    )
    top_counts = over_limit_df.limit(1 + MAX_HOT_KEYS).collect()
    hot_keys = [
        row
        for row in top_counts[1:]
        if row["_rows"] > top_counts[0]["_rows"] / get_split_count(rows.sparkSession)
    ]
    return (
        all_of(isin_null_safe(col(key), {row[key] for row in hot_keys}) for key in keys)
        if hot_keys
        else None
    )
