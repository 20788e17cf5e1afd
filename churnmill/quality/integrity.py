"""Key uniqueness and referential integrity checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trunc,
    try_divide,
)

from churnmill.features.definitions import CUSTOMER_KEY
from churnmill.functions.stats import total
from churnmill.operators.joins import lookup_join
from churnmill.operators.reshape import union_by_name

# 2^14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
SKETCH_BITS = 14


def key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with the counts of rows, distinct keys and duplicated keys."""
    key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    return key_counts.agg(
        total("_rows").alias("row_count"),
        count("*").alias("distinct_keys"),
        count_if(col("_rows") > 1).alias("repeated_keys"),
    ).withColumn("is_unique", col("repeated_keys") == 0)


def date_span(df: DataFrame, date_col: Column | str) -> DataFrame:
    """Return one row with the first date, the last date and the number of days between them."""
    return df.agg(*_date_span_aggregates(date_col))


def table_summary(df: DataFrame, keys: Sequence[str], date_col: Column) -> DataFrame:
    """Return one row with the row count, distinct key count and date range, for verifying a load."""
    distinct_keys = (
        df.select(*keys).distinct().agg(count("*")).scalar().alias("distinct_keys")
    )
    totals = df.agg(count("*").alias("row_count"), *_date_span_aggregates(date_col))
    return totals.select("row_count", distinct_keys, *totals.columns[1:])


def find_orphans(
    child_df: DataFrame, id_col: str, parent_df: DataFrame, join_key: str = CUSTOMER_KEY
) -> DataFrame:
    """Return distinct `row_id` and key pairs for child rows whose key is null or missing from `parent_df`."""
    child_keys = child_df.select(col(id_col).alias("row_id"), join_key)
    return (
        lookup_join(child_keys, parent_df.select(join_key), [join_key], "left_anti")
        .select("row_id", join_key)
        .distinct()
    )


def customer_coverage(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row comparing the customers in `transactions` with those in the customer table."""
    source_flags = union_by_name(
        [
            transactions.dropna(subset=CUSTOMER_KEY).select(
                CUSTOMER_KEY, lit(True).alias("bought")
            ),
            customers.select(CUSTOMER_KEY, lit(True).alias("known")),
        ]
    )
    customer_flags = source_flags.groupBy(CUSTOMER_KEY).agg(
        F.max("bought").alias("bought"), F.max("known").alias("known")
    )
    return customer_flags.agg(
        count("bought").alias("txn_customers"),
        count("known").alias("total_customers"),
        count_if(col("bought") & col("known")).alias("covered_customers"),
    ).withColumn("coverage_rate", try_divide("covered_customers", "total_customers"))


def monthly_buyers_approx(transactions: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct buyer counts.

    Each month is aggregated into a HyperLogLog sketch of a few kilobytes, so no customer IDs are shuffled and
    the final window function processes only one row per month.
    """
    monthly_sketches = (
        transactions.dropna(subset=[CUSTOMER_KEY, "transaction_date"])
        .groupBy(trunc("transaction_date", "month").alias("month_start"))
        .agg(
            count("*").alias("transaction_count"),
            hll_sketch_agg(CUSTOMER_KEY, SKETCH_BITS).alias("buyers"),
        )
    )
    cumulative_sketch = hll_union_agg("buyers").over(Window.orderBy("month_start"))
    return monthly_sketches.select(
        "month_start",
        "transaction_count",
        hll_sketch_estimate("buyers").alias("monthly_customers"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_customers"),
    )


def _date_span_aggregates(date_col: Column | str) -> list[Column]:
    first_date = F.min(date_col)
    last_date = F.max(date_col)
    return [
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        datediff(last_date, first_date).alias("span_days"),
    ]
