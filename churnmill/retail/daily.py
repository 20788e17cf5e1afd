"""Daily sales time series."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, date_add, desc, greatest, lit

from churnmill.functions.clock import days_before
from churnmill.functions.money import money_sum
from churnmill.operators.reshape import union_by_name

SERIES_DAYS = 365


def daily_metrics(
    transactions: DataFrame, as_of: date, num_days: int = SERIES_DAYS
) -> DataFrame:
    """Compute daily transaction count, revenue and average value for `num_days` through `as_of`, zero-filling gaps."""
    start_date = days_before(as_of, num_days - 1)
    sales = transactions.filter(
        col("transaction_date").between(start_date, as_of)
    ).select(
        col("transaction_date").alias("metric_date"),
        "amount",
        lit(True).alias("is_sale"),
    )
    date_spine = transactions.sparkSession.range(num_days, numPartitions=1).select(
        date_add(lit(start_date), col("id").cast("int")).alias("metric_date"),
        lit(0.0).alias("amount"),
    )
    transaction_count = count("is_sale")
    revenue = money_sum(col("amount"))
    return (
        union_by_name([sales, date_spine])
        .groupBy("metric_date")
        .agg(
            transaction_count.alias("transaction_count"),
            revenue.alias("total_revenue"),
            (revenue / greatest(transaction_count, lit(1))).alias(
                "avg_transaction_value"
            ),
        )
    )


def latest_days(daily_df: DataFrame, num_days: int = 7) -> DataFrame:
    """Return the latest `num_days` rows of a daily time series in descending date order."""
    return daily_df.orderBy(desc("metric_date")).limit(num_days)
