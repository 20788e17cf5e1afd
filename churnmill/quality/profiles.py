"""Raw table profiles for the data quality report. Duplicate rows and invalid values are included."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    isnull,
    stddev_samp,
    try_divide,
)

from churnmill.features.customer import aggregate_transactions
from churnmill.features.definitions import LABEL
from churnmill.functions.money import money_sum
from churnmill.quality.validation import has_invalid_age

SUSPICIOUS_AMOUNT = 10_000


def customer_profile(customers: DataFrame) -> DataFrame:
    """Return a one-row summary of customer ages and signup dates."""
    return customers.agg(
        count("*").alias("total_customers"),
        count_if(isnull("age")).alias("null_ages"),
        count_if(has_invalid_age()).alias("invalid_ages"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        avg("age").alias("avg_age"),
        F.min("customer_since_date").alias("earliest_customer"),
        F.max("customer_since_date").alias("latest_customer"),
    )


def transaction_profile(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Return a one-row summary of transaction amounts, dates and transactions per customer."""
    amount = col("amount")
    return transactions.agg(
        count("*").alias("total_transactions"),
        count_if(amount < 0).alias("negative_amounts"),
        count_if(amount > SUSPICIOUS_AMOUNT).alias("suspicious_high"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        try_divide(money_sum(amount), count(amount)).alias("avg_amount"),
        money_sum(amount).alias("total_revenue"),
        F.min("transaction_date").alias("first_txn"),
        F.max("transaction_date").alias("last_txn"),
    ).select(
        "*",
        datediff("last_txn", "first_txn").alias("date_span_days"),
        try_divide("total_transactions", customers.agg(count("*")).scalar()).alias(
            "txns_per_customer"
        ),
    )


def label_profile(labels: DataFrame) -> DataFrame:
    """Return a one-row summary of label coverage. The churn rate excludes labels other than 0 and 1."""
    churned_count = count_if(col(LABEL) == 1)
    active_count = count_if(col(LABEL) == 0)
    return labels.agg(
        count("*").alias("customers_with_labels"),
        churned_count.alias("churned_count"),
        active_count.alias("active_count"),
        try_divide(churned_count, churned_count + active_count).alias("churn_rate"),
    )


def daily_profile(daily_metrics: DataFrame) -> DataFrame:
    """Return one row with the day count, date range, and average daily transaction count and revenue."""
    return daily_metrics.agg(
        count("*").alias("num_days"),
        F.min("metric_date").alias("first_date"),
        F.max("metric_date").alias("last_date"),
        avg("transaction_count").alias("avg_daily_transactions"),
        try_divide(money_sum(col("total_revenue")), count("*")).alias(
            "avg_daily_revenue"
        ),
    )


def activity_calibration(transactions: DataFrame) -> DataFrame:
    """Return one row of per-buyer activity statistics, used to calibrate synthetic data against real data."""
    return aggregate_transactions(transactions).agg(
        count("*").alias("buyers"),
        avg("transaction_count").alias("avg_txns"),
        stddev_samp("transaction_count").alias("std_txns"),
        avg("total_spend").alias("avg_spend"),
    )


def value_distribution(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count and share of each value per column. Values are cast to string, and nulls are included."""
    counts = (
        df.select(*(col(name).cast("string") for name in columns))
        .unpivot([], list(columns), "column_name", "column_value")
        .groupBy("column_name", "column_value")
        .agg(count("*").alias("row_count"))
    )
    return counts.withColumn(
        "row_share", try_divide("row_count", df.agg(count("*")).scalar())
    )
