"""Customer-level feature computation, producing one row per customer."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_divide

from churnmill.features.definitions import (
    FEATURES,
    CUSTOMER_KEY,
    activity_agg_exprs,
    all_features,
    total_spend,
)
from churnmill.functions.clock import days_before
from churnmill.operators.latest import latest_per_key


def aggregate_transactions(transactions: DataFrame) -> DataFrame:
    """Return the transaction count, total and mean amount, and last transaction date per non-null customer ID."""
    spend = total_spend()
    return (
        transactions.dropna(subset=CUSTOMER_KEY)
        .groupBy(CUSTOMER_KEY)
        .agg(*activity_agg_exprs())
        .select(
            CUSTOMER_KEY,
            col("transactions").alias("transaction_count"),
            spend.alias("total_spend"),
            try_divide(spend, "priced_transactions").alias("avg_transaction_value"),
            "last_transaction_date",
        )
    )


def compute_customer_features(
    transactions: DataFrame,
    customers: DataFrame,
    as_of: date,
    window_days: int | None = None,
) -> DataFrame:
    """Return the ID and all eight features for every customer, including those with no transactions.

    Without `window_days`, the ``_30d`` features cover all input transactions regardless of date, which
    matches how the production models were trained. With it, they cover that many days up to `as_of`,
    recency keeps an unbounded lookback, and transactions with null or future dates are ignored.
    """
    window_filter = None
    if window_days is not None:
        transactions = transactions.filter(col("transaction_date") <= as_of)
        window_filter = col("transaction_date") > days_before(as_of, window_days)
    return compute_customer_activity(transactions, customers, window_filter).select(
        CUSTOMER_KEY, *all_features(lit(as_of))
    )


def compute_customer_activity(
    transactions: DataFrame, customers: DataFrame, agg_filter: Column | None = None
) -> DataFrame:
    """Left-join customers to their activity totals, which are null for customers with no transactions.

    Transactions are aggregated before the join, so partial aggregation reduces a hot key to one row per
    task before the shuffle. The join drops transactions with no matching customer.
    """
    return customers.join(
        transactions.groupBy(CUSTOMER_KEY).agg(*activity_agg_exprs(agg_filter)),
        CUSTOMER_KEY,
        "left",
    )


def affected_customers(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customers with changed transactions, deduplicating the join keys first."""
    return customers.join(
        changes.select(CUSTOMER_KEY).distinct(), CUSTOMER_KEY, "left_semi"
    )


def get_latest_features(updates: DataFrame) -> DataFrame:
    """Deduplicate feature updates, keeping the latest row per customer by `feature_timestamp`."""
    return latest_per_key(
        updates.select(CUSTOMER_KEY, "feature_timestamp", *FEATURES),
        [CUSTOMER_KEY],
        "feature_timestamp",
    )
