"""Definitions of the eight churn features, shared by the full, windowed, incremental and streaming jobs.

Every job aggregates a customer's transactions into the same activity totals. The totals are mergeable,
so adding new transactions to stored totals gives exactly the same result as a full recomputation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    try_divide,
    when,
)

from churnmill.functions.conditions import flag
from churnmill.functions.money import from_parts, to_parts

CUSTOMER_KEY = "customer_id"
LABEL = "churn_label"

FEATURE_TYPES = {
    "age": "int",
    "customer_tenure_days": "int",
    "total_transactions_30d": "bigint",
    "total_spend_30d": "double",
    "avg_transaction_value_30d": "double",
    "days_since_last_transaction": "int",
    "is_high_value": "int",
    "is_frequent_buyer": "int",
}
FEATURES = tuple(FEATURE_TYPES)
FEATURES_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in FEATURE_TYPES.items()
)
SPEND = "total_spend_30d"
RECENCY = "days_since_last_transaction"

# Default recency for customers with no dated transaction. Actual recency is not capped at this value.
NO_PURCHASE_RECENCY_DAYS = 999
# Thresholds for the high-value (exclusive) and frequent-buyer (inclusive) flags.
HIGH_VALUE_SPEND = 1000
FREQUENT_BUYER_TRANSACTIONS = 5

ACTIVITY_DDL = (
    "transactions bigint, priced_transactions bigint, spend_blocks double, spend_cents bigint, "
    "last_transaction_date date"
)


def activity_agg_exprs(agg_filter: Column | None = None) -> list[Column]:
    """Return the transaction aggregates. `agg_filter` applies to counts and spend, but not to the last date."""
    agg_filter = lit(True) if agg_filter is None else agg_filter
    amount = when(agg_filter, col("amount"))
    blocks, cents = to_parts(amount)
    return [
        count_if(agg_filter).alias("transactions"),
        count(amount).alias("priced_transactions"),
        F.sum(blocks).alias("spend_blocks"),
        F.sum(cents).alias("spend_cents"),
        F.max("transaction_date").alias("last_transaction_date"),
    ]


def merge_totals_exprs(among: Column | None = None) -> dict[str, Column]:
    """Return the aggregate that merges each activity total across rows, optionally filtered by `among`."""

    def filtered_col(name: str) -> Column:
        return col(name) if among is None else when(among, col(name))

    sum_columns = ("transactions", "priced_transactions", "spend_blocks", "spend_cents")
    sum_exprs = {name: F.sum(filtered_col(name)) for name in sum_columns}
    return sum_exprs | {
        "last_transaction_date": F.max(filtered_col("last_transaction_date"))
    }


def total_spend() -> Column:
    """Return the spend for a row of activity totals, or null if none of its transactions has an amount."""
    return from_parts(col("spend_blocks"), col("spend_cents"))


def date_dependent_features(as_of: Column) -> dict[str, Column]:
    """Return the tenure and recency expressions. Dates after `as_of` give negative day counts."""
    return {
        "customer_tenure_days": datediff(as_of, "customer_since_date"),
        RECENCY: coalesce(
            datediff(as_of, "last_transaction_date"), lit(NO_PURCHASE_RECENCY_DAYS)
        ),
    }


def activity_features(as_of: Column) -> list[Column]:
    """Return the six features derived from the activity totals, using defaults for null totals."""
    transaction_count = coalesce("transactions", lit(0))
    spend = coalesce(total_spend(), lit(0.0))
    return [
        transaction_count.alias("total_transactions_30d"),
        spend.alias(SPEND),
        coalesce(try_divide(spend, "priced_transactions"), lit(0.0)).alias(
            "avg_transaction_value_30d"
        ),
        date_dependent_features(as_of)[RECENCY].alias(RECENCY),
        flag(spend > HIGH_VALUE_SPEND).alias("is_high_value"),
        flag(transaction_count >= FREQUENT_BUYER_TRANSACTIONS).alias(
            "is_frequent_buyer"
        ),
    ]


def all_features(as_of: Column) -> list[Column]:
    """Return all eight feature expressions. Input rows must contain customer master data and activity totals."""
    tenure = date_dependent_features(as_of)["customer_tenure_days"].alias(
        "customer_tenure_days"
    )
    return [col("age"), tenure, *activity_features(as_of)]
