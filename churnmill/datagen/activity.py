"""Shared helpers for generating customer activity: exploding rows and assigning ids and dates."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_sub,
    explode,
    floor,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from churnmill.features.definitions import CUSTOMER_KEY
from churnmill.features.labels import RECENT_DAYS
from churnmill.functions.draws import Draws
from churnmill.operators.cumulative import running_totals_by_hash

HISTORY_DAYS = 365
CHURN_RATE = 0.15
# The mean age in days of an active customer's purchases.
MEAN_PURCHASE_AGE_DAYS = 30


def explode_customers(
    customers: DataFrame, count: Column, id_column: str, first_id: int = 1
) -> DataFrame:
    """Explode each customer into `count` rows, adding the count as `repeats` and a zero-based `ordinal`.

    Consecutive ids are derived from a running total of the counts. Unlike a hash or a multiple of the
    customer id, they cannot collide or overflow, and computing them shuffles only the customer rows.
    """
    totals_df = running_totals_by_hash(
        customers.withColumn("repeats", count), [], xxhash64(CUSTOMER_KEY), ["repeats"]
    )
    ordinals = when(col("repeats") > 0, sequence(lit(0), col("repeats") - 1))
    return (
        totals_df.withColumn("ordinal", explode(ordinals))
        .withColumn(id_column, col("repeats_before") + col("ordinal") + first_id)
        .drop("repeats_before", "repeats_total")
    )


def random_recent_date(
    rng: Draws, as_of: date, mean_age_days: float, history_days: int
) -> Column:
    """Sample a date whose age in whole days is exponentially distributed and capped at `history_days`."""
    age_days = least(
        floor(rng.exponential("age_in_days", mean_age_days)), lit(history_days)
    )
    return date_sub(lit(as_of), age_days.cast("int"))


def add_transaction_dates(
    df: DataFrame, rng: Draws, is_lapsed: Column, as_of: date, history_days: int
) -> DataFrame:
    """Add a random `transaction_date` and drop transactions that predate the customer's signup.

    Dates are at least `RECENT_DAYS` old where `is_lapsed` is true, and skewed toward `as_of` otherwise.
    """
    if history_days <= RECENT_DAYS:
        raise ValueError(
            f"The history must be longer than {RECENT_DAYS} days for anyone to have churned"
        )
    lapsed_date = date_sub(
        lit(as_of), rng.integer("lapsed_age_in_days", RECENT_DAYS, history_days - 1)
    )
    txn_date = when(is_lapsed, lapsed_date).otherwise(
        random_recent_date(rng, as_of, MEAN_PURCHASE_AGE_DAYS, history_days)
    )
    return df.withColumn("transaction_date", txn_date).filter(
        "transaction_date >= customer_since_date"
    )
