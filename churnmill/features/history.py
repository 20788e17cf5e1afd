"""Historical snapshots and point-in-time features. No row depends on events after its as-of time."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    get,
    isnotnull,
    isnull,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from churnmill.features.definitions import (
    CUSTOMER_KEY,
    LABEL,
    activity_features,
    activity_agg_exprs,
    all_features,
    merge_totals_exprs,
)
from churnmill.functions.clock import utc_date
from churnmill.functions.conditions import bucket_index
from churnmill.operators.joins import lookup_join


def compute_feature_snapshots(
    transactions: DataFrame, customers: DataFrame, dates: Iterable[date]
) -> DataFrame:
    """Compute features as of each `feature_date` for customers who had signed up by then.

    Transactions are scanned once, regardless of the number of dates. Each is assigned to the first snapshot
    that includes it, then carried forward by a running total over at most one row per customer and date.
    Snapshots with no new activity for a customer are only filled in after the last shuffle.
    """
    dates = sorted(set(dates))
    if not dates:
        raise ValueError("At least one snapshot date is needed")
    increments = (
        transactions.filter(
            isnotnull(CUSTOMER_KEY) & (col("transaction_date") <= dates[-1])
        )
        .groupBy(
            CUSTOMER_KEY,
            bucket_index(col("transaction_date"), dates[:-1]).alias("changed_in"),
        )
        .agg(*activity_agg_exprs())
    )
    customer_window = Window.partitionBy(CUSTOMER_KEY).orderBy("changed_in")
    cumulative_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = increments.withColumns(
        {
            name: agg_expr.over(cumulative_window)
            for name, agg_expr in merge_totals_exprs().items()
        }
        | {
            "is_first": row_number().over(customer_window) == 1,
            "next_change": lead("changed_in").over(customer_window),
        }
    )

    # Forward-fill each row until the next change. A customer's first row also generates the earlier, empty snapshots.
    first_snapshot = when(~col("is_first"), col("changed_in")).otherwise(0)
    last_snapshot = coalesce("next_change", lit(len(dates))) - 1
    has_transactions = col("snapshot") >= col("changed_in")
    return (
        customers.join(running_totals, CUSTOMER_KEY, "left")
        .withColumn("snapshot", explode(sequence(first_snapshot, last_snapshot)))
        .withColumn("feature_date", get(lit(dates), "snapshot"))
        .filter(
            isnull("customer_since_date")
            | (col("customer_since_date") <= col("feature_date"))
        )
        .withColumns(
            {name: when(has_transactions, col(name)) for name in merge_totals_exprs()}
        )
        .select(CUSTOMER_KEY, "feature_date", *all_features(col("feature_date")))
    )


def compute_point_in_time_features(
    transactions: DataFrame, labels: DataFrame, window_days: int = 30
) -> DataFrame:
    """Join each timestamped label to the activity features as of its timestamp.

    Transactions are filtered on both event date and arrival time, so training cannot see late-arriving
    data that would have been unavailable at serving time. `labels` must have one row per customer.
    """
    timestamped_labels = labels.dropna(subset="label_timestamp").withColumn(
        "label_date", utc_date("label_timestamp")
    )
    available_transactions = lookup_join(
        transactions.select(
            CUSTOMER_KEY, "amount", "transaction_date", "change_timestamp"
        ),
        timestamped_labels.select(CUSTOMER_KEY, "label_timestamp", "label_date"),
        [CUSTOMER_KEY],
        "inner",
    ).filter("change_timestamp <= label_timestamp AND transaction_date <= label_date")
    totals = available_transactions.groupBy(CUSTOMER_KEY).agg(
        *activity_agg_exprs(datediff("label_date", "transaction_date") < window_days)
    )
    return timestamped_labels.join(totals, CUSTOMER_KEY, "left").select(
        CUSTOMER_KEY, LABEL, "label_date", *activity_features(col("label_date"))
    )
