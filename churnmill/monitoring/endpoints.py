"""Health metrics for serving endpoints, computed from the request log."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    max_by,
    try_divide,
    unix_micros,
)

from churnmill.functions.clock import MINUTES_PER_DAY
from churnmill.functions.conditions import holds
from churnmill.functions.stats import total
from churnmill.monitoring.predictions import (
    LATENCY_COLUMN,
    LATENCY_QUANTILES,
    is_positive,
    latency_percentiles,
)
from churnmill.operators.percentiles import mean, rank_values

MIN_ERROR_STATUS = 400
READY = "READY"
# A healthy endpoint is ready and stays below both thresholds.
ERROR_RATE_LIMIT = 0.05
P95_LATENCY_LIMIT_MS = 500

# The sentinel is in epoch microseconds and precedes year 1. ID_SPAN exceeds any difference between 64-bit IDs.
NULL_TIMESTAMP_SENTINEL = -(10**17)
ID_SPAN = Decimal(2**64)


def count_requests(requests_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate requests by group and latency. Results from multiple batches can be unioned."""
    return requests_df.groupBy(*group_cols, LATENCY_COLUMN).agg(
        count("*").alias("rows"),
        count_if(col("status_code") >= MIN_ERROR_STATUS).alias("errors"),
        count_if(is_positive()).alias("positives"),
        F.max(_request_sort_key()).alias("last_request"),
        max_by(col("endpoint_state") == READY, _request_sort_key()).alias(
            "last_was_ready"
        ),
    )


def merge_request_counts(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge unioned `count_requests` results into one row per group and latency."""
    return counts_df.groupBy(*group_cols, LATENCY_COLUMN).agg(
        *(F.sum(name).alias(name) for name in ("rows", "errors", "positives")),
        F.max("last_request").alias("last_request"),
        max_by("last_was_ready", "last_request").alias("last_was_ready"),
    )


def compute_health(
    counts_df: DataFrame, group_cols: Sequence[str], window_minutes: int
) -> DataFrame:
    """Compute traffic, error rate, exact latency percentiles and health status per group of `count_requests`.

    Readiness is the endpoint state at the group's latest request. A group with no latency data is
    unhealthy. `window_minutes` is the duration that each group covers.
    """
    metrics_df = (
        rank_values(counts_df, group_cols, LATENCY_COLUMN)
        .groupBy(*group_cols)
        .agg(
            total("rows").alias("requests"),
            (total("rows") / window_minutes).alias("requests_per_minute"),
            try_divide(F.sum("errors"), F.sum("rows")).alias("error_rate"),
            try_divide(F.sum("positives"), F.sum("rows")).alias("positive_rate"),
            mean(LATENCY_COLUMN).alias("avg_latency_ms"),
            *latency_percentiles(*LATENCY_QUANTILES),
            holds(max_by("last_was_ready", "last_request")).alias("is_ready"),
        )
    )
    within_limits = (col("error_rate") < ERROR_RATE_LIMIT) & (
        col("p95_latency_ms") < P95_LATENCY_LIMIT_MS
    )
    return metrics_df.withColumn("is_healthy", holds(col("is_ready") & within_limits))


def compute_daily_health(log_df: DataFrame) -> DataFrame:
    """Run `compute_health` per endpoint and day. Batch predictions have no endpoint and are excluded."""
    group_cols = ["endpoint_name", "prediction_date"]
    return compute_health(
        count_requests(log_df.filter(isnotnull("endpoint_name")), group_cols),
        group_cols,
        MINUTES_PER_DAY,
    )


def _request_sort_key() -> Column:
    """Build a numeric key that orders requests by timestamp (nulls first), then by ID.

    Taking the maximum of a struct instead would force a sort of the log.
    """
    micros = coalesce(unix_micros("prediction_timestamp"), lit(NULL_TIMESTAMP_SENTINEL))
    return micros.cast("decimal(18, 0)") * lit(ID_SPAN) + col("request_id")
