"""Freshness metrics for served features."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from churnmill.features.definitions import CUSTOMER_KEY
from churnmill.functions.clock import minutes_between
from churnmill.monitoring.operations import has_status
from churnmill.operators.joins import as_of_join


def serving_lag(
    served_df: DataFrame, updates_df: DataFrame, now: datetime
) -> DataFrame:
    """Return one row with the serving table's lag as of `now` and the number of customers stale or missing in it."""
    latest_df = updates_df.groupBy(CUSTOMER_KEY).agg(
        F.max("feature_timestamp").alias("newest")
    )
    joined_df = served_df.select(
        CUSTOMER_KEY, col("feature_timestamp").alias("served")
    ).join(latest_df, CUSTOMER_KEY, "full")
    return joined_df.agg(
        count("served").alias("served_customers"),
        F.max("served").alias("latest_feature"),
        minutes_between(F.max("served"), lit(now)).alias("lag_minutes"),
        count_if(isnull("served") | (col("newest") > col("served"))).alias(
            "customers_behind"
        ),
    )


def sync_status(publish_runs_df: DataFrame, now: datetime) -> DataFrame:
    """Return each published table's latest run status, last successful sync time and minutes since that sync."""
    last_sync = F.max(when(has_status("success"), col("run_timestamp")))
    return (
        publish_runs_df.dropna(subset=["published_table", "run_timestamp"])
        .groupBy("published_table")
        .agg(
            max_by("status", struct("run_timestamp", "run_id")).alias("sync_status"),
            last_sync.alias("last_sync_time"),
            minutes_between(last_sync, lit(now)).alias("minutes_since_sync"),
        )
    )


def request_feature_lag(
    log: DataFrame, updates_df: DataFrame, features: Sequence[str] = ()
) -> DataFrame:
    """Return the latest feature row available at the time of each distinct request, and its age in minutes."""
    joined_df = as_of_join(
        log.select("request_id", CUSTOMER_KEY, "prediction_timestamp"),
        updates_df,
        [CUSTOMER_KEY],
        at="prediction_timestamp",
        known_from="update_timestamp",
        newest_by="feature_timestamp",
        columns=["feature_timestamp", *features],
    )
    lag = minutes_between("feature_timestamp", "prediction_timestamp")
    return (
        joined_df.withColumn("lag_minutes", lag).drop("prediction_timestamp").distinct()
    )
