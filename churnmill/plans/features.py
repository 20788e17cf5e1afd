"""Plans that compute customer features and labels."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from churnmill.features import customer, history, labels
from churnmill.features.definitions import FEATURES, CUSTOMER_KEY
from churnmill.features.stored import with_metadata_columns
from churnmill.functions.clock import (
    end_of_day,
    month_ends,
    start_of_day,
    start_of_month,
)
from churnmill.jobs import incremental, intraday, refresh
from churnmill.jobs.feature_table import read_current_features
from churnmill.jobs.tables import CUSTOMER_FEATURES, CUSTOMER_LABELS
from churnmill.plans.extract import AS_OF, sales, create_workspace
from churnmill.quality.validation import FeatureValidationError
from churnmill.sources.catalog import Namespace
from churnmill.sources.files import read_source

logger = logging.getLogger(__name__)

WINDOW_DAYS = 30
HISTORY_MONTHS = 12
# Intraday run hours in UTC. A final run follows at the end of the day.
INTRADAY_HOURS = (2, 14)


def customer_features(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the eight churn features over each customer's full transaction history."""
    return customer.compute_customer_features(*sales(spark, source_dir), as_of)


def customer_features_windowed(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the eight churn features for each customer over a trailing 30-day window."""
    return customer.compute_customer_features(
        *sales(spark, source_dir), as_of, WINDOW_DAYS
    )


def transaction_aggregates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate count, spend, mean amount and last date per buyer, including those not in the customer master."""
    return customer.aggregate_transactions(
        read_source(spark, source_dir, "raw_transactions")
    )


def affected_customers(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the customers whose features are stale because of the last day's transaction changes."""
    transactions, customers = sales(spark, source_dir)
    changes = transactions.filter(col("change_timestamp") > start_of_day(as_of))
    return customer.affected_customers(changes, customers)


def feature_refresh(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Attempt an all-or-nothing refresh, rerun it skipping invalid customers, and return the feature table."""
    namespace = create_workspace(spark, source_dir, "raw_customers", "raw_transactions")
    try:
        refresh.refresh_features(namespace, as_of)
    except FeatureValidationError as error:
        logger.warning(
            "The full run wrote nothing (%s); going on with the valid customers", error
        )
    refresh.refresh_features(namespace, as_of, skip_invalid=True)
    return namespace[CUSTOMER_FEATURES.name].select(CUSTOMER_KEY, *FEATURES)


def nightly_refresh_and_publish(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Seed the feature table from the feature feed, run the nightly job, and return the serving table."""
    namespace = create_workspace(
        spark, source_dir, "raw_customers", "raw_transactions", "feature_updates"
    )
    refresh.seed_from_feed(namespace)
    return (
        refresh.nightly(namespace, as_of)
        .read()
        .select(CUSTOMER_KEY, "feature_timestamp", *FEATURES, "origin")
    )


def incremental_features(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return buyers' features after incremental refreshes up to month start, up to day start, and with no cutoff."""
    namespace = create_workspace(spark, source_dir, "raw_customers", "raw_transactions")
    for cutoff in (start_of_month(as_of), start_of_day(as_of), None):
        incremental.refresh_incrementally(namespace, as_of, cutoff, keep_invalid=True)
    return with_metadata_columns(read_current_features(namespace, as_of)).select(
        CUSTOMER_KEY, *FEATURES, "last_run"
    )


def publish_computed_features(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the serving table after three intraday runs, each publishing only valid, changed rows."""
    namespace = create_workspace(spark, source_dir, "raw_customers", "raw_transactions")
    for run_time in (
        start_of_day(as_of) + timedelta(hours=hour) for hour in INTRADAY_HOURS
    ):
        intraday.refresh_and_publish_changes(
            namespace, as_of, run_time, through=run_time
        )
    intraday.refresh_and_publish_changes(namespace, as_of, end_of_day(as_of))
    return namespace.serving()[CUSTOMER_FEATURES.name].select(
        CUSTOMER_KEY, "feature_timestamp", *FEATURES
    )


def feature_history(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backfill twelve month-end snapshots, rerun the last one, and return the history table."""
    namespace = create_workspace(spark, source_dir, "raw_customers", "raw_transactions")
    dates = month_ends(as_of, HISTORY_MONTHS)
    refresh.backfill_history(namespace, dates)
    return (
        refresh.backfill_history(namespace, dates[-1:])
        .read()
        .select(CUSTOMER_KEY, "feature_date", *FEATURES)
    )


def point_in_time_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute 30-day features for each label, using only transactions known as of the label timestamp."""
    transactions = read_source(spark, source_dir, "raw_transactions")
    return history.compute_point_in_time_features(
        transactions, read_source(spark, source_dir, "customer_labels")
    )


def recent_activity(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute transaction count and spend for each customer with a purchase in the last 60 days."""
    return labels.compute_recent_activity(
        read_source(spark, source_dir, "raw_transactions"), as_of
    )


def churn_risk_score(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each customer's rule-based churn probability from recent activity, segment and tenure."""
    return labels.compute_churn_risk(*sales(spark, source_dir), as_of)


def churn_labels_from_inactivity(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Save and return a labels table that defines churn as 60 days without a transaction."""
    labels_df = labels.compute_inactivity_labels(*sales(spark, source_dir), as_of)
    return Namespace.scratch(spark).save(CUSTOMER_LABELS, labels_df).read()


def churn_labels_sampled(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Save and return a labels table sampled deterministically from the rule-based churn probability."""
    labels_df = labels.generate_synthetic_labels(*sales(spark, source_dir), as_of)
    return Namespace.scratch(spark).save(CUSTOMER_LABELS, labels_df).read()
