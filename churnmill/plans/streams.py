"""Plans that replay a table through a streaming job and return the final contents of its sink table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnmill.features.definitions import FEATURES, CUSTOMER_KEY
from churnmill.jobs.refresh import build_feed_publication
from churnmill.jobs.tables import CHURN_MODEL, CUSTOMER_FEATURES
from churnmill.plans.extract import AS_OF, register_production_model, create_workspace
from churnmill.plans.monitoring import SERVED_VERSION
from churnmill.sources.catalog import Namespace
from churnmill.streaming import features, model_alerts, monitoring, scoring
from churnmill.streaming.sources import replay_source


def stream_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream feature updates into the serving table and return its contents."""
    namespace = Namespace.scratch(spark)
    features.publish_updates(
        replay_source(spark, source_dir, "feature_updates"), namespace
    ).awaitTermination()
    return (
        build_feed_publication(namespace)
        .table.read()
        .select(CUSTOMER_KEY, "feature_timestamp", *FEATURES)
    )


def stream_customer_features(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Replay the transaction stream and return the resulting customer features."""
    namespace = create_workspace(spark, source_dir, "raw_customers")
    transactions = replay_source(
        spark, source_dir, "raw_transactions", features.TRANSACTION_COLUMNS
    )
    features.maintain_customer_features(
        transactions, namespace, as_of, keep_invalid=True
    ).awaitTermination()
    return namespace[CUSTOMER_FEATURES.name].select(CUSTOMER_KEY, *FEATURES)


def stream_event_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the event stream and return daily event counts and last-seen timestamps."""
    namespace = Namespace.scratch(spark)
    events = replay_source(
        spark, source_dir, "stream_events", ["event_id", *features.EVENT_COLUMNS]
    )
    features.maintain_event_features(events, namespace).awaitTermination()
    return namespace[features.EVENT_FEATURES.name].select(
        *features.EVENT_FEATURES.keys, "event_count", "last_seen"
    )


def stream_monitoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the inference log and return health metrics per endpoint and 15-minute window."""
    namespace = Namespace.scratch(spark)
    inference_log = replay_source(
        spark, source_dir, "inference_log", monitoring.REQUEST_COLUMNS
    )
    monitoring.monitor_endpoints(
        inference_log, namespace, backfill=True
    ).awaitTermination()
    return namespace[monitoring.WINDOW_HEALTH.name].drop("window_date")


def stream_model_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the inference log and return the latency and drift checks at the end of each 15-minute window."""
    namespace = Namespace.scratch(spark)
    inference_log = replay_source(
        spark, source_dir, "inference_log", model_alerts.REQUEST_COLUMNS
    )
    model_alerts.monitor_model(
        inference_log, namespace, CHURN_MODEL, SERVED_VERSION
    ).awaitTermination()
    return namespace[model_alerts.MODEL_CHECKS.name].drop("subject", "error_message")


def stream_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the event stream and return the production model's prediction for each event."""
    namespace = create_workspace(spark, source_dir, "feature_updates")
    build_feed_publication(namespace).full_copy()
    version = register_production_model(namespace)
    events = replay_source(
        spark, source_dir, "stream_events", ["event_id", *scoring.REQUEST_COLUMNS]
    )
    scoring.score_events(events, namespace, CHURN_MODEL, version).awaitTermination()
    return namespace[scoring.EVENT_PREDICTIONS.name].drop(
        *scoring.EVENT_PREDICTIONS.partition_by
    )
