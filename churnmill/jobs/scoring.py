"""Batch scoring of customers with a registered model."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from churnmill.features.customer import get_latest_features
from churnmill.features.definitions import CUSTOMER_KEY
from churnmill.functions.clock import utc_now
from churnmill.functions.stats import round_to_decimals
from churnmill.jobs.feature_table import CurrentTables
from churnmill.jobs.prediction_log import append_predictions
from churnmill.jobs.refresh import refresh_features
from churnmill.jobs.tables import (
    CHURN_LOOKUPS,
    CHURN_MODEL,
    CHURN_PREDICTIONS,
    CUSTOMER_FEATURES,
    CUSTOMER_LABELS,
)
from churnmill.jobs.training import register_with_lookups
from churnmill.ml.logistic import fit_logistic
from churnmill.ml.registry import load_model
from churnmill.ml.training_set import TrainingSet
from churnmill.quality.validation import is_valid
from churnmill.sources.catalog import Namespace, Table
from churnmill.sources.scratch import cached
from churnmill.store.lookups import Tables, apply_lookups

PROBABILITY_DECIMALS = 6


def truncate_probabilities(
    scored_df: DataFrame, decimals: int | None = PROBABILITY_DECIMALS
) -> DataFrame:
    """Round the churn probability for downstream consumers. The prediction is based on the unrounded value."""
    if decimals is None:
        return scored_df
    return scored_df.withColumn(
        "churn_probability", round_to_decimals(col("churn_probability"), decimals)
    )


def score_batch(
    namespace: Namespace,
    model_name: str = CHURN_MODEL,
    version: int | None = None,
    *,
    keys: DataFrame | None = None,
    as_of: date | None = None,
    tables: Tables | None = None,
    decimals: int | None = PROBABILITY_DECIMALS,
) -> Table:
    """Score `keys` (all customers by default) with a registered model and overwrite the predictions table.

    Features are looked up in `tables`, which defaults to the namespace's tables as of `as_of` or the latest refresh.
    """
    keys = namespace["raw_customers"].select(CUSTOMER_KEY) if keys is None else keys
    scored_df = load_model(namespace, model_name, version).score(
        keys, tables or CurrentTables(namespace, as_of)
    )
    return namespace.save(
        CHURN_PREDICTIONS, truncate_probabilities(scored_df, decimals)
    )


def get_feed_as_of(namespace: Namespace, timestamp: datetime) -> Tables:
    """Return the upstream feed as of `timestamp`, with its latest features standing in for the feature table."""
    updates_df = namespace["feature_updates"].filter(
        col("feature_timestamp") <= timestamp
    )
    return {
        "feature_updates": updates_df,
        CUSTOMER_FEATURES.name: get_latest_features(updates_df),
    }


def log_predictions(
    namespace: Namespace,
    scored_at: datetime,
    model_name: str = CHURN_MODEL,
    version: int | None = None,
    tables: Tables | None = None,
) -> Table:
    """Score all customers at `scored_at`, as `score_batch` does for that date, and append to the prediction log.

    Midnight UTC counts as the end of the previous day. Reruns are idempotent and add no rows.
    """
    model = load_model(namespace, model_name, version)
    as_of = (scored_at.astimezone(UTC) - timedelta.resolution).date()
    scored_df = model.score(
        namespace["raw_customers"].select(CUSTOMER_KEY),
        tables or CurrentTables(namespace, as_of),
        scored_at,
    )
    return append_predictions(
        namespace, scored_df, model.name, model.version, scored_at
    )


def refresh_valid_features(
    namespace: Namespace, as_of: date, through: datetime | None = None
) -> Tables:
    """Refresh valid features and return the namespace's tables, with the feature table filtered to refreshed rows.

    Customers whose features have become invalid keep their stale row in storage but are excluded from the result.
    """
    started_at = utc_now()
    refresh_features(namespace, as_of, skip_invalid=True, through=through)
    return CurrentTables(namespace, as_of, updated_since=started_at)


def score_valid_customers(
    namespace: Namespace, model_name: str, version: int | None, refreshed_tables: Tables
) -> Table:
    """Run `score_batch` on the output of `refresh_valid_features`, with unrounded probabilities and `is_valid`."""
    customers_df = apply_lookups(
        namespace["raw_customers"].select(CUSTOMER_KEY), CHURN_LOOKUPS, refreshed_tables
    )
    keys = customers_df.select(CUSTOMER_KEY, is_valid().alias("is_valid"))
    return score_batch(
        namespace,
        model_name,
        version,
        keys=keys,
        tables=refreshed_tables,
        decimals=None,
    )


def run_end_to_end_pipeline(
    namespace: Namespace, source_dir: str, as_of: date
) -> Table:
    """Store the valid features from a source extract, train on all labels, register the model, and score.

    Customers with invalid features in this run have `is_valid` set to false, are excluded from training and get no
    prediction, even if the feature table still has a row from an earlier run.
    """
    namespace.attach(source_dir, "raw_customers", "raw_transactions", "customer_labels")
    refreshed_tables = refresh_valid_features(namespace, as_of)
    training_set = TrainingSet.create(
        namespace[CUSTOMER_LABELS.name], CHURN_LOOKUPS, refreshed_tables
    )
    with cached(training_set.examples()) as examples_df:
        model = fit_logistic(examples_df, training_set.features, training_set.label)
    version = register_with_lookups(namespace, CHURN_MODEL, model, training_set)
    return score_valid_customers(namespace, CHURN_MODEL, version, refreshed_tables)
