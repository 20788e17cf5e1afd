"""Shared plan utilities: extract readers, the default reporting date and the production model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnmill.features.customer import get_latest_features
from churnmill.features.definitions import FEATURES_DDL
from churnmill.jobs.tables import CHURN_LOOKUPS, CHURN_MODEL
from churnmill.ml.logistic import LogisticModel
from churnmill.ml.registry import register_model
from churnmill.sources.catalog import Namespace
from churnmill.sources.files import read_source

# Default reporting date for plans.
AS_OF = date(2025, 12, 31)

# The churn model that was in production when the extract was taken.
PRODUCTION_MODEL = LogisticModel(
    {
        "age": 0.002,
        "customer_tenure_days": 0.0001,
        "total_transactions_30d": -0.15,
        "total_spend_30d": -0.0002,
        "avg_transaction_value_30d": -0.001,
        "days_since_last_transaction": 0.02,
        "is_high_value": -0.3,
        "is_frequent_buyer": -0.4,
    },
    intercept=-0.6931472,
)


def create_workspace(spark: SparkSession, source_dir: str, *tables: str) -> Namespace:
    """Create a scratch namespace with the given source tables attached for reading."""
    return Namespace.scratch(spark).attach(source_dir, *tables)


def sales(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw transactions and customers tables."""
    return read_source(spark, source_dir, "raw_transactions"), read_source(
        spark, source_dir, "raw_customers"
    )


def feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest features for each customer from the upstream feed."""
    return get_latest_features(read_source(spark, source_dir, "feature_updates")).drop(
        "feature_timestamp"
    )


def register_production_model(namespace: Namespace) -> int:
    return register_model(
        namespace, CHURN_MODEL, PRODUCTION_MODEL, CHURN_LOOKUPS, FEATURES_DDL
    )
