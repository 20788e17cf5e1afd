"""Plans that load, merge, publish, look up and maintain tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from churnmill.features.customer import get_latest_features
from churnmill.features.definitions import (
    FEATURES,
    FEATURES_DDL,
    CUSTOMER_KEY,
    RECENCY,
    SPEND,
)
from churnmill.functions.clock import start_of_month
from churnmill.jobs import erasure, ingest, refresh
from churnmill.jobs.tables import CUSTOMER_FEATURES
from churnmill.operators.latest import latest_per_key
from churnmill.operators.reshape import union_with_source
from churnmill.plans.extract import AS_OF, feature_table, create_workspace
from churnmill.sources.catalog import Namespace, Table, TableSpec
from churnmill.sources.files import read_source, source_path
from churnmill.sources.schemas import SOURCE_KEYS, SOURCE_SCHEMAS
from churnmill.store import describe, maintenance
from churnmill.store.lookups import FeatureLookup, apply_lookups
from churnmill.store.merge import SchemaChange, merge_actions, upsert
from churnmill.store.schema_check import schema_report
from churnmill.store.serving import Publication

# The feature table's original schema, from before customer IDs needed 64 bits.
NARROW_KEY_SCHEMA = f"{CUSTOMER_KEY} int, {FEATURES_DDL}"
# Six range buckets of six files each, so a filter on either clustering column scans about a quarter of the table.
CLUSTERED_FILES = 36
# Source tables that contain customer data, excluding the customer master.
PERSONAL_TABLES = (
    "raw_transactions",
    "basket_lines",
    "customer_labels",
    "feature_updates",
    "stream_events",
    "inference_log",
    "ab_assignments",
    "ab_outcomes",
)


def setup_feature_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the feature table, populate it from the feature feed, rerun setup, and describe its columns."""
    namespace = Namespace.scratch(spark)
    refresh.setup_feature_store(namespace).append(feature_table(spark, source_dir))
    return describe.describe_columns(refresh.setup_feature_store(namespace))


def load_raw_tables(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Load the raw tables and daily metrics, and report their row counts, key counts and date ranges."""
    return ingest.load_raw_tables(Namespace.scratch(spark), source_dir, as_of)


def describe_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each source table's key, description and size from the catalog."""
    return describe.describe_tables(
        create_workspace(spark, source_dir, *SOURCE_SCHEMAS)
    )


def table_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten transactions with the lowest IDs."""
    return describe.preview(
        create_workspace(spark, source_dir, "raw_transactions").table(
            "raw_transactions"
        ),
        10,
    )


def feature_upsert(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Upsert updates since the start of the month and return the feature table with each key's merge action."""
    updates = read_source(spark, source_dir, "feature_updates")
    is_first_batch = col("update_timestamp") < start_of_month(as_of)
    table = Namespace.scratch(spark).save(
        CUSTOMER_FEATURES, get_latest_features(updates.filter(is_first_batch))
    )
    new_updates = updates.filter(~is_first_batch)
    actions = merge_actions(table.read(), new_updates, [CUSTOMER_KEY])
    upsert(
        table,
        latest_per_key(new_updates, [CUSTOMER_KEY], "feature_timestamp"),
        SchemaChange.KEEP_STORED,
    )
    return table.read().join(actions, CUSTOMER_KEY)


def upsert_add_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the feature table after an upsert adds the customer master's income and email subscription columns."""
    table = _save_feature_table(spark, source_dir)
    batch = read_source(spark, source_dir, "raw_customers").select(
        CUSTOMER_KEY, "age", "income", "email_subscriber"
    )
    upsert(table, batch, SchemaChange.ADD_COLUMNS)
    return table.read()


def upsert_replace_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the feature table after an upsert replaces its schema with demographic columns, preserving all keys."""
    table = _save_feature_table(spark, source_dir)
    customers = read_source(spark, source_dir, "raw_customers")
    upsert(
        table,
        customers.select(CUSTOMER_KEY, col("age").cast("bigint"), "segment", "city"),
        SchemaChange.REPLACE,
    )
    return table.read()


def schema_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the Parquet schemas of the feature feed and customer master with the 32-bit key schema."""
    target_schema = StructType.fromDDL(NARROW_KEY_SCHEMA)
    reports = {
        name: schema_report(
            target_schema, spark.read.parquet(source_path(source_dir, name))
        )
        for name in ("feature_updates", "raw_customers")
    }
    return union_with_source("source_table", reports)


def publish_serving_table(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the serving table after a mid-month full copy followed by an incremental refresh."""
    publication = refresh.build_feed_publication(
        create_workspace(spark, source_dir, "feature_updates")
    )
    publication.full_copy(arrived_before=start_of_month(as_of).replace(day=15))
    publication.increment()
    return publication.table.read().select(
        CUSTOMER_KEY, "feature_timestamp", *FEATURES, "refresh_number"
    )


def erase_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy the customer data tables, erase customers missing from the customer master, and report the deletions."""
    namespace = Namespace.scratch(spark)
    specs = (
        TableSpec(name, "A copy of the source table", SOURCE_KEYS.get(name, ()))
        for name in PERSONAL_TABLES
    )
    copies = {spec: read_source(spark, source_dir, spec.name) for spec in specs}
    copies[CUSTOMER_FEATURES] = feature_table(spark, source_dir)
    for staged_table in ingest.stage_tables(namespace, copies).values():
        staged_table.publish()
    Publication(namespace, CUSTOMER_FEATURES.name, "serving_features").full_copy()
    orphaned_customers = erasure.find_orphaned_customers(
        read_source(spark, source_dir, "raw_customers"), namespace
    )
    return erasure.erase_customers(namespace, orphaned_customers).drop(
        "namespace", "earlier_versions"
    )


def compact_and_analyze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the inference log as one file per day, compact it, compute table statistics, and return its rows."""
    spec = TableSpec(
        "inference_log",
        "Requests answered by the models",
        schema=SOURCE_SCHEMAS["inference_log"],
    )
    table = Namespace.scratch(spark).ensure(spec)
    table.append_loads(
        read_source(spark, source_dir, "inference_log"), "prediction_date"
    )
    maintenance.compact(table)
    table.analyze()
    return table.read()


def cluster_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster the feature table by customer key and recency, and return each row with its file number."""
    table = _save_feature_table(spark, source_dir)
    maintenance.cluster(table, [CUSTOMER_KEY, RECENCY], min_files=CLUSTERED_FILES)
    return describe.with_file_numbers(table)


def feature_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each logged request to its customer's activity features and demographics."""
    tables = {
        "features": feature_table(spark, source_dir),
        "customers": read_source(spark, source_dir, "raw_customers"),
    }
    lookups = [
        FeatureLookup("features", [SPEND, RECENCY, "is_high_value"]),
        FeatureLookup("customers", ["segment", "income"]),
    ]
    return apply_lookups(
        read_source(spark, source_dir, "inference_log").select(
            "request_id", CUSTOMER_KEY
        ),
        lookups,
        tables,
    )


def point_in_time_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each label to the feature values as of its label timestamp."""
    lookup = FeatureLookup(
        "history", ["feature_timestamp", *FEATURES], as_of_column="label_timestamp"
    )
    tables = {"history": read_source(spark, source_dir, "feature_updates")}
    return apply_lookups(
        read_source(spark, source_dir, "customer_labels"), [lookup], tables
    )


def _save_feature_table(spark: SparkSession, source_dir: str) -> Table:
    return Namespace.scratch(spark).save(
        CUSTOMER_FEATURES, feature_table(spark, source_dir)
    )
