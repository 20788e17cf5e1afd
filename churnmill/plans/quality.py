"""Plans that validate and profile the tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnmill.features.definitions import CUSTOMER_KEY
from churnmill.jobs import ingest
from churnmill.operators.reshape import union_by_name, union_with_source
from churnmill.plans.extract import AS_OF, feature_table, sales, create_workspace
from churnmill.quality import integrity, profiles, row_rules, validation
from churnmill.retail.daily import daily_metrics
from churnmill.sources.files import read_source
from churnmill.sources.schemas import SOURCE_KEYS
from churnmill.sources.scratch import materialize

CATEGORICAL_COLUMNS = {
    "raw_customers": ["segment", "shopper_segment"],
    "products": ["category"],
    "raw_transactions": ["channel", "is_promotion"],
}


def validate_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the feature table's invalid rows per rule, and which failure would block a write."""
    return validation.validation_report(feature_table(spark, source_dir))


def null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nulls per column in the feature feed, customers and transactions, excluding each table's ID column."""
    id_columns = {
        "feature_updates": CUSTOMER_KEY,
        "raw_customers": CUSTOMER_KEY,
        "raw_transactions": "transaction_id",
    }
    counts = {
        name: validation.null_counts(
            read_source(spark, source_dir, name), [id_columns[name]]
        )
        for name in id_columns
    }
    return union_with_source("table_name", counts)


def raw_rule_violations(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return customers and transactions that violate a range or date rule, and log the counts as warnings."""
    violations = materialize(
        row_rules.find_raw_violations(*sales(spark, source_dir), as_of)
    )
    row_rules.log_violations(violations)
    return violations


def clean_transactions(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the stored accepted and quarantined transactions with their delivery counts and validation results."""
    output_tables = ingest.clean_transactions(
        create_workspace(spark, source_dir, "raw_transactions", "raw_customers"), as_of
    )
    transactions = union_by_name(table.read() for table in output_tables)
    return transactions.select(
        "transaction_id",
        CUSTOMER_KEY,
        "amount",
        "transaction_date",
        "deliveries",
        "verdict",
    )


def key_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the row count with the distinct key count for each table that declares a key."""
    reports = {
        name: integrity.key_uniqueness(read_source(spark, source_dir, name), keys)
        for name, keys in SOURCE_KEYS.items()
    }
    return union_with_source("table_name", reports)


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find transactions and labels with no matching customer."""
    customers = read_source(spark, source_dir, "raw_customers")
    id_columns = {"raw_transactions": "transaction_id", "customer_labels": CUSTOMER_KEY}
    orphans = {
        name: integrity.find_orphans(
            read_source(spark, source_dir, name), id_columns[name], customers
        )
        for name in id_columns
    }
    return union_with_source("table_name", orphans)


def customer_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the number of customers seen in transactions with the total customer count."""
    return integrity.customer_coverage(*sales(spark, source_dir))


def customer_coverage_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate monthly and cumulative distinct buyer counts."""
    return integrity.monthly_buyers_approx(
        read_source(spark, source_dir, "raw_transactions")
    )


def date_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first and last transaction dates and the number of days between them."""
    return integrity.date_span(
        read_source(spark, source_dir, "raw_transactions"), "transaction_date"
    )


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize customer ages and join dates."""
    return profiles.customer_profile(read_source(spark, source_dir, "raw_customers"))


def transaction_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize transaction amounts and dates."""
    return profiles.transaction_profile(*sales(spark, source_dir))


def label_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report label coverage and the churn rate."""
    return profiles.label_profile(read_source(spark, source_dir, "customer_labels"))


def daily_profile(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize the year's daily metrics."""
    return profiles.daily_profile(
        daily_metrics(read_source(spark, source_dir, "raw_transactions"), as_of)
    )


def activity_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the mean and spread of activity per buyer."""
    return profiles.activity_calibration(
        read_source(spark, source_dir, "raw_transactions")
    )


def value_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute value counts and proportions for segment, product category, channel and promotion flag."""
    return union_by_name(
        profiles.value_distribution(read_source(spark, source_dir, name), columns)
        for name, columns in CATEGORICAL_COLUMNS.items()
    )
