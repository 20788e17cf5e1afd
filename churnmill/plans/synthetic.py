"""Plans that generate synthetic data based on an extract's customers or row counts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from churnmill.datagen import events, transactions
from churnmill.datagen.customers import generate_shoppers
from churnmill.datagen.datasets import ChurnDataset, ShopDataset
from churnmill.datagen.experiments import generate_outcomes
from churnmill.datagen.products import generate_products
from churnmill.functions.clock import end_of_day
from churnmill.jobs import synthetic
from churnmill.jobs.tables import RAW_CUSTOMERS
from churnmill.operators.reshape import union_by_name
from churnmill.plans.extract import AS_OF, create_workspace
from churnmill.sources.catalog import Namespace, Table
from churnmill.sources.files import read_source


def gen_customers(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Double a scratch copy of the customer table with synthetic customers and return the new rows."""
    customers = read_source(spark, source_dir, "raw_customers")
    table = Namespace.scratch(spark).save(RAW_CUSTOMERS, customers)
    return synthetic.append_customers(table, customers.count(), as_of)


def gen_segmented_customers(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Generate shoppers in five segments, roughly matching the customer table's row count."""
    return generate_shoppers(
        spark, _source_row_count(spark, source_dir, "raw_customers"), as_of
    )


def gen_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generate a synthetic product for each ID in the product catalog."""
    return generate_products(read_source(spark, source_dir, "products"))


def gen_transactions(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Generate a year of transactions based on each customer's life stage."""
    return transactions.generate_transactions(
        read_source(spark, source_dir, "raw_customers"), as_of
    )


def gen_seasonal_transactions(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Generate a year of baskets from the product catalog based on shopper segment, season and promotions."""
    products = read_source(spark, source_dir, "products")
    return transactions.generate_seasonal_transactions(
        _customers_by_shopper_type(spark, source_dir), products, as_of
    )


def gen_engagement_events(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Generate engagement events based on each customer's shopper segment and email subscription."""
    return events.generate_engagement_events(
        _customers_by_shopper_type(spark, source_dir), as_of
    )


def gen_stream_events(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Generate one day of e-commerce events, with as many events as there are customers."""
    customers = read_source(spark, source_dir, "raw_customers")
    return events.generate_stream_events(
        customers, customers.count(), end_of_day(as_of)
    )


def gen_ab_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generate outcomes with a known lift for the A/B test assignments."""
    return generate_outcomes(read_source(spark, source_dir, "ab_assignments"))


def gen_dataset(spark: SparkSession, source_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Write a churn dataset with the extract's customer count and return its verification report."""
    dataset = ChurnDataset(
        customers=_source_row_count(spark, source_dir, "raw_customers")
    )
    return synthetic.create_churn_dataset(Namespace.scratch(spark), dataset, as_of)


def gen_ecommerce_dataset(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write an e-commerce dataset with the extract's customer and product counts and return its verification report."""
    customer_count = _source_row_count(spark, source_dir, "raw_customers")
    dataset = ShopDataset(
        customer_count,
        _source_row_count(spark, source_dir, "products"),
        stream_events=customer_count,
    )
    return synthetic.create_shop_dataset(Namespace.scratch(spark), dataset, as_of)


def inject_quality_issues(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write corrupted copies of the raw tables and return the old and new value of every age and amount."""
    source = create_workspace(spark, source_dir, "raw_customers", "raw_transactions")
    customers_table, transactions_table = synthetic.store_corrupted_copies(
        source, Namespace.scratch(spark)
    )
    return union_by_name(
        [
            _column_changes(customers_table, "age"),
            _column_changes(transactions_table, "amount"),
        ]
    )


def _column_changes(table: Table, column: str) -> DataFrame:
    """Return the old and new value of `column` and the injected issue for each key of a corrupted table."""
    row_id = col(*table.spec.keys).alias("row_id")
    value_cols = [
        col("old_value").cast("double"),
        col(column).cast("double").alias("new_value"),
    ]
    changes = table.read().select(row_id, *value_cols, "issue").distinct()
    return changes.select(lit(table.name).alias("table_name"), "*")


def _source_row_count(spark: SparkSession, source_dir: str, name: str) -> int:
    return read_source(spark, source_dir, name).count()


def _customers_by_shopper_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the customer table, replacing the life-stage `segment` with `shopper_segment`."""
    return read_source(spark, source_dir, "raw_customers").withColumn(
        "segment", col("shopper_segment")
    )
