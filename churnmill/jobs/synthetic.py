"""Jobs that populate a namespace with synthetic data."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from churnmill.concurrency import map_concurrently
from churnmill.datagen.corruption import (
    AUDIT_COLUMNS,
    CORRUPTION_RATE,
    corrupt_ages,
    corrupt_amounts,
)
from churnmill.datagen.customers import generate_customers
from churnmill.datagen.datasets import ChurnDataset, ShopDataset
from churnmill.features.definitions import CUSTOMER_KEY
from churnmill.functions.draws import DEFAULT_SEED
from churnmill.jobs import tables
from churnmill.jobs.ingest import stage_tables, publish_tables
from churnmill.quality import profiles
from churnmill.retail.daily import daily_metrics
from churnmill.sources.catalog import Namespace, Table, TableSpec
from churnmill.store.lookups import Tables

logger = logging.getLogger(__name__)

MAX_ID = 2**63 - 1
CORRUPTIONS = {
    tables.RAW_CUSTOMERS: corrupt_ages,
    tables.RAW_TRANSACTIONS: corrupt_amounts,
}


def create_churn_dataset(
    namespace: Namespace, dataset: ChurnDataset, as_of: date
) -> DataFrame:
    """Generate the four churn tables, log a quality report, overwrite them, and return the verification results.

    Labels and daily metrics are computed from the sales data before any corruption is injected.
    """
    transactions_df, customers_df = dataset.sales(namespace.spark, as_of)
    staged = stage_tables(
        namespace,
        {tables.RAW_CUSTOMERS: customers_df, tables.RAW_TRANSACTIONS: transactions_df},
    )

    # Reading the staged sales data is much cheaper than regenerating it for each downstream table.
    transactions_df = staged["raw_transactions"].read()
    customers_df = staged["raw_customers"].read()
    derived_dfs = {
        tables.CUSTOMER_LABELS: dataset.labels(transactions_df, customers_df, as_of),
        tables.DAILY_METRICS: daily_metrics(
            transactions_df, as_of, dataset.history_days
        ),
    }
    if dataset.corruption_rate:
        for spec, corrupt in CORRUPTIONS.items():
            corrupted_df = corrupt(
                staged[spec.name].read(), dataset.corruption_rate, dataset.seed
            )
            derived_dfs[spec] = corrupted_df.drop(*AUDIT_COLUMNS)
    staged |= stage_tables(namespace, derived_dfs)

    for section, metrics in build_raw_quality_report(
        {name: table.read() for name, table in staged.items()}
    ).items():
        logger.info("Quality of the %s: %s", section, metrics)
    return publish_tables(namespace, staged)


def create_shop_dataset(
    namespace: Namespace, dataset: ShopDataset, as_of: date
) -> DataFrame:
    """Generate and publish the five shop tables, and return the verification results."""
    spark = namespace.spark
    dimension_dfs = {
        tables.PRODUCTS: dataset.catalogue(spark),
        tables.SHOPPERS: dataset.shoppers(spark, as_of),
    }
    staged = stage_tables(namespace, dimension_dfs)
    products_df = staged["products"].read()
    shoppers_df = staged["shoppers"].read()
    fact_dfs = {
        tables.SHOP_TRANSACTIONS: dataset.purchases(shoppers_df, products_df, as_of),
        tables.ENGAGEMENT_EVENTS: dataset.engagement(shoppers_df, as_of),
        tables.STREAM_EVENTS: dataset.stream(shoppers_df, as_of),
    }
    return publish_tables(namespace, staged | stage_tables(namespace, fact_dfs))


def build_raw_quality_report(source: Tables) -> dict[str, dict]:
    """Profile each of the four churn tables and return the metrics by report section."""
    customers_df = source["raw_customers"]
    sections = {
        "customers": profiles.customer_profile(customers_df),
        "transactions": profiles.transaction_profile(
            source["raw_transactions"], customers_df
        ),
        "labels": profiles.label_profile(source["customer_labels"]),
        "days": profiles.daily_profile(source["daily_metrics"]),
    }
    metrics = map_concurrently(
        customers_df.sparkSession,
        lambda name: sections[name].first().asDict(),
        list(sections),
    )
    return dict(zip(sections, metrics))


def store_corrupted_copies(
    source: Tables,
    target: Namespace,
    rate: float = CORRUPTION_RATE,
    seed: int = DEFAULT_SEED,
) -> list[Table]:
    """Copy customers and transactions with injected errors that validation should catch, flagging affected rows."""

    def save_corrupted_copy(spec: TableSpec) -> Table:
        return target.save(spec, CORRUPTIONS[spec](source[spec.name], rate, seed))

    return map_concurrently(target.spark, save_corrupted_copy, list(CORRUPTIONS))


def append_customers(
    table: Table, count: int, as_of: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Append synthetic customers with IDs above the table's current maximum, and return the new rows as stored.

    Columns that the generator does not populate are null.
    """
    existing_df = table.read()
    max_existing_id = existing_df.agg(F.max(CUSTOMER_KEY)).first()[0] or 0
    if max_existing_id + count > MAX_ID:
        raise ValueError(f"There is no room for {count} ids above {max_existing_id}")
    customers_df = generate_customers(
        table.spark, count, as_of, max_existing_id + 1, seed
    )
    table.append(customers_df.to(existing_df.schema))
    return (
        table.read()
        .filter(col(CUSTOMER_KEY) > max_existing_id)
        .select(*customers_df.columns)
    )
