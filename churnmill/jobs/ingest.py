"""Ingest raw data into a namespace."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, timestamp_micros, trunc

from churnmill.concurrency import map_concurrently
from churnmill.features.definitions import CUSTOMER_KEY
from churnmill.functions.clock import utc_date
from churnmill.jobs import tables
from churnmill.operators.reshape import union_with_source
from churnmill.quality.integrity import table_summary
from churnmill.quality.row_rules import ACCEPTED, validate_transactions
from churnmill.retail.daily import daily_metrics, latest_days
from churnmill.sources.catalog import (
    VERSIONS_SUFFIX,
    Draft,
    Namespace,
    Table,
    TableSpec,
)
from churnmill.sources.files import read_source
from churnmill.store.describe import PREVIEW_ROWS
from churnmill.store.maintenance import compact

logger = logging.getLogger(__name__)

# Compact a newly written table only if that at least halves its file count.
COMPACTION_SLACK = 2


def load_raw_tables(namespace: Namespace, source_dir: str, as_of: date) -> DataFrame:
    """Load an extract's customers, transactions and labels unchanged, and compute the daily metrics.

    Transactions are partitioned by arrival month. No table is published until all four are staged. Returns the
    summary from `publish_tables`. The load is idempotent.
    """
    names = ("raw_customers", "raw_transactions", "customer_labels")
    customers_df, transactions_df, labels_df = (
        read_source(namespace.spark, source_dir, name) for name in names
    )
    dfs_by_spec = {
        tables.RAW_CUSTOMERS: customers_df.sortWithinPartitions(CUSTOMER_KEY),
        tables.TRANSACTIONS_BY_ARRIVAL: _partition_by_arrival(transactions_df),
        tables.CUSTOMER_LABELS: labels_df,
        tables.DAILY_METRICS: daily_metrics(transactions_df, as_of),
    }
    summary_df = publish_tables(namespace, stage_tables(namespace, dfs_by_spec))
    logger.info(
        "The newest days: %s",
        latest_days(namespace[tables.DAILY_METRICS.name]).collect(),
    )
    return summary_df


def append_transactions(namespace: Namespace, batch_df: DataFrame) -> None:
    """Append a batch to the stored transactions, using the same partitioning. Attached extracts are read-only."""
    table = namespace.table(tables.RAW_TRANSACTIONS.name)
    if f"{table.name}{VERSIONS_SUFFIX}" not in table.location:
        raise ValueError(
            f"{table} is attached, not loaded; add the delivery to its extract instead"
        )
    table.append(_partition_by_arrival(batch_df))


def filter_arrived_since(
    transactions_df: DataFrame, since_micros: int | None
) -> DataFrame:
    """Return the transactions that arrived at or after `since_micros` (epoch microseconds), or all if it is None."""
    if since_micros is None:
        return transactions_df
    since = timestamp_micros(lit(since_micros))
    if tables.ARRIVAL_MONTH in transactions_df.columns:
        transactions_df = transactions_df.filter(
            col(tables.ARRIVAL_MONTH) >= _month_of(since)
        )
    return transactions_df.filter(col("change_timestamp") >= since)


def stage_tables(
    namespace: Namespace, dfs_by_spec: Mapping[TableSpec, DataFrame]
) -> dict[str, Draft]:
    """Stage new versions of several tables concurrently and return the drafts by table name."""
    drafts = map_concurrently(
        namespace.spark,
        lambda spec: namespace.draft(spec, dfs_by_spec[spec]),
        list(dfs_by_spec),
    )
    return {draft.spec.name: draft for draft in drafts}


def publish_tables(namespace: Namespace, drafts: Mapping[str, Draft]) -> DataFrame:
    """Publish, compact, analyze and preview several tables concurrently.

    Returns one summary row per stored table: its row count, distinct key count and date range.
    """

    def publish(draft: Draft) -> DataFrame:
        table = draft.publish()
        compact(table, slack=COMPACTION_SLACK)
        table.analyze()
        stored_df = table.read()
        logger.info(
            "Stored %s, with rows such as %s", table, stored_df.take(PREVIEW_ROWS)
        )
        return table_summary(stored_df, draft.spec.keys, _business_date(stored_df))

    summaries = map_concurrently(namespace.spark, publish, list(drafts.values()))
    return union_with_source("table_name", dict(zip(drafts, summaries)))


def clean_transactions(namespace: Namespace, as_of: date) -> tuple[Table, Table]:
    """Write each raw transaction once, to either the accepted or the quarantine table. Both are overwritten."""
    validated_df = validate_transactions(
        namespace["raw_transactions"], namespace["raw_customers"], as_of
    )
    is_accepted = col("verdict") == ACCEPTED
    return namespace.save_split(
        validated_df,
        is_accepted,
        tables.ACCEPTED_TRANSACTIONS,
        tables.QUARANTINED_TRANSACTIONS,
    )


def _partition_by_arrival(transactions_df: DataFrame) -> DataFrame:
    """Range-partition and sort by arrival time, so that scans can skip earlier files within a month."""
    repartitioned_df = transactions_df.repartitionByRange(
        "change_timestamp", "transaction_id"
    )
    with_month_df = repartitioned_df.withColumn(
        tables.ARRIVAL_MONTH, _month_of(col("change_timestamp"))
    )
    return with_month_df.sortWithinPartitions(tables.ARRIVAL_MONTH, "change_timestamp")


def _month_of(timestamp: Column) -> Column:
    return trunc(utc_date(timestamp), "month")


def _business_date(df: DataFrame) -> Column:
    """Return the business date, taken from the first date or timestamp column, or null if there is none."""
    for name, data_type in df.dtypes:
        if data_type in ("date", "timestamp"):
            return col(name) if data_type == "date" else utc_date(name)
    return lit(None).cast("date")
