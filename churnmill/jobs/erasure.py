"""Erase customers from every stored table in a namespace and its serving copy.

Tables are rewritten without the customers' rows, leaving the files of attached extracts untouched. Superseded versions
written by the current run are removed. Versions from earlier runs are reported but never deleted by this library, so
erasure is complete only once the storage retention policy has removed them and any streaming checkpoints.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnotnull, lit

from churnmill.concurrency import map_concurrently
from churnmill.features.definitions import CUSTOMER_KEY
from churnmill.functions.stats import total
from churnmill.jobs.tables import RAW_TRANSACTIONS
from churnmill.operators.joins import lookup_join
from churnmill.operators.reshape import union_by_name
from churnmill.sources.catalog import Namespace, Table
from churnmill.sources.files import TempFolderManager
from churnmill.sources.local import create_dataframe
from churnmill.sources.scratch import materialize, shared_folder

logger = logging.getLogger(__name__)

# Join key that links rows to customers in tables without a customer ID column.
TRANSACTION_KEY = "transaction_id"
REPORT_DDL = """namespace string, table_name string, rows_before bigint, rows_after bigint, customers_erased bigint,
    customers_left bigint, earlier_versions array<string>"""


class IncompleteErasureError(RuntimeError):
    """Raised when a rewritten table still contains rows for erased customers."""


@dataclass(frozen=True)
class _TableCounts:
    rows: int
    customers: int
    erased_customers: int


def find_orphaned_customers(master: DataFrame, namespace: Namespace) -> DataFrame:
    """Return customer IDs that appear in the namespace's tables but not in the customer master."""
    id_dfs = [
        table.read().select(CUSTOMER_KEY)
        for table in _list_data_tables(namespace)
        if CUSTOMER_KEY in table.read().columns
    ]
    return (
        union_by_name([master.select(CUSTOMER_KEY).limit(0), *id_dfs])
        .dropna()
        .distinct()
        .join(master, CUSTOMER_KEY, "left_anti")
    )


def erase_customers(namespace: Namespace, customers: DataFrame) -> DataFrame:
    """Delete all rows for the given customers, verify that none remain, and return one report row per table.

    Tables without a customer ID column are matched through `transaction_id`. Rows with no associated customer are kept,
    as are each table's schema, key and description. The job is safe to rerun after an interruption.
    """
    requested_ids = materialize(
        customers.select(CUSTOMER_KEY)
        .dropna()
        .distinct()
        .withColumn("_is_erased", lit(True))
    )
    tables = _list_data_tables(namespace)
    direct_tables = [table for table in tables if CUSTOMER_KEY in table.read().columns]
    linked_tables = [
        table
        for table in tables
        if table not in direct_tables and TRANSACTION_KEY in table.read().columns
    ]

    # Writing the IDs to files gives Spark size statistics. For a small list, joins skip hot-key sampling and shuffles.
    with _temporary_table(requested_ids) as ids_to_erase:
        # Process linked tables first, while the transactions that map their rows to customers still exist.
        reports = map_concurrently(
            namespace.spark,
            lambda table: _erase_linked(table, ids_to_erase),
            linked_tables,
        )
        reports += _erase_direct(namespace, direct_tables, ids_to_erase)
    _remove_own_unused_versions(namespace, tables)
    for table, report in zip(linked_tables + direct_tables, reports):
        report["earlier_versions"] = table.superseded_versions()
        if report["earlier_versions"]:
            logger.warning(
                "Erased rows of %s may remain in %s", table, report["earlier_versions"]
            )
    return create_dataframe(namespace.spark, reports, REPORT_DDL)


def _list_data_tables(namespace: Namespace) -> list[Table]:
    return [
        table
        for table in (*namespace.tables(), *namespace.serving().tables())
        if not table.is_report
    ]


def _resolve_transaction_customers(table: Table, transactions: DataFrame) -> DataFrame:
    """Return each transaction ID in a linked table with its row `count` and its customer ID, if any.

    A single aggregation over the union avoids a sort and partially aggregates hot keys before the shuffle.
    """
    combined = union_by_name(
        [
            table.read().select(TRANSACTION_KEY, lit(True).alias("is_linked")),
            transactions.select(TRANSACTION_KEY, CUSTOMER_KEY).dropna(),
        ]
    )
    return (
        combined.groupBy(TRANSACTION_KEY)
        .agg(count("is_linked").alias("count"), F.max(CUSTOMER_KEY).alias(CUSTOMER_KEY))
        .filter("count > 0")
    )


def _collect_table_counts(
    counts: Sequence[DataFrame], ids_to_erase: DataFrame
) -> list[_TableCounts]:
    """Collect totals for multiple tables in a single query, given each table's row `count` per customer."""
    if not counts:
        return []
    columns = "count", isnotnull(CUSTOMER_KEY).alias("is_named"), "_is_erased"
    flagged_counts = union_by_name(
        df.join(ids_to_erase, CUSTOMER_KEY, "left").select(
            lit(index).alias("table"), *columns
        )
        for index, df in enumerate(counts)
    )
    totals = flagged_counts.groupBy("table").agg(
        total("count"), count_if("is_named"), count("_is_erased")
    )
    counts_by_index = {
        index: _TableCounts(*values) for index, *values in totals.collect()
    }
    return [
        counts_by_index.get(index, _TableCounts(0, 0, 0))
        for index in range(len(counts))
    ]


def _erase_direct(
    namespace: Namespace, tables: list[Table], ids_to_erase: DataFrame
) -> list[dict]:
    def collect_counts(target_tables: list[Table]) -> dict[Table, _TableCounts]:
        return dict(
            zip(
                target_tables,
                _collect_table_counts(
                    [
                        table.read().groupBy(CUSTOMER_KEY).count()
                        for table in target_tables
                    ],
                    ids_to_erase,
                ),
            )
        )

    before = collect_counts(tables)
    affected_tables = [
        table for table in tables if _needs_rewrite(table, before[table])
    ]
    map_concurrently(
        namespace.spark,
        lambda table: _delete(table, ids_to_erase, CUSTOMER_KEY),
        affected_tables,
    )
    after = before | collect_counts(affected_tables)
    return [_verify_and_report(table, before[table], after[table]) for table in tables]


def _erase_linked(table: Table, ids_to_erase: DataFrame) -> dict:
    """Erase rows by transaction ID, reusing one scan of the transactions for the delete and the before/after counts."""

    def collect_counts(counts: DataFrame) -> _TableCounts:
        return _collect_table_counts(
            [counts.groupBy(CUSTOMER_KEY).agg(F.sum("count").alias("count"))],
            ids_to_erase,
        )[0]

    with _temporary_table(
        _resolve_transaction_customers(table, table.namespace[RAW_TRANSACTIONS.name])
    ) as customer_lookup:
        before = after = collect_counts(customer_lookup)
        if _needs_rewrite(table, before):
            with _temporary_table(
                lookup_join(
                    customer_lookup, ids_to_erase, [CUSTOMER_KEY], "left_semi"
                ).select(TRANSACTION_KEY)
            ) as transactions:
                _delete(table, transactions, TRANSACTION_KEY)
            after = collect_counts(
                _resolve_transaction_customers(table, customer_lookup)
            )
    return _verify_and_report(table, before, after)


@contextmanager
def _temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage rows as scratch files so Spark knows their size. Delete them on exit, as they identify erased customers."""
    spark = rows.sparkSession
    temp_folders = TempFolderManager()
    path = temp_folders.new(shared_folder(spark), "erasure")
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        temp_folders.remove(spark)


def _needs_rewrite(table: Table, before: _TableCounts) -> bool:
    # Always rewrite partitioned tables, because a version that is still in use may contain superseded partitions.
    return bool(before.erased_customers or table.spec.partition_by)


def _delete(table: Table, keys_df: DataFrame, key_column: str) -> None:
    rows = table.read()
    table.overwrite(
        lookup_join(rows, keys_df, [key_column], "left_anti").select(rows.columns)
    )


def _verify_and_report(table: Table, before: _TableCounts, after: _TableCounts) -> dict:
    if after.erased_customers:
        raise IncompleteErasureError(
            f"{table} still has rows of {after.erased_customers} erased customers"
        )
    return {
        "namespace": table.namespace.name,
        "table_name": table.name,
        "rows_before": before.rows,
        "rows_after": after.rows,
        "customers_erased": before.erased_customers,
        "customers_left": after.customers,
    }


def _remove_own_unused_versions(namespace: Namespace, tables: list[Table]) -> None:
    active_folders = [
        folder for table in tables for folder in (table.location, *table.data_folders())
    ]
    for target_namespace in (namespace, namespace.serving()):
        target_namespace.own_versions.remove(namespace.spark, active_folders)
