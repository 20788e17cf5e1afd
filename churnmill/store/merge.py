"""Upsert a batch into a keyed table, at a cost that scales with the batch size.

The batch is first staged as a draft, so it is computed only once. Existing rows with other keys are then appended
to the draft from the smallest part of the table that it can replace:

- the affected partitions, if the table is partitioned by a subset of its key;
- otherwise the table's recent layer, which avoids scanning the base layer;
- or the whole table, once the recent layer is too large or has been rewritten too often.

Existing rows are copied without a shuffle if the table is bucketed or the batch's keys can be broadcast.
"""

from collections.abc import Sequence
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when
from pyspark.sql.types import StructType

from churnmill.functions.conditions import any_of
from churnmill.operators.joins import prune_to_batch_keys
from churnmill.operators.reshape import union_by_name
from churnmill.operators.skew import estimate_size_bytes
from churnmill.sources.catalog import Draft, Table, TableSpec
from churnmill.sources.partitions import prune_partitions
from churnmill.sources.scratch import cached
from churnmill.store.schema_check import compare_schemas

# Every read joins the recent layer to the base layer, so it is capped at this fraction of the base layer's size.
MAX_RECENT_SHARE = 0.25
# Cumulative bytes written to a recent layer. Compaction pays off once this reaches the size of the table.
BYTES_WRITTEN_PROPERTY = "churnmill.bytesWritten"


class SchemaChange(Enum):
    """Schema evolution policy for a batch whose columns differ from the table's."""

    REFUSE = auto()
    KEEP_STORED = auto()  # drop batch columns that are not in the table
    ADD_COLUMNS = auto()  # append new columns after the existing ones
    REPLACE = auto()  # adopt the batch's columns, column order and types


class MergeError(ValueError):
    """Raised when a batch is rejected. The table is left unchanged."""


def upsert(
    table: Table,
    batch_df: DataFrame,
    on_schema_change: SchemaChange = SchemaChange.REFUSE,
) -> int:
    """Update rows with matching keys, insert the rest, and return the batch's row count.

    Batch values, including nulls, overwrite stored values; columns missing from the batch keep their
    stored values. A batch with a null or duplicate key is rejected. The operation is idempotent.

    The write is atomic. If the table is partitioned by a subset of its key, a batch with the table's
    columns reads and rewrites only the affected partitions, and the write is atomic per partition.
    """
    return _merge(table, batch_df, on_schema_change, check_keys=True)


def upsert_grouped(
    table: Table,
    batch_df: DataFrame,
    on_schema_change: SchemaChange = SchemaChange.KEEP_STORED,
) -> int:
    """Like `upsert`, but skip key validation and its shuffle. The batch must already have one row per key."""
    return _merge(table, batch_df, on_schema_change, check_keys=False)


def append_new(table: Table, df: DataFrame, among: Column | None = None) -> None:
    """Append only the rows whose key is not yet in the table, making the load idempotent.

    `among` filters the stored rows to those that could match these keys, avoiding a full scan of a large log.
    """
    keys = list(table.spec.keys)
    stored_df = table.read() if among is None else table.read().filter(among)
    table.append(df.join(stored_df.select(*keys), keys, "left_anti"))


def merge_actions(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key's `merge_action` ('updated', 'inserted' or 'kept') for auditing a merge."""
    tagged_keys_df = union_by_name(
        [
            stored_df.select(*keys, lit(True).alias("in_table")),
            batch_df.select(*keys, lit(True).alias("in_batch")),
        ]
    )
    action = when(count("in_batch") == 0, "kept").when(
        count("in_table") == 0, "inserted"
    )
    return tagged_keys_df.groupBy(*keys).agg(
        action.otherwise("updated").alias("merge_action")
    )


def _merge(
    table: Table, batch_df: DataFrame, on_schema_change: SchemaChange, check_keys: bool
) -> int:
    spec, stored_df = table.spec, table.read()
    keys = list(spec.keys)
    if not keys or not set(keys) <= set(batch_df.columns):
        raise MergeError(
            f"{table} is keyed by {keys}, but the batch has the columns {batch_df.columns}"
        )
    schema = _merged_schema(stored_df.schema, batch_df.schema, on_schema_change)
    batch_df = batch_df.to(
        StructType([field for field in schema if field.name in batch_df.columns])
    )

    def count_rows(df: DataFrame) -> int:
        return _count_unique_keys(df, keys) if check_keys else df.count()

    if batch_df.columns == schema.names:
        draft = _draft(table, spec, batch_df)
    else:
        with cached(batch_df):
            if schema != stored_df.schema:
                row_count = count_rows(batch_df)
                table.overwrite(_update_columns(stored_df.to(schema), batch_df, keys))
                return row_count
            matched_df = prune_to_batch_keys(stored_df, batch_df, keys).join(
                batch_df.select(*keys), keys, "left_semi"
            )
            draft = _draft(
                table,
                spec,
                _update_columns(matched_df.select(*stored_df.columns), batch_df, keys),
            )
    row_count = count_rows(draft.read())
    if row_count or draft.spec != spec:
        _merge_and_publish(draft, spec, stored_df.to(schema))
    return row_count


def _merged_schema(
    stored: StructType, incoming: StructType, on_change: SchemaChange
) -> StructType:
    if on_change is SchemaChange.REPLACE:
        return incoming.toNullable()
    if on_change is SchemaChange.ADD_COLUMNS:
        return StructType(
            [*stored, *(field for field in incoming if field.name not in stored.names)]
        ).toNullable()
    mismatches = [
        column
        for column in compare_schemas(stored, incoming)
        if column.difference != "same"
    ]
    if mismatches and on_change is SchemaChange.REFUSE:
        details = ", ".join(
            f"{column.column_name} is {column.difference}" for column in mismatches
        )
        raise MergeError(
            f"The batch's schema differs from the table's ({details}); choose a SchemaChange"
        )
    return stored


def _count_unique_keys(batch_df: DataFrame, keys: Sequence[str]) -> int:
    key_counts_df = batch_df.groupBy(*keys).agg(count("*").alias("_rows"))
    distinct_count, null_count, duplicate_count = key_counts_df.agg(
        count("*"),
        count_if(any_of(map(isnull, keys))),
        count_if(col("_rows") > 1),
    ).first()
    if null_count or duplicate_count:
        raise MergeError(
            f"The batch has {null_count} null and {duplicate_count} repeated values of the key {keys}"
        )
    return distinct_count


def _draft(table: Table, spec: TableSpec, batch_df: DataFrame) -> Draft:
    return table.namespace.draft(
        spec,
        (
            batch_df.hint("rebalance", *spec.partition_by)
            if spec.partition_by
            else batch_df
        ),
    )


def _merge_and_publish(
    draft: Draft, stored_spec: TableSpec, stored_df: DataFrame
) -> None:
    partition_by = set(stored_spec.partition_by)
    spec_matches = draft.spec == stored_spec
    if spec_matches and partition_by and partition_by <= set(stored_spec.keys):
        _append_unmatched_rows(
            draft, prune_partitions(stored_df, draft.partitions().values())
        )
        draft.publish_partitions()
    elif not (
        spec_matches and not partition_by and _try_merge_into_recent_layer(draft)
    ):
        _append_unmatched_rows(draft, stored_df)
        draft.publish()


def _try_merge_into_recent_layer(draft: Draft) -> bool:
    """Merge the draft into the recent layer and return True, or return False if a full table rewrite is due."""
    is_layered, (base_layer, recent_layer) = draft.table.is_layered, draft.table.layers
    base_bytes = estimate_size_bytes((base_layer if is_layered else draft.table).read())
    recent_bytes = estimate_size_bytes(draft.read()) + (
        estimate_size_bytes(recent_layer.read()) if is_layered else 0
    )
    bytes_written = recent_bytes + (
        int(recent_layer.properties.get(BYTES_WRITTEN_PROPERTY, 0)) if is_layered else 0
    )
    if recent_bytes > MAX_RECENT_SHARE * base_bytes or bytes_written > base_bytes:
        return False
    if is_layered:
        _append_unmatched_rows(draft, recent_layer.read())
    draft.publish_as_recent()
    recent_layer.set_property(BYTES_WRITTEN_PROPERTY, str(bytes_written))
    return True


def _append_unmatched_rows(draft: Draft, stored_df: DataFrame) -> None:
    """Append to the draft the stored rows whose key it does not contain."""
    if not stored_df.inputFiles():
        return
    keys = list(draft.spec.keys)
    batch_keys_df = draft.read().select(*keys)
    if draft.spec.buckets:
        # Force a sort-merge join: only a bucketed join compacts each bucket's files back into one.
        batch_keys_df = batch_keys_df.hint("merge")
    draft.add(
        stored_df.join(batch_keys_df, keys, "left_anti").select(*stored_df.columns)
    )


def _update_columns(
    stored_df: DataFrame, batch_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return `stored_df` after upserting `batch_df`, which has only a subset of its columns."""
    value_columns = [name for name in batch_df.columns if name not in keys]
    joined_df = stored_df.join(
        batch_df.select(*keys, struct(*value_columns).alias("_new")), keys, "full"
    )
    updates = {
        name: when(isnull("_new"), col(name)).otherwise(col("_new")[name])
        for name in value_columns
    }
    return joined_df.withColumns(updates).select(*stored_df.columns)
