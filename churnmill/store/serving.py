"""Publish features to a keyed table in the serving namespace and log each refresh."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from churnmill.features.definitions import CUSTOMER_KEY
from churnmill.functions.clock import utc_now
from churnmill.operators.joins import prune_to_batch_keys
from churnmill.operators.latest import latest_per_key
from churnmill.sources.catalog import Namespace, Table, TableSpec
from churnmill.sources.scratch import cached
from churnmill.store.maintenance import compact, grow_buckets
from churnmill.store.merge import MergeError, upsert_grouped

PUBLISH_LOG = TableSpec(
    "publish_log",
    "One row per refresh of a serving table",
    ("run_id",),
    """run_id string, run_timestamp timestamp, source_table string, published_table string,
    primary_keys array<string>, refresh_number int, mode string, status string, error_message string,
    published_through_micros bigint, published_rows bigint""",
)
# Every refresh reads the log and appends a file, so small files build up quickly under a continuous stream.
REFRESHES_PER_COMPACTION = 100
# Serving tables are always bucketed for key lookups. The bucket count grows with the table.
MIN_BUCKETS = 8


@dataclass
class _RefreshResult:
    number: int
    # High-water mark: the latest arrival time reflected in the serving table, in microseconds since the epoch.
    published_through: int | None
    rows: int = 0


@dataclass(frozen=True)
class Publication:
    """Publishes a source table or feed to a serving table. Several sources may share one serving table.

    For each key, the row with the greatest `newest_by` is served regardless of arrival order; nulls rank oldest.
    A source with one row per key can omit it. `arrived_at` is the source's arrival timestamp column, which
    incremental refreshes use to find unpublished rows. `prepare` transforms source rows to the serving schema.
    Each served row records the `refresh_number` that wrote it.

    `is_merged` means that the source has one row per key, which is always the one to serve, and that rows with the
    same arrival time become visible together. Every refresh method returns the number of rows published.
    """

    namespace: Namespace
    source_name: str
    serving_name: str
    keys: Sequence[str] = (CUSTOMER_KEY,)
    newest_by: str | None = None
    arrived_at: str | None = None
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df
    is_merged: bool = False

    @cached_property
    def table(self) -> Table:
        return self.namespace.serving().table(self.serving_name)

    def needs_full_copy(self) -> bool:
        """Return whether the serving table is missing or its schema differs from what the source would produce."""
        expected_df = self._one_per_key(
            self.prepare(self.namespace[self.source_name]), _RefreshResult(0, None)
        )
        return not self.table.exists() or set(expected_df.dtypes) != set(
            self.table.read().dtypes
        )

    def full_copy(self, arrived_before: datetime | None = None) -> int:
        """Overwrite the serving table from the source, which also propagates deletes."""
        with self._logged("full") as refresh:
            refresh.published_through = None
            self._replace(self._take_unpublished(refresh, arrived_before), refresh)
        return refresh.rows

    def increment(self, arrived_before: datetime | None = None) -> int:
        """Publish the source rows that have arrived since the last successful refresh from this source."""
        if self.arrived_at is None or self.newest_by is None:
            raise ValueError(
                "An incremental refresh needs `arrived_at` and `newest_by`"
            )
        with self._logged("incremental") as refresh:
            self._merge(self._take_unpublished(refresh, arrived_before), refresh)
        return refresh.rows

    def merge(self, changes_df: DataFrame) -> int:
        """Publish the given rows, such as a streaming micro-batch. The operation is idempotent."""
        if self.newest_by is None:
            raise ValueError("Merging changes needs `newest_by`")
        with self._logged("stream") as refresh:
            self._merge(self.prepare(changes_df), refresh)
        return refresh.rows

    def _take_unpublished(
        self, refresh: _RefreshResult, arrived_before: datetime | None
    ) -> DataFrame:
        """Return the source rows past the refresh's high-water mark, and advance the mark.

        The bound is inclusive for a feed, which may still add rows with the same timestamp as the mark.
        """
        source_df = self.prepare(self.namespace[self.source_name])
        if self.arrived_at is None:
            return source_df
        arrival_time = col(self.arrived_at)
        if refresh.published_through is not None:
            watermark = timestamp_micros(lit(refresh.published_through))
            source_df = source_df.filter(
                arrival_time > watermark
                if self.is_merged
                else arrival_time >= watermark
            )
        if arrived_before is not None:
            source_df = source_df.filter(arrival_time < arrived_before)
        (max_arrival_micros,) = source_df.agg(unix_micros(F.max(arrival_time))).first()
        if max_arrival_micros is not None:
            refresh.published_through = max_arrival_micros
        return source_df

    def _replace(self, df: DataFrame, refresh: _RefreshResult) -> None:
        reference_tables = (self.table, self.namespace.table(self.source_name))
        buckets = max(
            [
                MIN_BUCKETS,
                *(
                    table.spec.buckets or 0
                    for table in reference_tables
                    if table.exists()
                ),
            ]
        )
        spec = TableSpec(
            self.serving_name,
            f"Serving copy of {self.source_name}",
            tuple(self.keys),
            buckets=buckets,
        )
        refresh.rows = (
            self.table.namespace.save(spec, self._one_per_key(df, refresh))
            .read()
            .count()
        )
        grow_buckets(self.table)

    def _merge(self, df: DataFrame, refresh: _RefreshResult) -> None:
        """Upsert new and changed rows, skipping any older than the served row. All other rows are left untouched."""
        if not self.table.exists():
            self._replace(df, refresh)
            return
        keys = list(self.keys)
        batch_df = self._one_per_key(df, refresh)
        serving_df = self.table.read()
        if mismatches := sorted(set(batch_df.dtypes) ^ set(serving_df.dtypes)):
            raise MergeError(
                f"The batch and {self.table} differ in {mismatches}; only a full copy changes columns"
            )
        values = struct(
            *(
                name
                for name in serving_df.columns
                if name not in (*keys, "refresh_number")
            )
        )
        rank = self._rank()
        with cached(batch_df):
            existing_df = prune_to_batch_keys(serving_df, batch_df, keys).select(
                *keys, rank.alias("_rank"), values.alias("_values")
            )
            is_older = lit(False) if self.is_merged else rank < col("_rank")
            skipped_df = batch_df.join(existing_df, keys).filter(
                is_older | (values == col("_values"))
            )
            refresh.rows = upsert_grouped(
                self.table, batch_df.join(skipped_df.select(*keys), keys, "left_anti")
            )
        grow_buckets(self.table)

    def _one_per_key(self, df: DataFrame, refresh: _RefreshResult) -> DataFrame:
        df = df.select(*(name for name in df.columns if name != self.arrived_at))
        if self.newest_by is not None and not self.is_merged:
            df = latest_per_key(df, self.keys, self._rank())
        return df.withColumn("refresh_number", lit(refresh.number))

    def _rank(self) -> Column:
        return coalesce(unix_micros(self.newest_by), lit(-(2**63)))

    @contextmanager
    def _logged(self, mode: str) -> Iterator[_RefreshResult]:
        """Resume from the last successful refresh and log the outcome of this one.

        The log entry is written after the table. If the job stops between the two writes, the next refresh
        reprocesses the same rows, which is safe.
        """
        log = self.namespace.ensure(PUBLISH_LOG)
        succeeded = (col("published_table") == self.serving_name) & (
            col("status") == "success"
        )
        source_refresh_number = when(
            col("source_table") == self.source_name, col("refresh_number")
        )
        progress_exprs = F.max("refresh_number"), max_by(
            "published_through_micros", source_refresh_number
        )
        last_refresh_number, watermark = (
            log.read().filter(succeeded).coalesce(1).agg(*progress_exprs).first()
        )
        refresh = _RefreshResult((last_refresh_number or 0) + 1, watermark)
        entry = {
            "run_id": str(uuid.uuid4()),
            "run_timestamp": utc_now(),
            "source_table": self.source_name,
            "published_table": self.serving_name,
            "primary_keys": list(self.keys),
            "refresh_number": refresh.number,
            "mode": mode,
        }
        try:
            yield refresh
        except Exception as error:
            log.append_records(
                entry | {"status": "failed", "error_message": str(error)}
            )
            raise
        outcome = {
            "published_through_micros": refresh.published_through,
            "published_rows": refresh.rows,
        }
        log.append_records(entry | outcome | {"status": "success"})
        if refresh.number % REFRESHES_PER_COMPACTION == 0:
            compact(log)
