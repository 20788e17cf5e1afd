"""Incremental feature refresh for customers with new transactions.

Each run reads only the transactions that arrived since the previous run and adds them to stored per-customer
totals. The totals cover the full history, so the features match a full recomputation without rescanning
old transactions. Totals are also kept for unknown customers, in case their records arrive later.

A run's *watermark* is the highest change timestamp it has seen. Many rows share a timestamp, and some may become
visible late. Each customer's totals are therefore also stored excluding the rows at the watermark, which the next run
rereads. Rows corrected or backfilled with an earlier timestamp are not picked up; call `start_over` in that case.

A run performs three writes and can safely be interrupted between any two:

1. The changed totals. They store the run number and watermark, so no transaction is double-counted.
2. The features of the customers whose totals have that run number.
3. The run log entry. Until it exists, the next run reuses the run number and repeats step 2.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    isnotnull,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from churnmill.features.definitions import (
    ACTIVITY_DDL,
    CUSTOMER_KEY,
    activity_agg_exprs,
    merge_totals_exprs,
)
from churnmill.features.stored import build_feature_rows
from churnmill.functions.stats import total
from churnmill.jobs.feature_table import merge_features
from churnmill.jobs.ingest import filter_arrived_since
from churnmill.jobs.tables import CUSTOMER_FEATURES
from churnmill.operators.joins import prune_to_batch_keys
from churnmill.operators.reshape import union_by_name
from churnmill.sources.catalog import Namespace, Table, TableSpec
from churnmill.sources.scratch import cached
from churnmill.store.maintenance import grow_buckets
from churnmill.store.merge import upsert_grouped

logger = logging.getLogger(__name__)

ACTIVITY_TOTALS = TableSpec(
    "customer_activity_totals",
    "All transactions consumed so far, summed per customer",
    (CUSTOMER_KEY,),
    f"{CUSTOMER_KEY} bigint, {ACTIVITY_DDL}, before_mark struct<{ACTIVITY_DDL}>, mark_micros bigint, last_run int",
)
INCREMENTAL_RUNS = TableSpec(
    "incremental_runs",
    "One row per incremental run",
    ("run",),
    "run int, new_transactions bigint, refreshed_customers bigint, mark_micros bigint, transactions_at_mark bigint",
)


@dataclass
class IncrementalRun:
    """A run's metrics and the current watermark, in microseconds since the epoch."""

    run: int = 0
    new_transactions: int = 0
    refreshed_customers: int = 0
    mark_micros: int | None = None
    transactions_at_mark: int = 0


def refresh_incrementally(
    namespace: Namespace,
    as_of: date,
    through: datetime | None = None,
    keep_invalid: bool = False,
) -> IncrementalRun:
    """Process new transactions, optionally only those that arrived up to `through`. If none, only log the run.

    Customers whose features fail validation are not refreshed; see `merge_features` for `keep_invalid`.
    """
    with incremental_run(namespace, through) as run:
        if run.new_transactions:
            changed_df = namespace[ACTIVITY_TOTALS.name].filter(
                col("last_run") == run.run
            )
            activity_df = changed_df.join(
                prune_to_batch_keys(
                    namespace["raw_customers"], changed_df, [CUSTOMER_KEY]
                ),
                CUSTOMER_KEY,
            )
            run.refreshed_customers = merge_features(
                namespace, build_feature_rows(activity_df, as_of, run.run), keep_invalid
            )
    return run


def start_over(namespace: Namespace) -> None:
    """Reset the watermark so that the next run reprocesses all transactions."""
    runs = namespace.ensure(INCREMENTAL_RUNS)
    runs.append_records(asdict(IncrementalRun(_get_last_run(runs).run + 1)))


@contextmanager
def incremental_run(
    namespace: Namespace, through: datetime | None = None
) -> Iterator[IncrementalRun]:
    """Update the activity totals, yield so that the caller can refresh features from them, then log the run."""
    runs, totals, _ = map(
        namespace.ensure, (INCREMENTAL_RUNS, ACTIVITY_TOTALS, CUSTOMER_FEATURES)
    )
    last_run = _get_last_run(runs)
    run_number = last_run.run + 1
    (interrupted_watermark,) = (
        totals.read()
        .filter(col("last_run") == run_number)
        .agg(F.max("mark_micros"))
        .first()
    )

    batch_df = filter_arrived_since(namespace["raw_transactions"], last_run.mark_micros)
    if through is not None:
        cutoff = greatest(
            lit(through), timestamp_micros(lit(interrupted_watermark).cast("bigint"))
        )
        batch_df = batch_df.filter(col("change_timestamp") <= cutoff)
    batch_count, watermark, count_at_watermark = _count_arrivals(batch_df)

    if batch_count and (watermark, count_at_watermark) != (
        last_run.mark_micros,
        last_run.transactions_at_mark,
    ):
        start = (
            last_run.mark_micros
            if interrupted_watermark is None
            else interrupted_watermark
        )
        _update_totals(totals, batch_df, start, watermark, run_number)
        # Rows at the previous watermark are counted again, unless the table was replaced by one without them.
        reread_count = (
            last_run.transactions_at_mark
            if batch_count > last_run.transactions_at_mark
            else 0
        )
        run = IncrementalRun(
            run_number, batch_count - reread_count, 0, watermark, count_at_watermark
        )
    else:
        run = IncrementalRun(
            run_number, 0, 0, last_run.mark_micros, last_run.transactions_at_mark
        )
    yield run
    runs.append_records(asdict(run))
    logger.info(
        "Run %d: %d new transactions, %d customers",
        run_number,
        run.new_transactions,
        run.refreshed_customers,
    )


def _get_last_run(runs: Table) -> IncrementalRun:
    latest_row = runs.read().orderBy(desc("run")).first()
    return IncrementalRun(**latest_row.asDict()) if latest_row else IncrementalRun()


def _count_arrivals(batch_df: DataFrame) -> tuple[int, int | None, int | None]:
    """Return the transaction count, the maximum change timestamp, and the count at that timestamp."""
    counts_df = batch_df.groupBy(unix_micros("change_timestamp").alias("time")).count()
    return tuple(
        counts_df.agg(total("count"), F.max("time"), max_by("count", "time")).first()
    )


def _update_totals(
    totals: Table, batch_df: DataFrame, start: int | None, watermark: int, run: int
) -> None:
    """Add the transactions from the previous watermark, `start`, up to the new one. Only changed totals are written.

    If there is no previous watermark, the totals are overwritten.
    """
    change_micros = unix_micros("change_timestamp")
    run_metadata = {"mark_micros": lit(watermark), "last_run": lit(run)}
    filtered_df = filter_arrived_since(batch_df, start).filter(
        (change_micros <= watermark) & isnotnull(CUSTOMER_KEY)
    )
    increments_df = filtered_df.groupBy(
        CUSTOMER_KEY, (change_micros < watermark).alias("is_earlier")
    ).agg(*activity_agg_exprs(), lit(0).alias("counted"))
    if start is None:
        totals.overwrite(
            totals.conform(
                _compute_changed_totals(increments_df).withColumns(run_metadata)
            )
        )
    else:
        with cached(increments_df):
            stored_df = prune_to_batch_keys(
                totals.read(), increments_df, [CUSTOMER_KEY]
            ).join(increments_df, CUSTOMER_KEY, "left_semi")
            full_totals = struct(*merge_totals_exprs())
            before_start = when(
                col("mark_micros") == start, col("before_mark")
            ).otherwise(full_totals)
            prior_df = stored_df.select(
                CUSTOMER_KEY,
                before_start.alias("totals"),
                col("transactions").alias("counted"),
            )
            partials_df = union_by_name(
                [
                    increments_df,
                    prior_df.select(
                        CUSTOMER_KEY,
                        "totals.*",
                        "counted",
                        lit(True).alias("is_earlier"),
                    ),
                ]
            )
            upsert_grouped(
                totals, _compute_changed_totals(partials_df).withColumns(run_metadata)
            )
    grow_buckets(totals)


def _compute_changed_totals(partials_df: DataFrame) -> DataFrame:
    """Merge each customer's partial aggregates into overall and pre-watermark totals.

    Customers whose transaction count equals the previously stored count, `counted`, are omitted.
    """
    before_watermark = (
        expr.alias(name)
        for name, expr in merge_totals_exprs(among=col("is_earlier")).items()
    )
    totals_df = partials_df.groupBy(CUSTOMER_KEY).agg(
        *(expr.alias(name) for name, expr in merge_totals_exprs().items()),
        struct(*before_watermark).alias("before_mark"),
        F.sum("counted").alias("counted"),
    )
    return totals_df.filter("transactions != counted")
