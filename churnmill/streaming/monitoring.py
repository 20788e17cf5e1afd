"""Monitor endpoint health in tumbling windows over the streaming request log.

An exact p95 cannot be updated incrementally, and a late request may affect any window. Requests are therefore
stored as counts per latency, partitioned by hour, and the windows affected by a micro-batch are recomputed from them.
Each batch reads and rewrites only the counts for its own hours, and the health and alerts for its own days. A
window's requests are never collected into a single row or task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, nvl
from pyspark.sql.streaming import StreamingQuery

from churnmill.functions.clock import floor_to_minutes, utc_date, utc_hour, utc_now
from churnmill.monitoring import alerts, endpoints
from churnmill.operators.joins import lookup_join
from churnmill.operators.reshape import union_by_name
from churnmill.sources.catalog import Namespace, Table, TableSpec
from churnmill.sources.partitions import Partition, prune_partitions
from churnmill.sources.scratch import cached
from churnmill.store.maintenance import compact
from churnmill.store.merge import upsert_grouped
from churnmill.streaming.runner import start_stream

WINDOW_MINUTES = 15
WINDOW_KEYS = ["endpoint_name", "window_start"]
# Input columns read from the request log.
REQUEST_COLUMNS = (
    "request_id",
    "prediction_timestamp",
    "prediction",
    "inference_time_ms",
    "endpoint_name",
    "endpoint_state",
    "status_code",
)
# Sentinel `window_hour` for backfilled counts, which are stored in one partition per day.
WHOLE_DAY = -1
# Every batch appends a file to the alert history, so it needs periodic compaction.
BATCHES_PER_COMPACTION = 100

REQUEST_COUNTS = TableSpec(
    "endpoint_request_counts",
    "Requests per endpoint, window and latency; those of a partition's last micro-batch are kept apart",
    schema="""endpoint_name string, window_start timestamp, inference_time_ms double, rows bigint, errors bigint,
    positives bigint, last_request decimal(38, 0), last_was_ready boolean, batch_id bigint, window_date date,
    window_hour int""",
    partition_by=("window_date", "window_hour"),
)
WINDOW_HEALTH = TableSpec(
    "endpoint_window_health",
    "The health of each endpoint in each window",
    (*WINDOW_KEYS, "window_date"),
    """endpoint_name string, window_start timestamp, requests bigint, error_rate double, positive_rate double,
    p95_latency_ms double, is_ready boolean, is_healthy boolean, window_date date""",
    partition_by=("window_date",),
)
WINDOW_ALERTS = TableSpec(
    "endpoint_window_alerts",
    "One alert per endpoint and window that is unhealthy",
    (*WINDOW_KEYS, "window_date"),
    """endpoint_name string, window_start timestamp, check_name string, severity string, metric_value double,
    message string, alert_timestamp timestamp, window_date date""",
    partition_by=("window_date",),
)


def monitor_endpoints(
    log_df: DataFrame,
    namespace: Namespace,
    window_minutes: int = WINDOW_MINUTES,
    interval: str | None = None,
    backfill: bool = False,
) -> StreamingQuery:
    """Maintain health metrics per endpoint and window, with one open alert for each unhealthy window.

    Each alert is also recorded once in the alert history and is never removed from it.
    With `backfill`, where batches span weeks, counts are partitioned by day to avoid thousands of small files.
    """
    counts_table, health_table, alerts_table = map(
        namespace.ensure, (REQUEST_COUNTS, WINDOW_HEALTH, WINDOW_ALERTS)
    )
    day = utc_date("window_start")
    hour = utc_hour("window_start")
    partition_exprs = {
        "window_date": day,
        "window_hour": lit(WHOLE_DAY) if backfill else hour,
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            endpoints.count_requests(batch_df, WINDOW_KEYS).withColumns(partition_exprs)
        ) as new_counts_df:
            affected_hours = (
                new_counts_df.select(day.cast("string"), hour.cast("string"))
                .distinct()
                .collect()
            )
            if not affected_hours:
                return
            hour_partitions = [
                dict(zip(partition_exprs, values)) for values in affected_hours
            ]
            day_partitions = [
                {"window_date": day_str}
                for day_str in sorted({day_str for day_str, _ in affected_hours})
            ]
            backfill_partitions = [
                {**partition, "window_hour": str(WHOLE_DAY)}
                for partition in day_partitions
            ]
            _add_counts(
                counts_table,
                new_counts_df,
                backfill_partitions if backfill else hour_partitions,
                batch_id,
            )
            windows_df = new_counts_df.select(*WINDOW_KEYS).distinct()
            window_counts_df = lookup_join(
                prune_partitions(
                    counts_table.read(), hour_partitions + backfill_partitions
                ),
                windows_df,
                WINDOW_KEYS,
                "left_semi",
            )
            upsert_grouped(
                health_table,
                endpoints.compute_health(
                    window_counts_df, WINDOW_KEYS, window_minutes
                ).withColumn("window_date", day),
            )
        _reconcile_alerts(alerts_table, health_table, day_partitions)
        history_table = _record_alerts(alerts_table, day_partitions)
        if batch_id and batch_id % BATCHES_PER_COMPACTION == 0:
            compact(history_table)

    requests_df = log_df.select(*REQUEST_COLUMNS).filter(
        isnotnull("endpoint_name") & isnotnull("prediction_timestamp")
    )
    windowed_df = requests_df.withColumn(
        "window_start", floor_to_minutes("prediction_timestamp", window_minutes)
    )
    return start_stream(
        windowed_df, namespace, "endpoint_health", process_batch, interval
    )


def _add_counts(
    counts_table: Table,
    new_counts_df: DataFrame,
    partitions: Sequence[Partition],
    batch_id: int,
) -> None:
    """Aggregate the earlier batches in these partitions and add this batch, replacing any previous attempt."""
    previous_df = prune_partitions(counts_table.read(), partitions).filter(
        ~col("batch_id").eqNullSafe(batch_id)
    )
    merged_df = endpoints.merge_request_counts(
        previous_df, [*WINDOW_KEYS, *REQUEST_COUNTS.partition_by]
    )
    combined_df = union_by_name(
        [merged_df, new_counts_df.withColumn("batch_id", lit(batch_id))]
    )
    counts_table.overwrite_partitions(
        combined_df.hint("rebalance", *REQUEST_COUNTS.partition_by)
    )


def _reconcile_alerts(
    alerts_table: Table, health_table: Table, day_partitions: Sequence[Partition]
) -> None:
    """Recompute open alerts, preserving their original timestamps and removing those resolved by late rows."""
    fired_df = alerts.ENDPOINT_RULE.check(
        prune_partitions(health_table.read(), day_partitions), *WINDOW_ALERTS.keys
    ).filter("fired")
    existing_df = prune_partitions(alerts_table.read(), day_partitions).select(
        *WINDOW_KEYS, "alert_timestamp"
    )
    alerts_df = fired_df.join(existing_df, WINDOW_KEYS, "left").withColumn(
        "alert_timestamp", nvl("alert_timestamp", lit(utc_now()))
    )
    alerts_table.overwrite_partitions(
        alerts_df.hint("rebalance", "window_date"), day_partitions
    )


def _record_alerts(alerts_table: Table, day_partitions: Sequence[Partition]) -> Table:
    renames = {
        "window_start": "checked_at",
        "window_date": "check_date",
        "endpoint_name": "subject",
    }
    fired_df = (
        prune_partitions(alerts_table.read(), day_partitions)
        .withColumnsRenamed(renames)
        .withColumn("fired", lit(True))
    )
    date_filter = col("check_date") >= min(
        partition["window_date"] for partition in day_partitions
    )
    return alerts.record_alerts(
        alerts_table.namespace, fired_df.hint("rebalance"), among=date_filter
    )
