"""Run logging for feature computation jobs."""

import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame

from churnmill.features.definitions import FEATURES
from churnmill.functions.clock import utc_now
from churnmill.monitoring.alerts import ALERT_HISTORY, CRITICAL, DEFAULT_CHANNEL
from churnmill.monitoring.operations import FEATURE_JOB, with_throughput
from churnmill.sources.catalog import Namespace, Table, TableSpec
from churnmill.sources.local import create_dataframe
from churnmill.store.merge import append_new

logger = logging.getLogger(__name__)

RUN_METRICS = TableSpec(
    "feature_computation_metrics",
    "One row per feature computation run",
    ("run_id",),
    """run_id string, run_timestamp timestamp, num_customers_processed bigint, num_features_computed bigint,
    duration_seconds double, rows_per_second double, status string, error_message string""",
)


@dataclass
class Run:
    """A run in progress. After writing, the job sets `customers` to the number of customers written."""

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=utc_now)
    customers: int = 0


@contextmanager
def logged_run(namespace: Namespace, as_of: date) -> Iterator[Run]:
    """Log the duration and status of the wrapped block. On error, also record an alert and re-raise."""
    run, start_time = Run(), time.monotonic()
    try:
        yield run
    except Exception as error:
        logger.error("Feature run %s failed: %s", run.run_id, error)
        _log_run(namespace, run, time.monotonic() - start_time, error)
        namespace.ensure(ALERT_HISTORY).append_records(
            {
                "alert_timestamp": utc_now(),
                "checked_at": run.started_at,
                "check_date": as_of,
                "check_name": FEATURE_JOB,
                "subject": run.run_id,
                "severity": CRITICAL,
                "channel": DEFAULT_CHANNEL,
                "message": f"The feature run failed: {error}",
            }
        )
        raise
    _log_run(namespace, run, time.monotonic() - start_time, None)


def import_runs(namespace: Namespace, runs_df: DataFrame) -> Table:
    """Append runs logged by an external system, such as a scheduler, skipping duplicates."""
    table = namespace.ensure(RUN_METRICS)
    append_new(table, with_throughput(runs_df).select(*table.read().columns).distinct())
    return table


def _log_run(
    namespace: Namespace, run: Run, duration_seconds: float, error: Exception | None
) -> None:
    entry = {
        "run_id": run.run_id,
        "run_timestamp": run.started_at,
        "num_customers_processed": run.customers,
        "num_features_computed": 0 if error else len(FEATURES),
        "duration_seconds": duration_seconds,
        "status": "failed" if error else "success",
        "error_message": str(error) if error else None,
    }
    namespace.ensure(RUN_METRICS).append(
        with_throughput(create_dataframe(namespace.spark, [entry], RUN_METRICS.schema))
    )
