"""Publish monitoring dashboards as named views for SQL users and BI tools.

Each run writes the day's metrics to a snapshot table and points the ``<name>_latest`` view at them. Querying the view
therefore never scans a log, and its results change only when the job runs. See `live_views` for views needing no refresh.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from churnmill.functions.clock import end_of_day
from churnmill.jobs.feature_table import CurrentTables
from churnmill.jobs.monitoring import FEATURE_DRIFT_METRICS
from churnmill.jobs.runlog import RUN_METRICS
from churnmill.jobs.tables import CUSTOMER_FEATURES
from churnmill.monitoring import (
    feature_drift,
    feature_health,
    operations,
    predictions,
    serving,
)
from churnmill.sources.catalog import Namespace, TableSpec
from churnmill.sources.ddl import quoted, schema_ddl
from churnmill.store.serving import PUBLISH_LOG

# Maps each dashboard name to its source table and the function that computes its metrics for a date.
DASHBOARDS: dict[str, tuple[str, Callable[[DataFrame, date], DataFrame]]] = {
    "feature_quality": (CUSTOMER_FEATURES.name, feature_health.quality_tile),
    "feature_freshness": (
        CUSTOMER_FEATURES.name,
        lambda features, _: feature_health.freshness_report(features),
    ),
    "completeness_trend": ("feature_updates", feature_health.completeness_trend),
    "drifted_features": (FEATURE_DRIFT_METRICS.name, feature_drift.drifted_features),
    "model_performance_7d": ("inference_log", predictions.daily_performance),
    "accuracy_trend": ("inference_log", predictions.accuracy_trend),
    "hourly_latency": ("inference_log", predictions.hourly_latency),
    "feature_computation_health": (RUN_METRICS.name, operations.computation_health),
    "feature_computation_performance": (
        RUN_METRICS.name,
        operations.computation_performance,
    ),
    "sync_status": (
        PUBLISH_LOG.name,
        lambda log, as_of: serving.sync_status(log, end_of_day(as_of)),
    ),
    "job_success_rate": ("job_runs", operations.job_success_rate),
    "compute_cost": ("compute_usage", operations.compute_cost),
}


def publish_dashboard(
    namespace: Namespace, name: str, source_df: DataFrame, as_of: date
) -> DataFrame:
    """Compute a dashboard from `source_df`, overwrite its `as_of` snapshot partition and point its view at it."""
    metrics = DASHBOARDS[name][1](source_df, as_of)
    snapshot = metrics.withColumns(
        {"position": monotonically_increasing_id(), "snapshot_date": lit(as_of)}
    )
    spec = TableSpec(
        f"{name}_snapshots",
        f"The {name} dashboard by day",
        (),
        schema_ddl(snapshot),
        ("snapshot_date",),
    )
    snapshot_table = namespace.ensure(spec)
    snapshot_table.overwrite_partitions(
        snapshot, [{"snapshot_date": as_of.isoformat()}]
    )
    view = namespace.table(f"{name}_latest")
    namespace.spark.sql(
        f"CREATE OR REPLACE VIEW {view.identifier} AS "
        f"SELECT {', '.join(map(quoted, metrics.columns))} FROM {snapshot_table.identifier} "
        f"WHERE snapshot_date = DATE '{as_of.isoformat()}' ORDER BY position"
    )
    return view.read()


def publish_dashboards(namespace: Namespace, as_of: date) -> dict[str, DataFrame]:
    """Publish every dashboard whose source table exists in the namespace."""
    return {
        name: publish_dashboard(
            namespace, name, CurrentTables(namespace, as_of)[table_name], as_of
        )
        for name, (table_name, _) in DASHBOARDS.items()
        if namespace.table(table_name).exists()
    }
