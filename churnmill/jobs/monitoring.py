"""Run the monitoring checks for a namespace and persist their results."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from churnmill.concurrency import map_concurrently
from churnmill.features.history import compute_feature_snapshots
from churnmill.functions.clock import (
    MINUTES_PER_DAY,
    end_of_day_column,
    days_before,
    start_of_day,
    utc_date,
    utc_now,
)
from churnmill.jobs.feature_table import read_current_features
from churnmill.jobs.tables import CUSTOMER_FEATURES
from churnmill.monitoring import alerts, endpoints
from churnmill.monitoring.alerts import AlertRule, record_alerts
from churnmill.monitoring.feature_drift import (
    build_histogram,
    ks_drift_by_period,
    ks_drift_from_histogram,
)
from churnmill.monitoring.feature_health import feature_statistics, quality_report
from churnmill.monitoring.prediction_drift import (
    daily_prediction_drift,
    prediction_drift,
)
from churnmill.monitoring.predictions import (
    filter_by_model,
    prediction_metrics,
    trailing_latency,
)
from churnmill.operators.reshape import union_by_name
from churnmill.sources.catalog import Namespace, Table, TableSpec
from churnmill.sources.local import create_dataframe
from churnmill.sources.scratch import cached
from churnmill.store.merge import append_new, upsert_grouped

logger = logging.getLogger(__name__)

# Model latency is evaluated over the check date and this many preceding days.
LATENCY_DAYS = 7
# Feature drift is tested on the check date and the preceding DRIFT_DAYS, against a baseline
# that ends BASELINE_AGE_DAYS before the check date.
DRIFT_DAYS, BASELINE_AGE_DAYS = 7, 60
ALL_MODELS = "all models"

MONITORING_REPORTS = TableSpec(
    "monitoring_reports",
    "The figures of each monitoring run, as JSON",
    ("report_timestamp",),
    "report_timestamp timestamp, check_date date, report string",
)
FEATURE_DRIFT_METRICS = TableSpec(
    "feature_drift_metrics",
    "The daily distribution test of each feature",
    ("check_date", "feature_name"),
    """check_date date, feature_name string, baseline_mean double, current_mean double, drift_percentage double,
    ks_statistic double, p_value double, drift_detected boolean""",
)
FEATURE_BASELINE = TableSpec(
    "feature_baseline",
    "How often each feature had each value when the baseline was set",
    ("feature_name", "value"),
)
BASELINE_STATISTICS = TableSpec(
    "feature_baseline_statistics",
    "Each feature's mean, spread and percentiles in the baseline",
    ("feature_name",),
)
BASELINE_DRIFT_METRICS = replace(
    FEATURE_DRIFT_METRICS,
    name="baseline_drift_metrics",
    description="Computed features against their baseline, by day",
)

# Schema of the metrics that the alert rules read.
RULE_INPUTS_DDL = """check_date date, subject string, completeness_rate double, stale_fraction double,
    p95_latency_ms double, drift_percentage double, drift_detected boolean, error_rate double, is_healthy boolean"""


@dataclass(frozen=True)
class MonitoringResult:
    """The JSON `report` and, in `verdicts`, the result of every alert rule, whether or not it fired."""

    report: str
    verdicts: DataFrame


@dataclass(frozen=True)
class _Monitor:
    """A report section: one row of metrics for a subject, and the alert rules evaluated against it."""

    section: str
    subject: str
    figures: Callable[[], DataFrame]
    rules: Sequence[AlertRule]
    may_fail: bool = True

    def measure(self) -> dict[str, Any]:
        try:
            return self.figures().first().asDict()
        except Exception as error:
            if not self.may_fail:
                raise
            logger.error("The %s check failed: %s", self.section, error)
            return {"error": str(error)}


def run_monitors(
    namespace: Namespace,
    model_name: str,
    version: int,
    endpoint: str | None,
    as_of: date,
    log_table: str = "inference_log",
    at: datetime | None = None,
) -> MonitoringResult:
    """Run all checks concurrently, store the report, and append fired alerts to the alert history.

    An error in the model, drift or endpoint check is recorded in the report and the other checks continue; an endpoint
    whose metrics cannot be computed is treated as unhealthy. The run fails if the feature table cannot be read.

    Every run records its own alerts, so a scheduler should pass the same `at` timestamp when retrying.
    Pass `endpoint=None` for a batch prediction log, which has no endpoint to check.
    """
    now = at or utc_now()

    def compute_feature_metrics() -> DataFrame:
        return quality_report(read_current_features(namespace, as_of))

    def compute_model_metrics() -> DataFrame:
        log_df = filter_by_model(namespace[log_table], model_name, version)
        return prediction_metrics(
            log_df, days_before(as_of, LATENCY_DAYS), as_of, by=()
        )

    def compute_drift_metrics() -> DataFrame:
        return prediction_drift(namespace[log_table], as_of)

    def compute_endpoint_metrics() -> DataFrame:
        request_filter = (col("endpoint_name") == endpoint) & (
            col("prediction_date") == as_of
        )
        counts_df = endpoints.count_requests(
            namespace[log_table].filter(request_filter), []
        )
        return endpoints.compute_health(counts_df, [], MINUTES_PER_DAY)

    feature_rules = [alerts.COMPLETENESS_RULE, alerts.STALENESS_RULE]
    monitors = [
        _Monitor(
            "data_quality",
            CUSTOMER_FEATURES.name,
            compute_feature_metrics,
            feature_rules,
            may_fail=False,
        ),
        _Monitor(
            "model_performance",
            f"{model_name}/{version}",
            compute_model_metrics,
            [alerts.LATENCY_RULE],
        ),
        _Monitor(
            "prediction_drift", ALL_MODELS, compute_drift_metrics, [alerts.DRIFT_RULE]
        ),
    ]
    if endpoint is not None:
        monitors.append(
            _Monitor(
                "endpoint", endpoint, compute_endpoint_metrics, [alerts.ENDPOINT_RULE]
            )
        )
    monitor_results = list(
        zip(monitors, map_concurrently(namespace.spark, _Monitor.measure, monitors))
    )

    rule_results = []
    for monitor, metrics in monitor_results:
        metrics_df = create_dataframe(
            namespace.spark,
            [metrics | {"check_date": as_of, "subject": monitor.subject}],
            RULE_INPUTS_DDL,
        )
        rule_results += [
            rule.check(metrics_df, "check_date", "subject") for rule in monitor.rules
        ]
    results_df = union_by_name(rule_results)
    record_alerts(
        namespace,
        results_df.withColumn("checked_at", lit(now)),
        among=col("check_date") == as_of,
    )

    report = json.dumps(
        {
            "timestamp": now.isoformat(),
            "check_date": as_of.isoformat(),
            "checks": {
                monitor.section: metrics for monitor, metrics in monitor_results
            },
            "alerts": [alert.message for alert in results_df.filter("fired").collect()],
        }
    )
    entry = {"report_timestamp": now, "check_date": as_of, "report": report}
    append_new(
        namespace.ensure(MONITORING_REPORTS),
        create_dataframe(namespace.spark, [entry], MONITORING_REPORTS.schema),
    )
    return MonitoringResult(report, results_df)


def backfill_alerts(
    namespace: Namespace,
    model_name: str,
    version: int,
    start_date: date,
    end_date: date,
) -> Table:
    """Backfill the latency and drift alerts that would have fired at the end of each day in the date range."""
    log_df = namespace["inference_log"]
    latency_df = trailing_latency(
        filter_by_model(log_df, model_name, version), start_date, end_date, LATENCY_DAYS
    )
    drift_df = daily_prediction_drift(log_df, start_date, end_date)
    rule_results = [
        alerts.LATENCY_RULE.check(latency_df, "check_date").withColumn(
            "subject", lit(f"{model_name}/{version}")
        ),
        alerts.DRIFT_RULE.check(drift_df, "check_date").withColumn(
            "subject", lit(ALL_MODELS)
        ),
    ]
    return record_alerts(
        namespace,
        union_by_name(rule_results).withColumn(
            "checked_at", end_of_day_column("check_date")
        ),
    )


def track_feature_drift(
    namespace: Namespace,
    as_of: date,
    lookback_days: int = DRIFT_DAYS,
    baseline_age_days: int = BASELINE_AGE_DAYS,
) -> Table:
    """Test each day of the feed for drift, starting `lookback_days` before `as_of`.

    The baseline is the rows older than `baseline_age_days`. All results are stored, whether or not drift is detected.
    Rerunning a day replaces its rows.
    """
    updates_df = namespace["feature_updates"]
    timestamp = col("feature_timestamp")
    baseline_df = updates_df.filter(
        timestamp < start_of_day(days_before(as_of, baseline_age_days))
    )
    current_df = updates_df.filter(
        timestamp >= start_of_day(days_before(as_of, lookback_days))
    ).withColumn("check_date", utc_date(timestamp))
    metrics = namespace.ensure(FEATURE_DRIFT_METRICS)
    upsert_grouped(metrics, ks_drift_by_period(baseline_df, current_df, "check_date"))
    return metrics


def set_drift_baseline(namespace: Namespace, baseline_date: date) -> Table:
    """Save the computed feature distributions for a date, such as a model's training date, as the drift baseline."""
    metadata = {"baseline_date": lit(baseline_date)}
    with cached(_compute_features_for_dates(namespace, [baseline_date])) as features_df:
        namespace.save(
            BASELINE_STATISTICS, feature_statistics(features_df).withColumns(metadata)
        )
        return namespace.save(
            FEATURE_BASELINE, build_histogram(features_df).withColumns(metadata)
        )


def track_baseline_drift(namespace: Namespace, dates: Sequence[date]) -> Table:
    """Test the computed features for the given dates against the saved baseline, which is not modified.

    All results are stored, and detected drift is logged. Rerunning a date replaces its rows.
    """
    current_df = _compute_features_for_dates(namespace, dates).withColumnRenamed(
        "feature_date", "check_date"
    )
    metrics = namespace.ensure(BASELINE_DRIFT_METRICS)
    upsert_grouped(
        metrics,
        ks_drift_from_histogram(
            namespace[FEATURE_BASELINE.name], current_df, "check_date", dates
        ),
    )
    for row in (
        metrics.read()
        .filter(col("drift_detected") & col("check_date").isin(*dates))
        .collect()
    ):
        log_args = row.feature_name, row.check_date, row.drift_percentage, row.p_value
        logger.warning(
            "%s has drifted on %s: its mean has moved by %s of the baseline's, p = %.3g",
            *log_args,
        )
    return metrics


def _compute_features_for_dates(
    namespace: Namespace, dates: Sequence[date]
) -> DataFrame:
    """Compute feature snapshots, rounding mean amounts to six decimals so floating-point error does not break ties."""
    snapshots_df = compute_feature_snapshots(
        namespace["raw_transactions"], namespace["raw_customers"], dates
    )
    return snapshots_df.withColumn(
        "avg_transaction_value_30d",
        F.round(col("avg_transaction_value_30d") * 1e6) / 1e6,
    )
