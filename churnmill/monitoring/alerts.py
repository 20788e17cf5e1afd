"""Alert rules for monitoring metrics, and the alert history table.

Alerts are stored as rows. Downstream notifiers read the history and route to chat or email by `channel`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, format_string, lit, when

from churnmill.functions.clock import utc_now
from churnmill.functions.conditions import holds
from churnmill.monitoring.endpoints import P95_LATENCY_LIMIT_MS
from churnmill.sources.catalog import Namespace, Table, TableSpec
from churnmill.store.merge import append_new

WARNING, CRITICAL = "warning", "critical"
DEFAULT_CHANNEL = "chat"

MIN_COMPLETENESS = 0.95
MAX_STALE_FRACTION = 0.20

ALERT_HISTORY = TableSpec(
    "alert_history",
    "Every alert raised, once per check, subject and time of the check",
    ("check_date", "checked_at", "check_name", "subject"),
    """alert_timestamp timestamp, checked_at timestamp, check_date date, check_name string, subject string,
    severity string, channel string, metric_value double, message string""",
)


@dataclass(frozen=True)
class AlertRule:
    """An alert rule for a row of metrics. `fires` is a SQL predicate; `message` is a format string for `metric`."""

    name: str
    severity: str
    metric: str
    fires: str
    message: str

    def check(self, metrics_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Evaluate the rule for each row of metrics. A predicate that evaluates to null does not fire."""
        metric = col(self.metric)
        message = when(metric.isNotNull(), format_string(self.message, metric))
        return metrics_df.select(
            *passthrough_cols,
            lit(self.name).alias("check_name"),
            lit(self.severity).alias("severity"),
            metric.alias("metric_value"),
            message.otherwise(f"No data for the {self.name} check").alias("message"),
            holds(expr(self.fires)).alias("fired"),
        )


COMPLETENESS_RULE = AlertRule(
    "completeness",
    WARNING,
    "completeness_rate",
    f"completeness_rate < {MIN_COMPLETENESS}",
    f"Feature completeness is %.3f; at least {MIN_COMPLETENESS} is expected",
)
STALENESS_RULE = AlertRule(
    "staleness",
    WARNING,
    "stale_fraction",
    f"stale_fraction > {MAX_STALE_FRACTION}",
    f"The share of stale feature rows is %.3f; at most {MAX_STALE_FRACTION} is expected",
)
LATENCY_RULE = AlertRule(
    "latency",
    WARNING,
    "p95_latency_ms",
    f"p95_latency_ms > {P95_LATENCY_LIMIT_MS}",
    f"The model's p95 latency is %.0f ms; at most {P95_LATENCY_LIMIT_MS} ms is expected",
)
DRIFT_RULE = AlertRule(
    "drift",
    CRITICAL,
    "drift_percentage",
    "drift_detected",
    "The share of positive predictions has moved by %.3f of its baseline",
)
ENDPOINT_RULE = AlertRule(
    "endpoint",
    CRITICAL,
    "error_rate",
    "is_healthy IS NOT TRUE",
    "The endpoint is not ready, too slow or failing; its error rate is %.3f",
)


def record_alerts(
    namespace: Namespace,
    check_results_df: DataFrame,
    channel: str = DEFAULT_CHANNEL,
    among: Column | None = None,
) -> Table:
    """Append fired alerts to the history, skipping any that are already recorded.

    `check_results_df` must include `checked_at`, `check_date` and `subject`. `among` is an optional
    predicate that limits which existing alerts are checked for duplicates.
    """
    history_table = namespace.ensure(ALERT_HISTORY)
    metadata_cols = {"alert_timestamp": lit(utc_now()), "channel": lit(channel)}
    append_new(
        history_table,
        check_results_df.filter("fired").withColumns(metadata_cols),
        among,
    )
    return history_table
