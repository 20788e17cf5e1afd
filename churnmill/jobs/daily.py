"""Run the end-to-end daily pipeline as a single job."""

from datetime import date, datetime

from churnmill.functions.clock import last_instant
from churnmill.jobs.monitoring import MonitoringResult, run_monitors
from churnmill.jobs.prediction_log import append_predictions
from churnmill.jobs.refresh import publish_features
from churnmill.jobs.scoring import refresh_valid_features, score_valid_customers
from churnmill.jobs.tables import CHURN_MODEL
from churnmill.ml.registry import load_model
from churnmill.sources.catalog import Namespace


def run_daily_pipeline(
    namespace: Namespace,
    day: date,
    model_name: str = CHURN_MODEL,
    version: int | None = None,
    through: datetime | None = None,
) -> MonitoringResult:
    """Refresh, validate and publish features, then score the day's valid customers, log predictions and run monitors.

    Predictions and alerts are timestamped with the last instant of `day`, so rerunning or resuming adds no duplicates.
    For backfills, `through` limits the input to transactions that had arrived by that time.
    """
    version = load_model(namespace, model_name, version).version
    run_timestamp = last_instant(day)
    refresh_result = refresh_valid_features(namespace, day, through)
    publish_features(namespace, day)
    predictions = score_valid_customers(namespace, model_name, version, refresh_result)
    prediction_log = append_predictions(
        namespace, predictions.read(), model_name, version, run_timestamp
    )
    return run_monitors(
        namespace, model_name, version, None, day, prediction_log.name, run_timestamp
    )
