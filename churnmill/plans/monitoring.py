"""Plans that monitor features, predictions, endpoints and jobs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from churnmill.features.customer import get_latest_features
from churnmill.features.definitions import SPEND
from churnmill.functions.clock import (
    days_before,
    end_of_day,
    start_of_day,
    start_of_month,
)
from churnmill.functions.conditions import holds
from churnmill.jobs.live_views import install_views, set_view_date
from churnmill.jobs.monitoring import (
    BASELINE_AGE_DAYS,
    LATENCY_DAYS,
    backfill_alerts,
    run_monitors,
    set_drift_baseline,
    track_baseline_drift,
    track_feature_drift,
)
from churnmill.jobs.refresh import seed_from_feed
from churnmill.jobs.runlog import import_runs
from churnmill.jobs.tables import CHURN_MODEL
from churnmill.monitoring import (
    endpoints,
    feature_drift,
    feature_health,
    operations,
    predictions,
    serving,
)
from churnmill.monitoring import prediction_drift as drift
from churnmill.operators.reshape import union_by_name, union_with_source
from churnmill.plans.extract import AS_OF, feature_table, create_workspace
from churnmill.sources.catalog import TableSpec
from churnmill.sources.files import read_source
from churnmill.sources.scratch import materialize

# Production settings: the deployed model version, its endpoint, and the serving table refresh interval.
SERVED_VERSION = 1
MAIN_ENDPOINT = "churn-main"
PUBLISH_INTERVAL = timedelta(hours=1)
DRIFT_WEEKS = 4


def monitoring_run(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run all feature, model, drift and endpoint checks once and return their results."""
    namespace = create_workspace(spark, source_dir, "feature_updates", "inference_log")
    seed_from_feed(namespace)
    result = run_monitors(namespace, CHURN_MODEL, SERVED_VERSION, MAIN_ENDPOINT, as_of)
    return result.verdicts.select("check_name", "metric_value", "severity", "fired")


def alert_history(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Backfill the latency and drift checks for the month to date and return the stored alerts."""
    namespace = create_workspace(spark, source_dir, "inference_log")
    history = backfill_alerts(
        namespace, CHURN_MODEL, SERVED_VERSION, as_of.replace(day=1), as_of
    )
    return history.read().select(
        "check_date", "check_name", "severity", "metric_value", "message"
    )


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a combined completeness, range and freshness report for the feature table."""
    return feature_health.quality_report(feature_table(spark, source_dir))


def feature_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report null counts and overall completeness for the age, spend and recency features."""
    return feature_health.completeness_report(feature_table(spark, source_dir))


def feature_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the ranges of age, spend and recency, and invalid values in the feature table."""
    return feature_health.range_report(feature_table(spark, source_dir))


def feature_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report purchase recency and the number of stale rows in the feature table."""
    return feature_health.freshness_report(feature_table(spark, source_dir))


def feature_quality(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the dashboard tile with the feature table's row count, null counts, mean spend and p95 recency."""
    return feature_health.quality_tile(feature_table(spark, source_dir), as_of)


def feature_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact distribution statistics for each feature."""
    return feature_health.feature_statistics(feature_table(spark, source_dir))


def feature_quantiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate quartiles and p95 per feature and month from the feature feed."""
    return feature_health.monthly_quantiles_approx(
        read_source(spark, source_dir, "feature_updates")
    )


def completeness_trend(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the feature feed's daily null rates and completeness over the last 30 days."""
    return feature_health.completeness_trend(
        read_source(spark, source_dir, "feature_updates"), as_of
    )


def feature_drift_ks(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare each feature's current and baseline distributions with a Kolmogorov-Smirnov (KS) test."""
    return feature_drift.ks_drift(*_load_baseline_and_current(spark, source_dir, as_of))


def feature_drift_mean(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the features whose mean has drifted more than 20% from the baseline."""
    return feature_drift.mean_drift(
        *_load_baseline_and_current(spark, source_dir, as_of)
    )


def drifted_features(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the features flagged in the last week's stored daily drift test results."""
    drift_table = track_feature_drift(
        create_workspace(spark, source_dir, "feature_updates"), as_of
    )
    return feature_drift.drifted_features(drift_table.read(), as_of)


def computed_feature_drift(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run four weekly KS tests on the computed features against a baseline saved a week before the first test."""
    namespace = create_workspace(spark, source_dir, "raw_customers", "raw_transactions")
    baseline_date, *check_dates = (
        days_before(as_of, 7 * weeks) for weeks in range(DRIFT_WEEKS, -1, -1)
    )
    set_drift_baseline(namespace, baseline_date)
    metric_columns = [
        "ks_statistic",
        "p_value",
        "baseline_mean",
        "current_mean",
        "drift_percentage",
        "drift_detected",
    ]
    return (
        track_baseline_drift(namespace, check_dates)
        .read()
        .select("check_date", "feature_name", *metric_columns)
    )


def prediction_metrics(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute volume, confidence, positive rate and latency per model version over the last week."""
    return predictions.prediction_metrics(
        _read_inference_log(spark, source_dir), days_before(as_of, LATENCY_DAYS), as_of
    )


def model_performance_7d(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute daily volume, confidence, positive rate and latency over the last week."""
    return predictions.daily_performance(_read_inference_log(spark, source_dir), as_of)


def accuracy_trend(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute daily accuracy, confidence and positive rate over the last 30 days."""
    return predictions.accuracy_trend(_read_inference_log(spark, source_dir), as_of)


def hourly_latency(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute hourly prediction latency for the last day."""
    return predictions.hourly_latency(_read_inference_log(spark, source_dir), as_of)


def latency_percentiles_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute approximate latency percentiles per endpoint and day."""
    return predictions.daily_latency_approx(_read_inference_log(spark, source_dir))


def endpoint_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report traffic, errors, latency and health per endpoint and day."""
    return endpoints.compute_daily_health(_read_inference_log(spark, source_dir)).drop(
        "positive_rate"
    )


def prediction_drift(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare the current positive prediction rate with the preceding week's."""
    return drift.prediction_drift(_read_inference_log(spark, source_dir), as_of)


def prediction_drift_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each model version's daily positive prediction rate with its rate over the preceding week."""
    return drift.drift_by_model(_read_inference_log(spark, source_dir))


def serving_lag(spark: SparkSession, source_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Measure how far the serving table, as of its last hourly refresh, lags the current time and the feature feed."""
    updates = read_source(spark, source_dir, "feature_updates")
    now = end_of_day(as_of)
    serving_df = get_latest_features(
        updates.filter(col("update_timestamp") <= now - PUBLISH_INTERVAL)
    )
    return serving.serving_lag(serving_df, updates, now)


def request_feature_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each request with the feature row available at request time and that row's age."""
    updates = read_source(spark, source_dir, "feature_updates")
    return serving.request_feature_lag(
        _read_inference_log(spark, source_dir), updates, [SPEND]
    )


def sync_status(spark: SparkSession, source_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Report each published table's latest status and the time since its last successful sync."""
    return serving.sync_status(
        _read_job_runs(spark, source_dir, operations.PUBLISH_JOB), end_of_day(as_of)
    )


def run_metrics(spark: SparkSession, source_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Import the scheduler's feature job runs in two batches and return the run metrics table."""
    namespace = create_workspace(spark, source_dir)
    runs = _read_job_runs(spark, source_dir, operations.FEATURE_JOB)
    is_first_batch = holds(col("run_timestamp") < start_of_month(as_of))
    import_runs(namespace, runs.filter(is_first_batch))
    return import_runs(namespace, runs.filter(~is_first_batch)).read()


def feature_computation_health(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report daily feature job runs, failures, duration and peak throughput over the last 30 days."""
    return operations.computation_health(
        _read_job_runs(spark, source_dir, operations.FEATURE_JOB), as_of
    )


def feature_computation_performance(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Query the view of daily feature job runs, failures, duration and mean throughput over the last week."""
    namespace = create_workspace(spark, source_dir, "job_runs")
    set_view_date(namespace, as_of)
    return install_views(namespace)["feature_computation_performance"].read()


def dashboard_views(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Snapshot the live views' metrics at mid-month, then again on `as_of` after appending the remaining rows."""
    namespace = create_workspace(spark, source_dir)
    mid_month = as_of.replace(day=15)
    pending_appends = {}
    for name, timestamp_column in {
        "job_runs": "run_timestamp",
        "feature_updates": "update_timestamp",
    }.items():
        df = read_source(spark, source_dir, name)
        is_first_batch = holds(col(timestamp_column) < end_of_day(mid_month))
        pending_appends[namespace.save(TableSpec(name), df.filter(is_first_batch))] = (
            df.filter(~is_first_batch)
        )
    views = install_views(namespace)

    def unpivot_metrics(view: DataFrame) -> DataFrame:
        date_column, *metric_columns = view.columns
        wide_df = view.select(
            col(date_column).alias("row_date"),
            *(col(name).cast("double") for name in metric_columns)
        )
        return wide_df.unpivot("row_date", metric_columns, "metric", "metric_value")

    def snapshot_views(read_date: date) -> DataFrame:
        set_view_date(namespace, read_date)
        metrics_df = union_with_source(
            "view_name",
            {name: unpivot_metrics(view.read()) for name, view in views.items()},
        )
        return materialize(metrics_df.select(lit(read_date).alias("read_date"), "*"))

    mid_month_snapshot = snapshot_views(mid_month)
    for table, df in pending_appends.items():
        table.append(df)
    return union_by_name([mid_month_snapshot, snapshot_views(as_of)])


def job_success_rate(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute run count, success rate and duration per job and day over the last week."""
    return operations.job_success_rate(
        read_source(spark, source_dir, "job_runs"), as_of
    )


def compute_cost(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report billing units, cost and uptime per cluster and day over the last 30 days."""
    return operations.compute_cost(
        read_source(spark, source_dir, "compute_usage"), as_of
    )


def _read_inference_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "inference_log")


def _read_job_runs(spark: SparkSession, source_dir: str, job_name: str) -> DataFrame:
    return operations.filter_by_job(
        read_source(spark, source_dir, "job_runs"), job_name
    )


def _load_baseline_and_current(
    spark: SparkSession, source_dir: str, as_of: date
) -> tuple[DataFrame, DataFrame]:
    updates = read_source(spark, source_dir, "feature_updates")
    baseline_end = start_of_day(days_before(as_of, BASELINE_AGE_DAYS))
    baseline = get_latest_features(
        updates.filter(col("feature_timestamp") < baseline_end)
    )
    return baseline, get_latest_features(updates)
