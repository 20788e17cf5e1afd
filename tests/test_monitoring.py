import json
from datetime import date

import numpy as np
import pytest

from churnmill.functions.clock import utc_now
from churnmill.jobs.dashboards import DASHBOARDS, publish_dashboards
from churnmill.jobs.live_views import install_views, set_view_date
from churnmill.jobs.monitoring import (
    MONITORING_REPORTS,
    backfill_alerts,
    run_monitors,
    track_feature_drift,
)
from churnmill.jobs.tables import CUSTOMER_FEATURES
from churnmill.monitoring import alerts, endpoints, feature_drift, feature_health
from churnmill.monitoring.prediction_drift import DriftPeriods, prediction_drift
from churnmill.plans import monitoring as plans
from churnmill.plans.extract import create_workspace
from churnmill.plans.statements import load_plan_sql
from churnmill.sources.catalog import TableSpec
from churnmill.sources.local import create_dataframe
from tests.helpers import (
    TODAY,
    days_before_today,
    assert_same_table,
    utc_timestamp,
    make_df,
    collect_single_record,
    run_sql,
    source,
    collect_tuples,
)

HEALTHY_REQUEST = {
    "model_name": "churn_model",
    "model_version": 1,
    "prediction_date": TODAY,
    "prediction_timestamp": utc_timestamp(31, 8),
    "prediction": 0,
    "inference_time_ms": 20.0,
    "endpoint_name": "main",
    "endpoint_state": "READY",
    "status_code": 200,
}


def make_inference_log(spark, *overrides):
    """Build an inference log with one row per override dict, using HEALTHY_REQUEST for defaults."""
    requests = [
        HEALTHY_REQUEST | {"request_id": request_id} | override
        for request_id, override in enumerate(overrides)
    ]
    return source(spark, "inference_log", requests)


@pytest.mark.parametrize(
    ("rule", "quiet", "firing"),
    [
        (alerts.COMPLETENESS_RULE, 0.95, 0.9499),
        (alerts.STALENESS_RULE, 0.2, 0.2001),
        (alerts.LATENCY_RULE, 500.0, 500.1),
    ],
)
def test_alert_does_not_fire_at_threshold_or_on_null_metric(spark, rule, quiet, firing):
    results_df = rule.check(
        make_df(spark, f"{rule.metric} double", [(quiet,), (firing,), (None,)])
    )
    assert dict(collect_tuples(results_df, "metric_value", "fired")) == {
        quiet: False,
        firing: True,
        None: False,
    }


@pytest.mark.parametrize(
    ("changes", "healthy"),
    [
        ([{}] * 20 + [{"status_code": 400}], True),
        ([{}] * 19 + [{"status_code": 400}], False),
        ([{"status_code": None}, {"status_code": 399}], True),
        ([{"inference_time_ms": 499.9}], True),
        ([{"inference_time_ms": 500.0}], False),
        ([{"inference_time_ms": None}], False),
        ([{}, {"endpoint_state": None}], False),
        ([{"endpoint_state": "NOT_READY"}, {}], True),
        ([{}, {"endpoint_state": "NOT_READY", "prediction_timestamp": None}], True),
    ],
)
def test_endpoint_health(spark, changes, healthy):
    assert (
        collect_single_record(
            endpoints.compute_daily_health(make_inference_log(spark, *changes))
        )["is_healthy"]
        is healthy
    )


def test_staleness_starts_after_sixty_days(spark):
    rows = [{"days_since_last_transaction": days} for days in (60, 61, 999, None)]
    metrics = collect_single_record(
        feature_health.freshness_report(
            create_dataframe(spark, rows, CUSTOMER_FEATURES.schema)
        )
    )
    assert (metrics["stale_count"], metrics["stale_fraction"]) == (2, 0.5)


def make_predictions(days_ago, num_positives, num_rows):
    return [
        {
            "prediction_date": days_before_today(days_ago),
            "prediction": int(n < num_positives),
        }
        for n in range(num_rows)
    ]


@pytest.mark.parametrize(
    ("baseline", "current", "expected"),
    [
        ((20, 100), (23, 100), (0.15, False)),
        ((20, 100), (24, 100), (0.2, True)),
        ((0, 10), (5, 10), (0.0, False)),
        ((0, 10), (0, 0), (None, False)),
        ((0, 0), (5, 10), (None, False)),
    ],
)
def test_prediction_drift(spark, baseline, current, expected):
    drift_df = prediction_drift(
        make_inference_log(
            spark, *make_predictions(8, *baseline), *make_predictions(0, *current)
        ),
        TODAY,
    )
    assert collect_tuples(drift_df, "drift_percentage", "drift_detected") == [expected]


def test_drift_periods_share_boundary_day_unless_disjoint(spark):
    log_df = make_inference_log(
        spark,
        *make_predictions(9, 1, 1),
        *make_predictions(2, 0, 1),
        *make_predictions(1, 1, 1),
        *make_predictions(0, 0, 1),
    )
    rate_columns = ("baseline_positive_rate", "current_positive_rate")
    assert collect_tuples(prediction_drift(log_df, TODAY), *rate_columns) == [
        (0.5, 0.5)
    ]
    assert collect_tuples(
        prediction_drift(log_df, TODAY, DriftPeriods(disjoint=True)), *rate_columns
    ) == [(0.0, 0.5)]


def ks_statistic(baseline, current):
    return max(
        abs(np.mean(baseline <= value) - np.mean(current <= value))
        for value in [*baseline, *current]
    )


def test_ks_statistics_match_brute_force(spark, either_plan):
    rng = np.random.default_rng(4)
    baseline = np.floor(rng.normal(0, 10, 300))
    periods = [
        baseline,
        baseline + 1000,
        baseline - 1000,
        rng.normal(3, 10, 40),
        np.array([0.0, 0.0]),
    ]
    baseline_df = make_df(spark, "x double", [(value,) for value in [*baseline, None]])
    current_df = make_df(
        spark,
        "day int, x double",
        [(day, x) for day, values in enumerate(periods) for x in values],
    )
    expected = [ks_statistic(baseline, values) for values in periods]

    ks_results = collect_tuples(
        feature_drift.ks_drift_by_period(baseline_df, current_df, "day", ["x"]),
        "day",
        "ks_statistic",
        "p_value",
    )
    assert [statistic for _, statistic, _ in ks_results] == pytest.approx(expected)
    assert expected[:3] == [0, 1, 1] and ks_results[0][2] == 1.0
    single_period_result = collect_single_record(
        feature_drift.ks_drift(baseline_df, current_df.filter("day = 3"), ["x"])
    )
    assert (
        single_period_result["ks_statistic"],
        single_period_result["p_value"],
    ) == pytest.approx(ks_results[3][1:])


def test_ks_drift_reports_only_baseline_mean_when_current_is_empty(spark):
    df = make_df(spark, "x double", [(1.0,), (3.0,)])
    assert collect_tuples(feature_drift.ks_drift(df, df.limit(0), ["x"])) == [
        ("x", None, None, 2.0, None, None, False)
    ]


def test_stddev_is_numerically_stable_with_large_mean(spark):
    df = make_df(spark, "x double", [(1e9 + offset,) for offset in (0, 1, 2)])
    assert collect_single_record(feature_health.feature_statistics(df, ["x"]))[
        "std_value"
    ] == pytest.approx(1.0)


@pytest.mark.parametrize("tables", ["extract", "awkward_extract"])
@pytest.mark.parametrize(
    ("plan", "levels", "groups"),
    [
        (
            plans.feature_quantiles_approx,
            (0.25, 0.5, 0.75, 0.95),
            f"""SELECT date_trunc('month', feature_timestamp)::DATE, feature_name, list(value)
            FROM ({load_plan_sql("feed_values")}) GROUP BY ALL""",
        ),
        (
            plans.latency_percentiles_approx,
            (0.5, 0.95, 0.99),
            """SELECT endpoint_name, prediction_date, list(inference_time_ms) FROM inference_log
            WHERE endpoint_name IS NOT NULL AND inference_time_ms IS NOT NULL GROUP BY ALL""",
        ),
    ],
    ids=["features", "latency"],
)
def test_approx_percentiles_are_within_rank_error_bound(
    spark, request, tables, plan, levels, groups
):
    source_dir = request.getfixturevalue(tables)
    values_by_group = {
        (a, b): np.array(values)
        for a, b, values in map(dict.values, run_sql(source_dir, groups).to_pylist())
    }
    estimates = collect_tuples(plan(spark, source_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        group: len(values) for group, values in values_by_group.items()
    }
    for row in estimates:
        values = values_by_group[row[:2]]
        for q, estimate in zip(levels, row[-len(levels) :]):
            assert (values < estimate).sum() <= (q + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (q - 0.001) * len(values) - 1


@pytest.mark.parametrize("tables", ["extract", "awkward_extract", "empty_extract"])
def test_alert_backfill_matches_daily_checks_and_is_idempotent(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    expected = run_sql(
        source_dir,
        """WITH figures AS (
            SELECT day,
                   quantile_cont(inference_time_ms, 0.95)
                       FILTER (model_name = 'churn_model' AND model_version = 1 AND prediction_date >= day - 7) AS p95,
                   avg(coalesce(prediction = 1, false)::INT) FILTER (prediction_date < day) AS baseline,
                   avg(coalesce(prediction = 1, false)::INT) FILTER (prediction_date >= day - 1) AS latest,
                   abs(latest / nullif(baseline, 0) - 1) AS drift
            FROM (SELECT make_date(2025, 12, d) AS day FROM range(1, 32) days(d))
            JOIN inference_log ON prediction_date BETWEEN day - 8 AND day
            GROUP BY day)
        SELECT day AS check_date, 'latency' AS check_name, 'warning' AS severity, p95 AS metric_value
        FROM figures WHERE p95 > 500
        UNION ALL SELECT day, 'drift', 'critical', drift FROM figures WHERE round(drift, 12) > 0.15""",
    )
    assert_same_table(plans.alert_history(spark, source_dir).drop("message"), expected)
    namespace = create_workspace(spark, source_dir, "inference_log")
    backfill_alerts(namespace, "churn_model", 1, date(2025, 12, 10), TODAY)
    history_df = backfill_alerts(
        namespace, "churn_model", 1, date(2025, 12, 1), TODAY
    ).read()
    assert_same_table(history_df.dropna().select(*expected.column_names), expected)


@pytest.fixture
def watched(namespace):
    row = {
        "customer_id": 1,
        "age": 30,
        "total_spend_30d": 1.0,
        "days_since_last_transaction": 999,
    }
    namespace.ensure(CUSTOMER_FEATURES).append_records(row)
    return namespace


def test_same_day_incidents_create_separate_alerts(spark, watched):
    for hour, state in ((9, "NOT_READY"), (12, "READY"), (15, "NOT_READY")):
        watched.save(
            TableSpec("inference_log"),
            make_inference_log(spark, {"endpoint_state": state}),
        )
        run_monitors(
            watched, "churn_model", 1, "main", TODAY, at=utc_timestamp(31, hour)
        )
    outages_df = watched[alerts.ALERT_HISTORY.name].filter("check_name = 'endpoint'")
    assert collect_tuples(outages_df, "checked_at") == [
        (utc_timestamp(31, 9),),
        (utc_timestamp(31, 15),),
    ]


def test_monitoring_reports_all_metrics_and_retry_does_not_duplicate_alerts(
    spark, watched
):
    watched.save(
        TableSpec("inference_log"),
        make_inference_log(spark, {}, {"prediction_date": days_before_today(3)}),
    )
    for _ in range(2):
        result = run_monitors(
            watched, "churn_model", 1, "main", TODAY, at=utc_timestamp(31, 9)
        )
    report = json.loads(result.report)
    assert report["checks"]["model_performance"]["total_predictions"] == 2
    assert report["checks"]["endpoint"]["is_healthy"] is True
    alert = collect_single_record(watched[alerts.ALERT_HISTORY.name])
    assert (alert["check_name"], [alert["message"]]) == ("staleness", report["alerts"])
    assert (result.report,) in collect_tuples(
        watched[MONITORING_REPORTS.name], "report"
    )


def test_check_error_is_recorded_and_remaining_checks_run(spark, watched):
    watched.save(
        TableSpec("inference_log"),
        make_inference_log(spark, {"inference_time_ms": 900.0}).drop("endpoint_state"),
    )
    result = run_monitors(watched, "churn_model", 1, "main", TODAY)
    assert "endpoint_state" in json.loads(result.report)["checks"]["endpoint"]["error"]
    assert collect_tuples(result.verdicts.filter("fired"), "check_name") == [
        ("endpoint",),
        ("latency",),
        ("staleness",),
    ]


def test_overlapping_drift_runs_do_not_duplicate_results(spark, extract):
    namespace = create_workspace(spark, extract, "feature_updates")
    for days in (2, 7):
        drift_df = track_feature_drift(namespace, TODAY, days).read()
    assert drift_df.count() == 8 * 8
    assert set(collect_tuples(drift_df, "drift_detected")) == {(False,), (True,)}


@pytest.mark.parametrize(
    ("plan", "column"),
    [
        (plans.accuracy_trend, "prediction_date"),
        (plans.model_performance_7d, "prediction_date"),
        (plans.completeness_trend, "feature_date"),
        (plans.feature_computation_health, "run_date"),
        (plans.feature_computation_performance, "run_date"),
        (plans.job_success_rate, "run_date"),
        (plans.compute_cost, "usage_date"),
        (plans.drifted_features, "drift_percentage"),
    ],
)
def test_dashboards_are_sorted_descending(spark, extract, plan, column):
    values = [row[column] for row in plan(spark, extract).collect()]
    assert len(values) > 1 and values == sorted(values, reverse=True)


def test_dashboard_views_are_published_only_when_source_tables_exist(spark, extract):
    namespace = create_workspace(spark, extract, "inference_log", "compute_usage")
    views = publish_dashboards(namespace, TODAY)
    assert (
        set(views)
        == {"model_performance_7d", "accuracy_trend", "hourly_latency", "compute_cost"}
        < set(DASHBOARDS)
    )
    for name in ("compute_cost", "hourly_latency"):
        view = f"{namespace.name}.{name}_latest"
        assert_same_table(
            spark.newSession().table(view), run_sql(extract, load_plan_sql(name))
        )


def test_dashboard_refreshes_only_when_published(spark, watched, either_plan):
    def read_dashboard():
        return collect_tuples(
            watched["feature_quality_latest"], "check_date", "total_features"
        )

    publish_dashboards(watched, days_before_today(1))
    watched.table(CUSTOMER_FEATURES.name).append_records({"customer_id": 2})
    assert read_dashboard() == [(days_before_today(1), 1)]
    publish_dashboards(watched, TODAY)
    assert read_dashboard() == [(TODAY, 2)]
    assert collect_tuples(watched["feature_freshness_snapshots"], "stale_fraction") == [
        (0.5,),
        (1.0,),
    ]


def test_live_view_reflects_table_and_date_changes_across_sessions(
    spark, namespace, either_plan
):
    def read_view():
        return collect_tuples(
            spark.newSession().table(f"{namespace.name}.feature_freshness")
        )

    def make_update(day, recency):
        return {
            "customer_id": 1,
            "feature_timestamp": utc_timestamp(day),
            "days_since_last_transaction": recency,
        }

    updates_table = namespace.save(
        TableSpec("feature_updates"),
        source(spark, "feature_updates", [make_update(1, 999)]),
    )
    for _ in range(2):
        assert list(install_views(namespace)) == ["feature_freshness"]
    set_view_date(namespace, TODAY)
    assert read_view() == [(TODAY, 1, 999, 1, 1.0)]
    set_view_date(namespace, None)
    updates_table.append_records(make_update(2, 60))
    start_date = utc_now().date()
    assert read_view() in (
        [(day, 1, 60, 0, 0.0)] for day in (start_date, utc_now().date())
    )
