"""Test the physical plan properties required to scale to large tables."""

import re

import pytest

from churnmill.plans.index import discover_plans
from tests.helpers import LARGE_DATA_SETTINGS, get_physical_plan, settings

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BroadcastExchange",
    "EvalPython",
    "collect_list",
)
UNTRUNCATED_PLAN_SETTINGS = {
    "spark.sql.maxMetadataStringLength": "1000",
    "spark.sql.debug.maxToStringFields": "200",
}


def large_data_plan(spark, source_dir, name):
    with settings(spark, LARGE_DATA_SETTINGS | UNTRUNCATED_PLAN_SETTINGS):
        return get_physical_plan(discover_plans()[name](spark, source_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("ab_assignment", 0),
        ("latency_percentiles_approx", 1),
        ("promotion_calendar", 1),
        ("customer_features", 2),
        ("customer_features_windowed", 2),
        ("churn_risk_score", 2),
        ("dimension_lookup", 2),
        ("training_set", 2),
        ("stratified_split", 3),
        ("gen_transactions", 3),
        # One shuffle each for requests and customers, and two for the feed (aggregation, then salting).
        ("feature_lookup", 4),
        ("seasonal_pricing", 5),
    ],
)
def test_plan_has_expected_shuffle_count_and_no_unscalable_operators(
    spark, awkward_extract, name, shuffles
):
    plan = large_data_plan(spark, awkward_extract, name)
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("churn_risk_score", "GreaterThanOrEqual(transaction_date,2025-11-01)"),
        ("affected_customers", "GreaterThan(change_timestamp,"),
        ("completeness_trend", "GreaterThanOrEqual(feature_timestamp,"),
        ("model_performance_7d", "GreaterThanOrEqual(prediction_timestamp,"),
        ("prediction_drift", "GreaterThanOrEqual(prediction_date,2025-12-23)"),
        ("sync_status", "EqualTo(job_name,publish_online)"),
    ],
)
def test_predicates_are_pushed_down_to_scan(spark, awkward_extract, name, pushed):
    assert pushed in large_data_plan(spark, awkward_extract, name)


def test_customer_features_use_column_pruning_and_partial_aggregation(
    spark, awkward_extract
):
    plan = large_data_plan(spark, awkward_extract, "customer_features")
    assert (
        "ReadSchema: struct<customer_id:bigint,amount:double,transaction_date:date>"
        in plan
    )
    assert re.search(
        r"Exchange hashpartitioning\(customer_id.*\n.*HashAggregate.*partial_sum", plan
    )
