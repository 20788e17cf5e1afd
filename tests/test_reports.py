"""Test profiling, pricing and monitoring on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from churnmill.functions.clock import end_of_day
from churnmill.monitoring import serving
from churnmill.monitoring.feature_drift import mean_drift
from churnmill.monitoring.prediction_drift import drift_by_model
from churnmill.monitoring.predictions import hourly_latency
from churnmill.quality import integrity, profiles
from churnmill.quality.validation import null_counts
from churnmill.retail.daily import daily_metrics
from churnmill.retail.pricing import enrich_lines, price_baskets
from tests.helpers import (
    TODAY,
    days_before_today,
    utc_timestamp,
    make_df,
    source,
    collect_tuples,
)


@pytest.fixture
def customers(spark):
    rows = [
        (1, 17, days_before_today(10), "new"),
        (2, 100, days_before_today(-2), "new"),
        (3, None, None, "New"),
        (4, 30, days_before_today(5), None),
    ]
    return source(spark, "raw_customers", rows)


@pytest.fixture
def transactions(spark):
    duplicate_row = (1, 1, 0.1, days_before_today(1))
    rows = [
        duplicate_row,
        duplicate_row,
        (2, 1, -5.2, days_before_today(400)),
        (3, 9, None, TODAY),
        (4, None, 10_005.0, days_before_today(-3)),
    ]
    return source(spark, "raw_transactions", rows)


@pytest.fixture
def products(spark):
    return source(
        spark,
        "products",
        [(1, "Ball", "Toys", 10.1), (2, "Pen", None, 0.2), (3, "Gift", "Toys", None)],
    )


def test_customer_profile(customers):
    assert collect_tuples(profiles.customer_profile(customers)) == [
        (4, 1, 1, 17, 100, 49.0, days_before_today(10), days_before_today(-2))
    ]


def test_transaction_profile(transactions, customers):
    profile = collect_tuples(profiles.transaction_profile(transactions, customers))
    assert profile == [
        (
            5,
            1,
            1,
            -5.2,
            10_005.0,
            2_500.0,
            10_000.0,
            days_before_today(400),
            days_before_today(-3),
            403,
            1.25,
        )
    ]


def test_label_profile(spark):
    labels = source(spark, "customer_labels", enumerate([1, 0, 0, 0, None, 7]))
    assert collect_tuples(profiles.label_profile(labels)) == [(6, 1, 3, 0.25)]


def test_daily_profile(transactions):
    profile = profiles.daily_profile(daily_metrics(transactions, TODAY))
    assert collect_tuples(profile) == [
        (365, date(2025, 1, 1), TODAY, 3 / 365, 0.2 / 365)
    ]


def test_activity_calibration(transactions):
    assert collect_tuples(profiles.activity_calibration(transactions)) == [
        (2, 2.0, pytest.approx(2**0.5), -5.0)
    ]


def test_value_distribution(customers):
    distribution = collect_tuples(profiles.value_distribution(customers, ["segment"]))
    assert distribution == [
        ("segment", "New", 1, 0.25),
        ("segment", "new", 2, 0.5),
        ("segment", None, 1, 0.25),
    ]


def test_key_uniqueness(transactions, customers):
    assert collect_tuples(
        integrity.key_uniqueness(transactions, ["transaction_id"])
    ) == [(5, 4, 1, False)]
    assert collect_tuples(integrity.key_uniqueness(customers, ["segment", "age"])) == [
        (4, 4, 0, True)
    ]


def test_customer_coverage(transactions, customers):
    assert collect_tuples(integrity.customer_coverage(transactions, customers)) == [
        (2, 4, 1, 0.25)
    ]


def test_null_counts(spark):
    df = make_df(
        spark,
        "id int, note string, recency int",
        [(None, "", 999), (2, None, 0), (2, None, 0)],
    )
    assert collect_tuples(null_counts(df, ignore=["id"])) == [
        ("note", 3, 2),
        ("recency", 3, 0),
    ]


def test_enrich_lines_keeps_duplicates_and_drops_unmatched_products(spark, products):
    lines = source(
        spark,
        "basket_lines",
        [(7, 1, 2, -2), (7, 1, 2, -2), (7, 2, 3, 1), (7, 3, 99, 1), (7, 4, None, 1)],
    )
    pen_row = (7, 1, 2, -2, "Pen", None, 0.2, -0.4)
    assert collect_tuples(enrich_lines(lines, products)) == [
        pen_row,
        pen_row,
        (7, 2, 3, 1, "Gift", "Toys", None, None),
    ]


def test_price_baskets_applies_seasonality_and_discount(spark, products):
    december_sale = (7, 1, 1.0, TODAY, "web", False, 0.2)
    sales = source(
        spark,
        "raw_transactions",
        [december_sale, december_sale, (8, 1, 1.0, date(2025, 1, 9)), (9, 1, 1.0)],
    )
    rows = [
        (7, 1, 1, 2),
        (7, 1, 1, 2),
        (7, 2, 2, -1),
        (7, 3, 3, 5),
        (7, 4, 1, None),
        (8, 1, 2, 5),
        (9, 1, 1, 1),
    ]
    assert collect_tuples(
        price_baskets(sales, source(spark, "basket_lines", rows), products)
    ) == [
        (7, 2, 20.0, 1.4, pytest.approx(22.4)),
        (8, 1, 1.0, 0.8, 0.8),
    ]


def test_price_baskets_handles_large_values_without_precision_loss_or_overflow(spark):
    max_int = 2**31 - 1
    products = source(
        spark,
        "products",
        [(1, None, None, 1e17), (2, None, None, 0.1), (3, None, None, 8_000_000.0)],
    )
    sales = source(
        spark,
        "raw_transactions",
        [(transaction_id, 1, 1.0, TODAY) for transaction_id in range(4)],
    )
    baskets = [
        [(1, 2)],
        [(1, 1), (2, 3), (1, -1)],
        [(3, max_int)] * 8,
        [(3, max_int), (2, -1), (3, -max_int)],
    ]
    rows = [
        (transaction_id, line_number, *line)
        for transaction_id, basket in enumerate(baskets)
        for line_number, line in enumerate(basket, 1)
    ]
    priced_df = price_baskets(sales, source(spark, "basket_lines", rows), products)
    assert collect_tuples(priced_df, "transaction_id", "list_amount") == [
        (0, 2e17),
        (1, 0.3),
        (2, 64e6 * max_int),
        (3, -0.1),
    ]


def test_serving_lag(spark):
    serving_df = source(
        spark,
        "feature_updates",
        [(1, utc_timestamp(31, 22, 30, 30)), (2, utc_timestamp(30))],
    )
    updates = serving_df.union(
        source(
            spark,
            "feature_updates",
            [
                (1, utc_timestamp(2)),
                (2, utc_timestamp(31)),
                (3, utc_timestamp(1)),
                (3, utc_timestamp(1)),
            ],
        )
    )
    assert collect_tuples(
        serving.serving_lag(serving_df, updates, end_of_day(TODAY))
    ) == [(2, utc_timestamp(31, 22, 30, 30), 89, 2)]


def test_sync_status(spark):
    rows = [
        ("a", "features", utc_timestamp(31, 22), "Success"),
        ("b", "features", utc_timestamp(31, 23), "success "),
        ("c", "features", utc_timestamp(31, 23), "FAILED"),
        ("d", "labels", utc_timestamp(1), None),
        ("e", "labels", None, "SUCCESS"),
    ]
    runs = make_df(
        spark,
        "run_id string, published_table string, run_timestamp timestamp, status string",
        rows,
    )
    assert collect_tuples(serving.sync_status(runs, end_of_day(TODAY))) == [
        ("features", "FAILED", utc_timestamp(31, 22), 120),
        ("labels", None, None, None),
    ]


def test_drift_by_model_uses_previous_seven_calendar_days_as_baseline(spark):
    predictions = {9: [1, 1], 7: [0, None], 1: [1, 0], 0: [1, 0]}
    rows = [
        ("churn", 1, days_before_today(days_ago), value)
        for days_ago, values in predictions.items()
        for value in values
    ]
    schema = (
        "model_name string, model_version int, prediction_date date, prediction int"
    )
    assert [
        row[2:]
        for row in collect_tuples(
            drift_by_model(make_df(spark, schema, [*rows, ("churn", None, TODAY, 1)]))
        )
    ] == [
        (days_before_today(9), None, 1.0, None, False),
        (days_before_today(7), 1.0, 0.0, 1.0, True),
        (days_before_today(1), 0.0, 0.5, 0.0, False),
        (TODAY, 0.25, 0.5, 1.0, True),
    ]


def test_hourly_latency(spark):
    requests = [
        (utc_timestamp(31, 8), 100.0),
        (utc_timestamp(30, 8, 59), 200.0),
        (utc_timestamp(31, 8), None),
        (utc_timestamp(31, 9), None),
        (None, 7.0),
    ]
    rows = [
        *((TODAY, *request) for request in requests),
        (days_before_today(1), utc_timestamp(31, 8), 900.0),
    ]
    log_df = make_df(
        spark,
        "prediction_date date, prediction_timestamp timestamp, inference_time_ms double",
        rows,
    )
    assert collect_tuples(hourly_latency(log_df, TODAY)) == [
        (8, 150.0, 195.0, 199.0, 200.0),
        (9, None, None, None, None),
        (None, 7.0, 7.0, 7.0, 7.0),
    ]


def test_mean_drift(spark):
    schema = "at_limit int, beyond int, from_zero int, emptied int"
    baseline_df = make_df(spark, schema, [(5, 5, -1, 1), (15, 15, 1, None)])
    current_df = make_df(spark, schema, [(12, 7, 3, None)])
    assert collect_tuples(mean_drift(baseline_df, current_df, baseline_df.columns)) == [
        ("at_limit", 10.0, 12.0, 0.2, False),
        ("beyond", 10.0, 7.0, 0.3, True),
        ("emptied", 1.0, None, None, False),
        ("from_zero", 0.0, 3.0, None, False),
    ]
