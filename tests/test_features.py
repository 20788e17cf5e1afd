import pytest

from churnmill.features import history, labels
from churnmill.features.customer import compute_customer_features
from churnmill.features.definitions import FEATURES, CUSTOMER_KEY
from churnmill.sources.files import read_source
from tests.helpers import (
    TODAY,
    days_before_today,
    utc_timestamp,
    collect_single_record,
    source,
    collect_tuples,
)


def compute_single_customer_features(spark, purchases, **options):
    """Compute features for one customer from (amount, age in days) purchase tuples."""
    rows = [
        (n, 1, amount, None if days is None else days_before_today(days))
        for n, (amount, days) in enumerate(purchases)
    ]
    orphan_rows = [(-1, None, 5.0, TODAY), (-2, 99, 5.0, TODAY)]
    transactions_df = source(spark, "raw_transactions", rows + orphan_rows)
    customers_df = source(spark, "raw_customers", [(1, 25, days_before_today(365))])
    return collect_single_record(
        compute_customer_features(transactions_df, customers_df, TODAY, **options)
    )


def test_features_for_customer_with_single_purchase(spark):
    assert compute_single_customer_features(spark, [(100.0, 1)]) == dict(
        zip((CUSTOMER_KEY, *FEATURES), (1, 25, 365, 1, 100.0, 100.0, 1, 0, 0))
    )


def test_customer_without_purchases_gets_default_features(spark):
    assert tuple(compute_single_customer_features(spark, []).values()) == (
        1,
        25,
        365,
        0,
        0.0,
        0.0,
        999,
        0,
        0,
    )


@pytest.mark.parametrize(
    ("purchases", "feature", "expected"),
    [
        ([(10.0, 1), (None, 2), (20.0, 3)], "total_transactions_30d", 3),
        ([(10.0, 1), (None, 2), (20.0, 3)], "avg_transaction_value_30d", 15.0),
        ([(999.7, 1), (0.1, 1), (0.2, 1)], "is_high_value", 0),
        ([(1000.01, 1)], "is_high_value", 1),
        ([(1e17, 1)], "total_spend_30d", 1e17),
        ([(1e17, 1), (0.07, 1), (-1e17, 1)], "total_spend_30d", 0.07),
        ([(98_765_432_109.87, 1), (0.13, 1)], "total_spend_30d", 98_765_432_110.0),
        ([(1e300, 1), (1.0, 1)], "is_high_value", 1),
        ([(1.0, 1)] * 4, "is_frequent_buyer", 0),
        ([(1.0, 1)] * 5, "is_frequent_buyer", 1),
        ([(1.0, None)], "days_since_last_transaction", 999),
        ([(1.0, 1200)], "days_since_last_transaction", 1200),
        ([(1.0, -3), (1.0, 5)], "days_since_last_transaction", -3),
    ],
)
def test_feature_boundary_values(spark, purchases, feature, expected):
    assert compute_single_customer_features(spark, purchases)[feature] == expected


def test_lookback_window_limits_totals_but_not_recency(spark):
    windowed_features = compute_single_customer_features(
        spark, [(1.0, 29), (2.0, 30), (4.0, -1), (8.0, None)], window_days=30
    )
    assert (
        windowed_features["total_spend_30d"],
        windowed_features["days_since_last_transaction"],
    ) == (1.0, 29)
    inactive_features = compute_single_customer_features(
        spark, [(1.0, 400)], window_days=30
    )
    assert (
        inactive_features["total_transactions_30d"],
        inactive_features["days_since_last_transaction"],
    ) == (0, 400)


def test_each_snapshot_matches_features_computed_as_of_its_date(spark, awkward_extract):
    transactions_df, customers_df = (
        read_source(spark, awkward_extract, name)
        for name in ("raw_transactions", "raw_customers")
    )
    snapshot_dates = [
        TODAY,
        days_before_today(61),
        days_before_today(30),
        days_before_today(30),
    ]
    snapshots_df = history.compute_feature_snapshots(
        transactions_df, customers_df, snapshot_dates
    )
    for as_of in set(snapshot_dates):
        expected_df = compute_customer_features(
            transactions_df.where(f"transaction_date <= '{as_of}'"),
            customers_df.where(
                f"customer_since_date IS NULL OR customer_since_date <= '{as_of}'"
            ),
            as_of,
        )
        assert collect_tuples(
            snapshots_df.where(f"feature_date = '{as_of}'"), CUSTOMER_KEY, *FEATURES
        ) == collect_tuples(expected_df)


def test_point_in_time_features_exclude_transactions_arriving_after_label(spark):
    labels_df = source(spark, "customer_labels", [(1, 0, utc_timestamp(20, 2))])
    arrival_by_amount = {1.0: utc_timestamp(20, 2), 2.0: utc_timestamp(20, 2, 0, 1)}
    transactions_df = source(
        spark,
        "raw_transactions",
        [
            {
                CUSTOMER_KEY: 1,
                "amount": amount,
                "transaction_date": days_before_today(20),
                "change_timestamp": ts,
            }
            for amount, ts in arrival_by_amount.items()
        ],
    )
    assert (
        collect_single_record(
            history.compute_point_in_time_features(transactions_df, labels_df)
        )["total_spend_30d"]
        == 1.0
    )


@pytest.mark.parametrize(
    ("segment", "tenure", "purchases", "expected"),
    [
        ("new_customer", 10, [], 0.95),
        ("young_active", 200, [(50.0, 1), (50.0, 60)], 0.0),
        ("mid_stable", 200, [(100.0, 60), (100.0, 61)], 0.4),
        ("senior_declining", 30, [(50.0, 1), (49.99, 1)], 0.45),
        (None, 29, [(50.0, 1), (50.0, -5)], 0.3),
    ],
)
def test_churn_risk_rules(spark, segment, tenure, purchases, expected):
    transactions_df = source(
        spark,
        "raw_transactions",
        [(0, 1, amount, days_before_today(days)) for amount, days in purchases],
    )
    customers_df = source(
        spark, "raw_customers", [(1, 30, days_before_today(tenure), segment)]
    )
    assert (
        collect_single_record(
            labels.compute_churn_risk(transactions_df, customers_df, TODAY)
        )["churn_probability"]
        == expected
    )


def test_synthetic_labels_match_churn_probability_regardless_of_partitioning(
    spark, extract
):
    transactions_df, customers_df = (
        read_source(spark, extract, name)
        for name in ("raw_transactions", "raw_customers")
    )
    labels_df = labels.generate_synthetic_labels(transactions_df, customers_df, TODAY)
    for p, group in labels_df.toPandas().groupby("churn_probability"):
        assert (
            abs(group["churn_label"].sum() - p * len(group))
            <= 5 * (p * (1 - p) * len(group)) ** 0.5
        )
    assert collect_tuples(labels_df) == collect_tuples(
        labels.generate_synthetic_labels(
            transactions_df.repartition(5), customers_df.repartition(3), TODAY
        )
    )
