import logging
from datetime import date

import pytest

from churnmill.jobs.tables import CUSTOMER_FEATURES
from churnmill.plans import quality as plans
from churnmill.quality import row_rules
from churnmill.quality.validation import FeatureValidationError, is_valid, require_valid
from churnmill.retail.promotions import mark_promotions
from churnmill.sources.files import read_source
from tests.helpers import (
    TODAY,
    days_before_today,
    assert_mean,
    make_df,
    collect_records,
    run_sql,
    source,
    collect_tuples,
)


def make_features_df(spark, *ages_and_spends):
    rows = [
        (n, age, 365, 5, spend, 100.0, 2, 0, 1)
        for n, (age, spend) in enumerate(ages_and_spends)
    ]
    return make_df(spark, CUSTOMER_FEATURES.schema, rows)


def test_valid_and_empty_tables_pass(spark):
    require_valid(make_features_df(spark, (30, 500.0), (18, 0.0), (100, 1.0)))
    require_valid(make_features_df(spark))


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([(150, 500.0)], "Invalid age values found: 1 rows"),
        ([(17, 1.0), (101, 1.0), (30, -1.0)], "Invalid age values found: 2 rows"),
        ([(30, -0.01)], "Negative spend values found"),
        ([(150, 1.0), (30, None)], "Null values found in features"),
    ],
)
def test_validation_raises_on_first_violated_rule(spark, rows, message):
    with pytest.raises(FeatureValidationError, match=message):
        require_valid(make_features_df(spark, *rows))
    assert make_features_df(spark, *rows).filter(~is_valid()).count() == len(rows)


def test_null_counts_are_reported_per_column_including_added_features(spark):
    features_df = make_features_df(spark, (30, 1.0), (None, 1.0), (40, 1.0)).selectExpr(
        "*", "nullif(age, 30) AS income"
    )
    with pytest.raises(
        FeatureValidationError,
        match="Null values found in features: 2 rows, 1 in age, 2 in income$",
    ):
        require_valid(features_df)


def test_raw_data_violations_are_counted_and_logged_without_raising(spark, caplog):
    customers_df = source(
        spark,
        "raw_customers",
        [(1, None, days_before_today(365)), (2, 30, days_before_today(366))],
    )
    transactions_df = source(
        spark,
        "raw_transactions",
        [(7, 1, -1.0, days_before_today(400))] * 2 + [(8, 1, 5000.0, TODAY)],
    )
    with caplog.at_level(logging.WARNING):
        counts = row_rules.log_violations(
            row_rules.find_raw_violations(
                transactions_df, customers_df, TODAY, max_tenure_days=365
            )
        )
    assert counts == {
        "age_missing": 1,
        "joined_too_early": 1,
        "amount_negative": 1,
        "dated_before_joining": 1,
    }
    assert "1 rows of raw_customers break the rule age_missing" in caplog.messages


@pytest.mark.parametrize("tables", ["extract", "awkward_extract", "empty_extract"])
def test_approx_distinct_customer_counts_are_within_tolerance(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    exact_counts = run_sql(
        source_dir,
        """WITH bought AS (
            SELECT date_trunc('month', transaction_date)::DATE AS month, customer_id FROM raw_transactions
            WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL)
        SELECT month, count(*) AS n, count(DISTINCT customer_id) AS monthly,
               (SELECT count(DISTINCT customer_id) FROM bought e WHERE e.month <= b.month) AS cumulative
        FROM bought b GROUP BY month ORDER BY month""",
    ).to_pylist()
    estimates = collect_tuples(plans.customer_coverage_approx(spark, source_dir))
    for (month, count, monthly, cumulative), expected in zip(
        estimates, exact_counts, strict=True
    ):
        assert (month, count) == (expected["month"], expected["n"])
        assert (monthly, cumulative) == pytest.approx(
            (expected["monthly"], expected["cumulative"]), rel=0.05, abs=2
        )


def test_calendar_promotions(spark):
    expected = {
        date(2024, 11, 22): "black_friday",
        date(2024, 11, 29): None,
        date(2025, 11, 28): "black_friday",
        date(2024, 11, 25): "cyber_monday",
        date(2025, 11, 24): None,
        date(2025, 12, 1): None,
        date(2025, 12, 19): None,
        date(2025, 12, 20): "christmas_week",
        date(2025, 12, 26): "christmas_week",
        date(2025, 12, 27): None,
        None: None,
    }
    transactions_df = source(
        spark,
        "raw_transactions",
        [(n, 1, 1.0, day) for n, day in enumerate(expected)] * 2,
    )
    calendar_only_rows, always_promoted_rows = (
        collect_tuples(mark_promotions(transactions_df, probability))
        for probability in (0.0, 1.0)
    )
    assert calendar_only_rows == [
        (n, day, rule, rule is not None)
        for n, (day, rule) in enumerate(expected.items())
    ]
    assert [promoted for *_, promoted in always_promoted_rows] == [
        day is not None for day in expected
    ]


def test_non_calendar_promotions_occur_at_default_probability(spark, extract):
    promotions_df = mark_promotions(read_source(spark, extract, "raw_transactions"))
    non_calendar_df = promotions_df.filter(
        "calendar_rule IS NULL AND transaction_date IS NOT NULL"
    )
    assert_mean((row["promoted"] for row in collect_records(non_calendar_df)), 0.15)
