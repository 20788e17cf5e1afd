import math
from collections import Counter
from dataclasses import replace
from itertools import permutations

import pandas as pd
import pytest
from pyspark.sql.functions import lit, xxhash64

from churnmill.datagen import (
    baskets,
    corruption,
    customers,
    events,
    experiments,
    products,
    transactions,
)
from churnmill.datagen.datasets import PRESETS, ShopDataset
from churnmill.features.definitions import CUSTOMER_KEY
from churnmill.functions.clock import end_of_day
from churnmill.functions.draws import Draws
from churnmill.jobs import refresh, synthetic
from churnmill.jobs.tables import RAW_CUSTOMERS
from churnmill.plans import synthetic as plans
from churnmill.plans.index import discover_plans
from churnmill.quality.integrity import find_orphans
from churnmill.quality.row_rules import find_raw_violations
from churnmill.quality.validation import FeatureValidationError
from churnmill.retail.experiments import assign_arms, summarize_experiment
from churnmill.retail.pricing import SEASONAL_FACTORS
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    TODAY,
    days_before_today,
    assert_mean,
    make_df,
    collect_single_record,
    run_sql,
    settings,
    source,
    collect_tuples,
)

GENERATORS = [
    name for name, plan in discover_plans().items() if plan.__module__ == plans.__name__
]


def age_in_days(dates):
    return (pd.Timestamp(TODAY) - pd.to_datetime(dates)).dt.days


def floored_exponential_mean(mean):
    return 1 / math.expm1(1 / mean)


def assert_shares(values, expected):
    assert set(values) == set(expected)
    for value, share in expected.items():
        assert_mean(values == value, share)


def assert_uniform(values, low, high):
    assert values.between(low, high).all()
    assert_mean(values, (low + high) / 2)


def make_customers(spark, segment, count=3000, **columns):
    """Create long-tenured customers in one segment, with sparse IDs across the 64-bit range."""
    column_values = {
        "segment": segment,
        "customer_since_date": days_before_today(4000),
        "preferred_channel": "web",
    } | columns
    ids_df = spark.range(count).select(xxhash64("id").alias(CUSTOMER_KEY))
    return ids_df.withColumns(
        {name: lit(value) for name, value in column_values.items()}
    )


@pytest.mark.parametrize("name", GENERATORS)
def test_generators_are_deterministic_across_spark_configs(
    spark, awkward_extract, name
):
    expected = collect_tuples(discover_plans()[name](spark, awkward_extract))
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "2",
    }
    with settings(
        spark,
        LARGE_DATA_SETTINGS | overrides | {"spark.sql.session.timeZone": "Asia/Tokyo"},
    ):
        assert (
            expected
            and collect_tuples(discover_plans()[name](spark, awkward_extract))
            == expected
        )


@pytest.mark.parametrize("name", GENERATORS)
def test_empty_tables_generate_no_customers_or_activity(spark, empty_extract, name):
    result_df = discover_plans()[name](spark, empty_extract)
    if "row_count" in result_df.columns:
        result_df = result_df.where("row_count > 0 AND table_name != 'daily_metrics'")
    assert result_df.isEmpty()


def test_customers_match_life_stage_distributions(spark):
    generated = customers.generate_customers(spark, 20_000, TODAY).toPandas()
    assert (
        sorted(generated[CUSTOMER_KEY]) == list(range(1, 20_001))
        and generated["age"].between(18, 80).all()
    )
    shares = {
        "young_active": 0.25,
        "mid_stable": 0.4,
        "senior_declining": 0.2,
        "new_customer": 0.15,
    }
    assert_shares(generated["segment"], shares)
    for segment, group in generated.groupby("segment"):
        stage = customers.LIFE_STAGES[segment]
        assert_uniform(
            age_in_days(group["customer_since_date"]),
            stage.min_tenure,
            stage.max_tenure,
        )
    assert_mean(generated.query("segment == 'mid_stable'")["age"], 41.5)


def test_append_customers_continues_from_max_id_and_preserves_existing_rows(
    spark, namespace
):
    table = namespace.save(
        RAW_CUSTOMERS, source(spark, "raw_customers", [(-5, 30), (2**63 - 3, 40)])
    )
    assert collect_tuples(
        synthetic.append_customers(table, 2, TODAY), CUSTOMER_KEY
    ) == [(2**63 - 2,), (2**63 - 1,)]
    assert table.read().count() == 4
    with pytest.raises(ValueError, match="no room"):
        synthetic.append_customers(table, 1, TODAY)


def test_shoppers_match_segment_quotas_and_distributions(spark):
    generated = (
        customers.generate_shoppers(spark, 20_009, TODAY)
        .toPandas()
        .sort_values(CUSTOMER_KEY)
    )
    quotas = {
        "premium": 2000,
        "frequent": 4001,
        "occasional": 8003,
        "bargain": 4001,
        "new": 2000,
    }
    assert generated["segment"].tolist() == [
        name for name, quota in quotas.items() for _ in range(quota)
    ]
    assert (
        generated["age"].between(18, 75).all()
        and generated["income"].between(30_000, 200_000).all()
    )
    assert_shares(generated["city"], dict.fromkeys(customers.CITIES, 0.2))
    assert_mean(generated["email_subscriber"], 0.6)
    premium = generated.query("segment == 'premium'")
    assert_mean(premium["age"], 44.5)
    assert_mean(premium["income"], 100_000)
    assert_shares(
        premium["preferred_channel"], {"web": 0.4, "mobile": 0.3, "store": 0.3}
    )
    assert_uniform(age_in_days(premium["customer_since_date"]), 730, 2554)


def test_generate_products(spark):
    generated = products.generate_products(
        spark.range(5000).toDF("product_id")
    ).toPandas()
    assert_shares(generated["category"], dict.fromkeys(products.PRICE_RANGES, 0.1))
    for category, group in generated.groupby("category"):
        assert_uniform(group["base_price"], *products.PRICE_RANGES[category])
    assert (
        (generated["unit_cost"] - 0.6 * generated["base_price"]).abs() < 0.0051
    ).all()
    assert (
        generated["product_name"]
        == generated["category"] + "_Product_" + generated["product_id"].map(str)
    ).all()
    assert_uniform(generated["stock_quantity"], 10, 999)


def test_generate_transactions(spark):
    generated = transactions.generate_transactions(
        make_customers(spark, "young_active"), TODAY
    ).toPandas()
    generated["age"] = age_in_days(generated["transaction_date"])
    assert (
        generated["transaction_id"].is_unique
        and generated["amount"].between(10, 5000).all()
    )
    assert_mean(generated.groupby(CUSTOMER_KEY).size(), 22.5)
    assert_mean(generated["amount"], 150)
    assert_mean(generated.groupby(CUSTOMER_KEY)["age"].min() >= 60, 0.15)
    is_churned = generated.groupby(CUSTOMER_KEY)["age"].transform("min") >= 60
    assert_uniform(generated["age"][is_churned], 60, 364)
    assert_mean(generated["age"][~is_churned], floored_exponential_mean(30))


def test_no_transactions_before_signup_or_for_unknown_segments(spark):
    rows = [
        (1, 30, days_before_today(5), "mid_stable"),
        (2, 30, None, "mid_stable"),
        (3, 30, days_before_today(900), "MID_STABLE"),
        (4,),
    ]
    generated = transactions.generate_transactions(
        source(spark, "raw_customers", rows), TODAY, mean_transactions=200, churn_rate=0
    )
    assert set(collect_tuples(generated, CUSTOMER_KEY, "transaction_date")) == {
        (1, days_before_today(days)) for days in range(6)
    }


@pytest.mark.parametrize("by_price", [True, False])
def test_baskets_are_sampled_without_replacement(spark, either_plan, by_price):
    # With these prices, each digit of a basket's amount in base 4 is one product's quantity.
    prices = [4**power for power in range(5)]
    products_df = make_df(
        spark, "product_id bigint, base_price double", enumerate([*prices, None, 0, -1])
    )
    basket_totals = baskets.add_basket_totals(
        spark.range(40_000), products_df, Draws(1, "id"), lit(by_price)
    ).toPandas()
    quantities = pd.DataFrame(
        {
            price: basket_totals["list_amount"].astype(int) // price % 4
            for price in prices
        }
    )
    assert (
        len(basket_totals) == 40_000
        and ((quantities > 0).sum(axis=1) == basket_totals["num_items"]).all()
    )
    assert_shares(basket_totals["num_items"], {1: 0.5, 2: 0.3, 3: 0.15, 4: 0.05})
    assert_shares(quantities[256][quantities[256] > 0], {1: 0.7, 2: 0.25, 3: 0.05})

    weights = {price: price if by_price else 1 for price in prices}
    inclusion_probs = Counter()
    for order in permutations(prices, 3):
        remaining_weights = [
            sum(weights.values()) - sum(weights[price] for price in order[:n])
            for n in range(3)
        ]
        inclusion_probs.update(
            dict.fromkeys(
                order,
                math.prod(
                    weights[price] / remaining
                    for price, remaining in zip(order, remaining_weights)
                ),
            )
        )
    for price in prices[:4]:
        assert_mean(
            quantities[price][basket_totals["num_items"] == 3] > 0,
            inclusion_probs[price],
        )


def test_generate_seasonal_transactions(spark):
    products_df = make_df(spark, "product_id bigint, base_price double", [(1, 100.0)])
    generated = transactions.generate_seasonal_transactions(
        make_customers(spark, "bargain"), products_df, TODAY
    ).toPandas()
    dates = pd.to_datetime(generated["transaction_date"])
    assert generated["transaction_id"].is_unique and (generated["num_items"] == 1).all()
    assert_mean(generated.groupby(CUSTOMER_KEY).size(), 12)
    assert_shares(
        generated["channel"],
        {"web": 0.8 + 0.2 / 3, "mobile": 0.2 / 3, "store": 0.2 / 3},
    )
    assert generated["is_promotion"][dates.between("2025-12-20", "2025-12-26")].all()
    assert_mean(generated["is_promotion"][dates.dt.month < 11], 0.15)
    assert (generated["discount_applied"] == 0.2 * generated["is_promotion"]).all()
    seasonal_factor = dates.dt.month.map(lambda month: SEASONAL_FACTORS[month - 1])
    units = generated["amount"] / (
        100 * seasonal_factor * (1 - generated["discount_applied"])
    )
    assert_uniform(units / units.round(), 0.9499, 1.0501)


def test_final_transactions_of_churning_shoppers_are_backdated(spark):
    products_df = make_df(spark, "product_id bigint, base_price double", [(1, 100.0)])
    shoppers_df = make_customers(spark, "premium", 200)
    generated = transactions.generate_seasonal_transactions(
        shoppers_df, products_df, TODAY, churn_rate=1
    ).toPandas()
    for _, history in generated.sort_values("transaction_id").groupby(CUSTOMER_KEY):
        assert (
            age_in_days(history["transaction_date"]).iloc[int(0.6 * len(history)) + 1 :]
            >= 60
        ).all()


@pytest.mark.parametrize(
    ("segment", "subscriber", "count", "types"),
    [
        ("premium", True, 50, events.SUBSCRIBER_EVENTS),
        ("frequent", False, 40, events.NON_SUBSCRIBER_EVENTS),
        (None, None, 20, events.NON_SUBSCRIBER_EVENTS),
    ],
)
def test_generate_engagement_events(spark, segment, subscriber, count, types):
    shoppers_df = make_customers(
        spark, segment, 1000, email_subscriber=lit(subscriber).cast("boolean")
    )
    generated = events.generate_engagement_events(shoppers_df, TODAY).toPandas()
    assert generated["event_id"].is_unique and set(generated["channel"]) == {"web"}
    assert_mean(generated.groupby(CUSTOMER_KEY).size(), count)
    assert_mean(age_in_days(generated["event_date"]), floored_exponential_mean(15))
    assert_shares(generated["event_type"], types)


def test_generate_stream_events(spark):
    now = end_of_day(TODAY)
    customers_df = make_customers(spark, "new", 10)
    generated = (
        events.generate_stream_events(customers_df, 20_000, now).toArrow().to_pandas()
    )
    assert sorted(generated["event_id"]) == sorted(
        f"stream_{number}" for number in range(20_000)
    )
    assert_shares(
        generated[CUSTOMER_KEY],
        {key: 0.1 for (key,) in collect_tuples(customers_df, CUSTOMER_KEY)},
    )
    assert_shares(generated["event_type"], events.SHOP_EVENTS)
    assert set((now - generated["event_timestamp"]).dt.total_seconds() / 60) == set(
        range(1440)
    )
    assert_uniform(
        generated["session_id"].str.removeprefix("session_").astype(int), 1000, 9998
    )


def test_experiment_summary_recovers_generated_lift(spark):
    assignments_df = assign_arms(make_customers(spark, "new", 200_000), TODAY)
    outcomes_df = experiments.generate_outcomes(assignments_df)
    assert collect_single_record(summarize_experiment(assignments_df, outcomes_df))[
        "lift"
    ] == pytest.approx(0.15, abs=0.06)
    generated = outcomes_df.toPandas()
    assert_shares(generated["ab_variant"], {"control": 0.5, "treatment": 0.5})
    for arm, conversion_rate, mean_value in (
        ("control", 0.1, 130),
        ("treatment", 0.115, 150),
    ):
        arm_outcomes = generated[generated["ab_variant"] == arm]
        converted = arm_outcomes.query("converted == 1")
        unconverted = arm_outcomes.query("converted == 0")
        assert_uniform(age_in_days(arm_outcomes["assignment_date"]), 1, 29)
        assert_mean(arm_outcomes["converted"], conversion_rate)
        assert_mean(converted["conversion_value"], mean_value)
        assert_uniform(
            age_in_days(converted["assignment_date"])
            - age_in_days(converted["conversion_date"]),
            0,
            6,
        )
        assert (unconverted["conversion_value"] == 0).all() and unconverted[
            "conversion_date"
        ].isna().all()


def test_keeps_earliest_assignment_and_prefers_control_on_ties(spark):
    rows = [
        (1, "treatment", days_before_today(3)),
        (1, "control", days_before_today(2)),
        (1, "Control", days_before_today(9)),
        (1, "control", None),
    ]
    rows += [
        (2, "treatment", days_before_today(3)),
        (2, "control", days_before_today(3)),
        (3, None, days_before_today(3)),
    ]
    first_assignments_df = experiments.get_first_assignments(
        source(spark, "ab_assignments", rows)
    )
    assert collect_tuples(first_assignments_df) == [
        (1, "treatment", days_before_today(3)),
        (2, "control", days_before_today(3)),
    ]


def test_corrupts_exact_fraction_and_leaves_other_rows_unchanged(spark, extract):
    changes = plans.inject_quality_issues(spark, extract).toPandas()
    row_counts = changes["table_name"].value_counts()
    issue_counts = changes["issue"].value_counts()
    assert (
        row_counts["raw_transactions"]
        == run_sql(extract, "SELECT DISTINCT * FROM raw_transactions").num_rows
    )
    assert issue_counts["negative_amount"] == row_counts["raw_transactions"] // 50
    assert (
        issue_counts["invalid_age"]
        == row_counts["raw_customers"] // 100
        >= issue_counts["null_age"]
        > 0
    )

    by_issue = dict(list(changes.fillna({"issue": "none"}).groupby("issue")))
    assert by_issue["none"]["new_value"].equals(by_issue["none"]["old_value"])
    assert by_issue["null_age"]["new_value"].isna().all()
    assert set(by_issue["invalid_age"]["new_value"]) in [
        {age} for age in corruption.IMPOSSIBLE_AGES
    ]
    negated = by_issue["negative_amount"]
    assert negated["new_value"].equals(-negated["old_value"].abs())
    assert_mean(
        negated["row_id"]
        <= changes.query("table_name == 'raw_transactions'")["row_id"].median(),
        0.5,
    )


def test_churn_dataset_has_referential_integrity_and_passes_validation(namespace):
    verification = (
        synthetic.create_churn_dataset(namespace, PRESETS["small"], TODAY)
        .toPandas()
        .set_index("table_name")
    )
    assert (verification["row_count"] == verification["distinct_keys"]).all()
    row_counts = verification["row_count"]
    assert row_counts[
        ["raw_customers", "customer_labels", "daily_metrics"]
    ].tolist() == [1000, 1000, 180]
    transactions_df = namespace["raw_transactions"]
    customers_df = namespace["raw_customers"]
    assert find_orphans(transactions_df, "transaction_id", customers_df).isEmpty()
    assert find_raw_violations(transactions_df, customers_df, TODAY).isEmpty()
    assert refresh.refresh_features(namespace, TODAY).written == 1000


def test_validation_detects_corrupted_dataset(namespace):
    synthetic.create_churn_dataset(
        namespace, replace(PRESETS["small"], corruption_rate=0.03), TODAY
    )
    report = synthetic.build_raw_quality_report(namespace)
    assert (
        report["customers"]["invalid_ages"] == 15
        and report["customers"]["null_ages"] > 0
    )
    assert (
        report["transactions"]["negative_amounts"]
        == report["transactions"]["total_transactions"] * 3 // 100
    )
    with pytest.raises(FeatureValidationError, match="Null values"):
        refresh.refresh_features(namespace, TODAY)


def test_shop_dataset_has_referential_integrity(namespace):
    verification = synthetic.create_shop_dataset(
        namespace, ShopDataset(500, 20, 100), TODAY
    ).toPandas()
    assert (
        len(verification) == 5
        and (verification["row_count"] == verification["distinct_keys"]).all()
    )
    for name in ("shop_transactions", "engagement_events", "stream_events"):
        assert (
            not namespace[name].isEmpty()
            and find_orphans(
                namespace[name], CUSTOMER_KEY, namespace["shoppers"]
            ).isEmpty()
        )
