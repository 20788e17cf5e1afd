"""Integration tests that run the recommended job schedule in sequence against a single namespace."""

import json

import pytest
from pyspark.sql.functions import col

from churnmill.features.definitions import CUSTOMER_KEY, RECENCY
from churnmill.functions.clock import end_of_day
from churnmill.jobs import daily, incremental, ingest, refresh, scoring
from churnmill.jobs.monitoring import run_monitors
from churnmill.jobs.tables import (
    CHURN_MODEL,
    CUSTOMER_FEATURES,
    RAW_CUSTOMERS,
    RAW_TRANSACTIONS,
)
from churnmill.ml.registry import load_model
from churnmill.plans.extract import PRODUCTION_MODEL, register_production_model
from churnmill.quality.validation import is_valid
from churnmill.sources.catalog import Namespace
from churnmill.streaming.features import maintain_customer_features
from churnmill.streaming.sources import stream_folder
from tests.helpers import (
    TODAY,
    days_before_today,
    utc_timestamp,
    source,
    stopping,
    collect_tuples,
)


def customers(spark, ages):
    return source(
        spark,
        "raw_customers",
        [
            (customer_id, age, days_before_today(400))
            for customer_id, age in ages.items()
        ],
    )


def purchases(spark, day, amounts):
    time_columns = {
        "transaction_date": utc_timestamp(day).date(),
        "change_timestamp": utc_timestamp(day),
    }
    return source(
        spark,
        "raw_transactions",
        [
            {CUSTOMER_KEY: customer_id, "amount": amount, **time_columns}
            for customer_id, amount in amounts.items()
        ],
    )


def test_two_day_schedule_excludes_invalid_rows_and_reads_features_as_of_run_date(
    spark, namespace, tmp_path
):
    namespace.save(
        RAW_CUSTOMERS, customers(spark, {1: 30, 2: 40, 3: 999, 4: None, 5: 50})
    )
    first_batch = purchases(spark, 1, {1: 10.0, 2: 20.0, 3: 30.0, 4: 40.0, 5: -5.0})
    namespace.save(RAW_TRANSACTIONS, first_batch)
    register_production_model(namespace)
    refresh.nightly(namespace, days_before_today(1))
    incremental.refresh_incrementally(namespace, days_before_today(1))

    second_batch = purchases(spark, 31, {1: 1.0, 3: 1.0, 5: 1.0})
    ingest.append_transactions(namespace, second_batch)
    first_batch.union(second_batch).filter(col(CUSTOMER_KEY) != 2).write.mode(
        "append"
    ).parquet(str(tmp_path))
    stream = stream_folder(spark, str(tmp_path), "raw_transactions")
    maintain_customer_features(stream, namespace, TODAY).awaitTermination()
    incremental.refresh_incrementally(namespace, TODAY)
    assert (
        refresh.publish_features(namespace, TODAY, changes_only=True)
        .read()
        .filter(~is_valid())
        .isEmpty()
    )

    scores = collect_tuples(
        scoring.score_batch(namespace, decimals=None).read().dropna(),
        CUSTOMER_KEY,
        "churn_probability",
    )
    log_df = (
        scoring.log_predictions(namespace, end_of_day(TODAY))
        .read()
        .dropna(subset="prediction")
    )
    report = json.loads(
        run_monitors(namespace, CHURN_MODEL, 1, "main", TODAY, "prediction_log").report
    )
    assert collect_tuples(namespace[CUSTOMER_FEATURES.name], CUSTOMER_KEY, RECENCY) == [
        (1, 0),
        (2, 29),
    ]

    serving_df = refresh.nightly(namespace, TODAY).read()
    assert collect_tuples(serving_df, CUSTOMER_KEY, "total_spend_30d", RECENCY) == [
        (1, 11.0, 0),
        (2, 20.0, 30),
    ]
    assert scores == collect_tuples(
        PRODUCTION_MODEL.score(serving_df), CUSTOMER_KEY, "churn_probability"
    )
    assert collect_tuples(log_df, CUSTOMER_KEY, "prediction_confidence") == [
        (customer_id, max(p, 1 - p)) for customer_id, p in scores
    ]
    assert report["checks"]["data_quality"]["max_recency"] == 30


def test_daily_pipeline_is_resumable_idempotent_and_scores_only_valid_customers(
    spark, namespace
):
    namespace.save(RAW_CUSTOMERS, customers(spark, {1: 30, 2: 40}))
    namespace.save(RAW_TRANSACTIONS, purchases(spark, 31, {1: -5.0}))
    register_production_model(namespace)
    daily.run_daily_pipeline(namespace, days_before_today(1), through=utc_timestamp(30))
    with stopping(daily, "run_monitors"):
        daily.run_daily_pipeline(namespace, TODAY)
    for _ in range(2):
        daily.run_daily_pipeline(namespace, TODAY)
    assert collect_tuples(
        namespace["prediction_log"],
        CUSTOMER_KEY,
        "prediction_date",
        "is_valid",
        "prediction",
    ) == [
        (1, days_before_today(1), True, 1),
        (1, TODAY, False, None),
        (2, days_before_today(1), True, 1),
        (2, TODAY, True, 1),
    ]
    alerts = collect_tuples(namespace["alert_history"], "check_date", "check_name")
    assert alerts == [
        (days_before_today(1), "staleness"),
        (TODAY, "drift"),
        (TODAY, "staleness"),
    ]
    assert namespace["monitoring_reports"].count() == 2


def test_newly_invalid_customer_is_excluded_from_training_and_scoring(
    spark, namespace, tmp_path
):
    def run_pipeline(target, folder, ages):
        tables = {
            "raw_customers": customers(spark, ages),
            "raw_transactions": purchases(
                spark, 1, {customer_id: 10.0 * customer_id for customer_id in ages}
            ),
            "customer_labels": source(
                spark,
                "customer_labels",
                [(customer_id, customer_id % 2) for customer_id in ages],
            ),
        }
        for name, df in tables.items():
            df.coalesce(1).write.parquet(str(tmp_path / folder / f"{name}.parquet"))
        return collect_tuples(
            scoring.run_end_to_end_pipeline(
                target, str(tmp_path / folder), TODAY
            ).read()
        )

    ages = {customer_id: 20 + 7 * customer_id for customer_id in range(1, 7)}
    reference_namespace = Namespace.scratch(spark)
    assert all(valid for _, valid, *_ in run_pipeline(namespace, "before", ages))
    assert run_pipeline(namespace, "after", ages | {1: 999})[0] == (
        1,
        False,
        None,
        None,
    )
    run_pipeline(
        reference_namespace,
        "without",
        {customer_id: age for customer_id, age in ages.items() if customer_id != 1},
    )
    retrained_model, expected_model = (
        load_model(target, CHURN_MODEL).model
        for target in (namespace, reference_namespace)
    )
    assert retrained_model.importances == pytest.approx(
        expected_model.importances, abs=1e-6
    )
