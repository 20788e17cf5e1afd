import re
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from churnmill.features.customer import compute_customer_features
from churnmill.features.definitions import FEATURES, CUSTOMER_KEY
from churnmill.functions.clock import end_of_day, start_of_day
from churnmill.jobs import (
    erasure,
    incremental,
    ingest,
    intraday,
    monitoring,
    prediction_log,
    refresh,
)
from churnmill.jobs.feature_table import read_current_features, merge_features
from churnmill.jobs.runlog import RUN_METRICS
from churnmill.jobs.tables import CUSTOMER_FEATURES, RAW_CUSTOMERS, RAW_TRANSACTIONS
from churnmill.monitoring.alerts import ALERT_HISTORY
from churnmill.monitoring.serving import serving_lag
from churnmill.quality.validation import FeatureValidationError
from churnmill.sources.catalog import Namespace, Table, TableSpec
from churnmill.sources.files import list_subfolders
from churnmill.sources.scratch import shared_folder
from churnmill.store.serving import PUBLISH_LOG
from tests.helpers import (
    TODAY,
    days_before_today,
    utc_timestamp,
    make_df,
    collect_single_record,
    get_physical_plan,
    rows_moved,
    settings,
    source,
    stopping,
    collect_tuples,
)


def deliver(namespace, *purchases):
    """Append (customer ID, amount, day of December) transactions, each arriving on its transaction date."""
    rows = [
        {
            CUSTOMER_KEY: customer_id,
            "amount": amount,
            "transaction_date": utc_timestamp(day).date(),
            "change_timestamp": utc_timestamp(day),
        }
        for customer_id, amount, day in purchases
    ]
    ingest.append_transactions(
        namespace, source(namespace.spark, "raw_transactions", rows)
    )


def save_customers(namespace, age_by_customer):
    rows = [
        (customer_id, age, days_before_today(400))
        for customer_id, age in age_by_customer.items()
    ]
    namespace.save(RAW_CUSTOMERS, source(namespace.spark, "raw_customers", rows))


@pytest.fixture
def shop(spark, namespace):
    save_customers(namespace, {1: 30, 2: 40})
    namespace.save(RAW_TRANSACTIONS, source(spark, "raw_transactions", []))
    deliver(namespace, (1, 100.0, 1), (2, 10.0, 1), (None, 1.0, 1))
    return namespace


def test_successful_refresh_logs_run_metrics(shop):
    assert refresh.refresh_features(shop, TODAY) == refresh.RefreshResult(
        written=2, kept_out=0
    )
    run = collect_single_record(shop[RUN_METRICS.name])
    assert (
        run["status"],
        run["num_customers_processed"],
        run["num_features_computed"],
    ) == ("success", 2, 8)
    assert run["rows_per_second"] == pytest.approx(2 / run["duration_seconds"])


def test_invalid_row_fails_refresh_and_alerts_without_writing_features(shop):
    refresh.refresh_features(shop, TODAY)
    rows_before = collect_tuples(shop[CUSTOMER_FEATURES.name])
    save_customers(shop, {1: 31, 2: 150})
    with pytest.raises(FeatureValidationError, match="Invalid age"):
        refresh.refresh_features(shop, TODAY)
    assert collect_tuples(shop[CUSTOMER_FEATURES.name]) == rows_before
    assert (
        "Invalid age"
        in collect_single_record(shop[RUN_METRICS.name].filter("status = 'failed'"))[
            "error_message"
        ]
    )
    assert collect_single_record(shop[ALERT_HISTORY.name])["severity"] == "critical"

    assert refresh.refresh_features(
        shop, TODAY, skip_invalid=True
    ) == refresh.RefreshResult(written=1, kept_out=1)
    assert collect_tuples(shop[CUSTOMER_FEATURES.name], CUSTOMER_KEY, "age") == [
        (1, 31),
        (2, 40),
    ]


def test_nothing_is_published_after_failed_merge(shop):
    with stopping(refresh, "merge_features"):
        refresh.nightly(shop, TODAY)
    assert shop.serving().tables() == []


def test_nightly_job_recovers_from_failure_before_publish(shop):
    with stopping(refresh, "publish_features"):
        refresh.nightly(shop, TODAY)
    first_result, second_result = (
        collect_tuples(refresh.nightly(shop, TODAY).read(), CUSTOMER_KEY, *FEATURES)
        for _ in range(2)
    )
    assert (
        first_result
        == second_result
        == collect_tuples(shop[CUSTOMER_FEATURES.name], CUSTOMER_KEY, *FEATURES)
    )
    assert collect_tuples(shop[PUBLISH_LOG.name], "status") == [("success",)] * 2


def test_snapshot_rerun_preserves_other_dates(shop):
    refresh.backfill_history(shop, [days_before_today(1), TODAY])
    deliver(shop, (1, 50.0, 2))
    history_df = (
        refresh.backfill_history(shop, [TODAY]).read().filter(col(CUSTOMER_KEY) == 1)
    )
    assert collect_tuples(history_df, "feature_date", "total_spend_30d") == [
        (days_before_today(1), 100.0),
        (TODAY, 150.0),
    ]


def test_snapshot_rerun_with_empty_result_clears_snapshot(shop):
    refresh.backfill_history(shop, [days_before_today(1), TODAY])
    save_customers(shop, {})
    assert set(
        collect_tuples(refresh.backfill_history(shop, [TODAY]).read(), "feature_date")
    ) == {(days_before_today(1),)}


def assert_equals_full_recomputation(shop, as_of=TODAY):
    expected_df = compute_customer_features(
        shop["raw_transactions"], shop["raw_customers"], as_of
    )
    assert collect_tuples(
        read_current_features(shop, as_of), CUSTOMER_KEY, *FEATURES
    ) == collect_tuples(expected_df)


def test_incremental_refresh_updates_only_customers_with_new_transactions(shop):
    first_run = incremental.refresh_incrementally(shop, days_before_today(20))
    deliver(shop, (1, 50.0, 20), (99, 1.0, 20))
    second_run = incremental.refresh_incrementally(shop, TODAY)
    assert [
        (run.new_transactions, run.refreshed_customers)
        for run in (first_run, second_run)
    ] == [(3, 2), (2, 1)]
    rows_before = collect_tuples(shop[CUSTOMER_FEATURES.name])
    noop_run = incremental.refresh_incrementally(shop, TODAY)
    assert (noop_run.run, noop_run.new_transactions, noop_run.refreshed_customers) == (
        3,
        0,
        0,
    )
    assert collect_tuples(shop[CUSTOMER_FEATURES.name]) == rows_before
    current_df = read_current_features(shop, TODAY)
    assert collect_tuples(current_df, CUSTOMER_KEY, "total_spend_30d", "last_run") == [
        (1, 150.0, 2),
        (2, 10.0, 1),
    ]
    assert_equals_full_recomputation(shop)


def test_incremental_and_full_refresh_update_same_table(shop):
    refresh.nightly(shop, TODAY)
    deliver(shop, (1, 50.0, 20))
    incremental.refresh_incrementally(shop, TODAY)
    assert collect_tuples(
        refresh.publish_features(shop, TODAY).read(), CUSTOMER_KEY, "total_spend_30d"
    ) == [(1, 150.0), (2, 10.0)]


def test_full_refresh_updates_dates_stored_by_incremental_refresh(shop):
    incremental.refresh_incrementally(shop, days_before_today(20))
    deliver(shop, (1, 50.0, 20))
    refresh.refresh_features(shop, days_before_today(5))
    assert_equals_full_recomputation(shop)


def test_empty_run_increments_run_number(shop):
    incremental.refresh_incrementally(
        shop, TODAY, through=start_of_day(days_before_today(90))
    )
    incremental.refresh_incrementally(shop, TODAY)
    assert collect_tuples(read_current_features(shop, TODAY), "last_run") == [
        (2,),
        (2,),
    ]


def test_late_arriving_customer_gets_full_transaction_history(shop):
    deliver(shop, (3, 7.0, 1))
    incremental.refresh_incrementally(shop, TODAY)
    save_customers(shop, {1: 30, 2: 40, 3: 50})
    deliver(shop, (3, 1.0, 2))
    incremental.refresh_incrementally(shop, TODAY)
    assert_equals_full_recomputation(shop)


def test_late_rows_at_watermark_are_counted_once(shop):
    incremental.refresh_incrementally(shop, TODAY)
    runs = []
    for batch in ([(2, 5.0, 1)], [(1, 20.0, 1), (1, 3.0, 2)], [(2, 0.5, 2)]):
        deliver(shop, *batch)
        runs.append(incremental.refresh_incrementally(shop, TODAY))
    assert [(run.new_transactions, run.refreshed_customers) for run in runs] == [
        (1, 1),
        (2, 1),
        (1, 1),
    ]
    assert collect_tuples(
        read_current_features(shop), CUSTOMER_KEY, "total_spend_30d", "last_run"
    ) == [(1, 123.0, 3), (2, 15.5, 4)]


def test_incremental_reset_picks_up_backfilled_rows(shop):
    deliver(shop, (1, 1.0, 9))
    incremental.refresh_incrementally(shop, TODAY)
    deliver(shop, (2, 5.0, 2))
    incremental.start_over(shop)
    assert incremental.refresh_incrementally(shop, TODAY).new_transactions == 5
    assert_equals_full_recomputation(shop)


def test_precreated_table_timestamps_refreshed_rows_and_keeps_recency_and_tenure_current(
    shop,
):
    assert len(refresh.setup_feature_store(shop, buckets=2).read().columns) == 9
    incremental.refresh_incrementally(shop, days_before_today(30))
    deliver(shop, (1, 50.0, 20))
    incremental.refresh_incrementally(shop, TODAY)
    (_, refreshed_ts), (_, unchanged_ts) = collect_tuples(
        shop[CUSTOMER_FEATURES.name], CUSTOMER_KEY, "update_timestamp"
    )
    assert unchanged_ts < refreshed_ts
    for features_df in (
        read_current_features(shop),
        refresh.publish_features(shop, TODAY).read(),
    ):
        assert collect_tuples(
            features_df,
            CUSTOMER_KEY,
            "days_since_last_transaction",
            "customer_tenure_days",
        ) == [(1, 11, 400), (2, 30, 400)]


def test_incremental_publish_writes_only_changed_rows(shop):
    refresh.nightly(shop, days_before_today(1))
    incremental.refresh_incrementally(shop, days_before_today(1))
    for amount in (50.0, 1.0):
        deliver(shop, (1, amount, 31))
        incremental.refresh_incrementally(shop, TODAY)
        serving_df = refresh.publish_features(shop, TODAY, changes_only=True).read()
    assert collect_tuples(serving_df, CUSTOMER_KEY, "total_spend_30d") == [
        (1, 151.0),
        (2, 10.0),
    ]
    refresh.publish_features(shop, TODAY, changes_only=True)
    assert collect_tuples(shop[PUBLISH_LOG.name], "refresh_number", "published_rows")[
        2:
    ] == [(3, 1), (4, 0)]


@pytest.mark.parametrize(
    "order",
    [
        "nightly stream increment",
        "increment nightly stream",
        "stream increment nightly",
    ],
)
def test_update_feed_and_nightly_job_share_serving_table(spark, shop, order):
    update_ts = end_of_day(days_before_today(-1))
    updates_df = source(
        spark,
        "feature_updates",
        [(key, update_ts, 60, 1, 1, 1.0, 1.0, 1, 0, 0, update_ts) for key in (1, 3)],
    )
    shop.save(TableSpec("feature_updates"), updates_df.filter(col(CUSTOMER_KEY) == 3))
    feed, serving_rows = refresh.build_feed_publication(shop), {}
    steps = {
        "nightly": (lambda: refresh.nightly(shop, TODAY), None),
        "stream": (lambda: feed.merge(updates_df.filter(col(CUSTOMER_KEY) == 1)), 1),
        "increment": (feed.increment, 3),
    }
    for step, updated_key in map(steps.get, order.split()):
        step()
        rows_before, serving_rows = serving_rows, {
            row[0]: row
            for row in collect_tuples(
                feed.table.read(), CUSTOMER_KEY, *FEATURES, "refresh_number"
            )
        }
        assert all(None not in row for row in serving_rows.values())
        assert updated_key is None or (
            serving_rows == rows_before | {updated_key: serving_rows[updated_key]}
            and serving_rows[updated_key][1] == 60
        )
    assert collect_single_record(serving_lag(feed.table.read(), updates_df, update_ts))[
        "served_customers"
    ] == len(serving_rows)


def test_added_feature_is_validated_and_preserved_across_refreshes(spark, shop):
    refresh.refresh_features(shop, TODAY)
    assert (
        merge_features(
            shop,
            make_df(
                spark, f"{CUSTOMER_KEY} bigint, income bigint", [(1, 50_000), (2, None)]
            ),
        )
        == 1
    )
    deliver(shop, (1, 50.0, 20))
    incremental.refresh_incrementally(shop, TODAY)
    assert collect_tuples(
        read_current_features(shop), CUSTOMER_KEY, "total_spend_30d", "income"
    ) == [(1, 150.0, 50_000), (2, 10.0, None)]


def test_feature_drift_is_measured_against_stored_baseline(shop):
    monitoring.set_drift_baseline(shop, days_before_today(20))
    monitoring.track_baseline_drift(shop, [days_before_today(1), TODAY])
    deliver(shop, (1, 110.0, 1))
    drift_df = monitoring.track_baseline_drift(shop, [TODAY]).read()
    is_spend = col("feature_name") == "total_spend_30d"
    assert drift_df.count() == 2 * 8
    assert collect_tuples(
        drift_df.filter(is_spend),
        "check_date",
        "baseline_mean",
        "current_mean",
        "ks_statistic",
    ) == [
        (days_before_today(1), 55.0, 55.0, 0.0),
        (TODAY, 55.0, 110.0, 0.5),
    ]
    statistics = collect_single_record(
        shop[monitoring.BASELINE_STATISTICS.name].filter(is_spend)
    )
    assert [statistics[name] for name in ("min_value", "p50", "p95", "max_value")] == [
        10.0,
        55.0,
        95.5,
        100.0,
    ]


def test_intraday_refresh_resumes_after_failure_and_publishes_only_valid_changes(
    spark, shop
):
    refresh.nightly(shop, TODAY)
    save_customers(shop, {1: 31, 2: 40, 3: None})
    deliver(shop, (2, -99.0, 31))
    with stopping(intraday, "publish_features"):
        intraday.refresh_and_publish_changes(shop, TODAY, utc_timestamp(31, 14))
    resumed_run, repeated_run = (
        intraday.refresh_and_publish_changes(shop, TODAY, utc_timestamp(31, 14))
        for _ in range(2)
    )
    assert (
        resumed_run
        == repeated_run
        == intraday.IntradayResult(0, {"age": 1}, end_of_day(TODAY), -600)
    )
    assert collect_tuples(
        shop[PUBLISH_LOG.name], "refresh_number", "published_rows"
    ) == [(1, 2), (2, 1), (3, 0)]
    serving_rows = collect_tuples(
        shop.serving()[CUSTOMER_FEATURES.name],
        CUSTOMER_KEY,
        "age",
        "total_spend_30d",
        "feature_timestamp",
    )
    assert serving_rows == [
        (1, 31, 100.0, utc_timestamp(31, 14)),
        (2, 40, 10.0, end_of_day(TODAY)),
    ]


def test_intraday_refresh_validates_and_publishes_added_feature(spark, shop):
    intraday.refresh_and_publish_changes(shop, TODAY, utc_timestamp(31, 2))
    merge_features(
        shop, make_df(spark, f"{CUSTOMER_KEY} bigint, income bigint", [(1, 50_000)])
    )
    deliver(shop, (1, 1.0, 30), (2, 1.0, 30))
    result = intraday.refresh_and_publish_changes(shop, TODAY, utc_timestamp(31, 14))
    assert result == intraday.IntradayResult(1, {"income": 1}, utc_timestamp(31, 14), 0)
    serving_df = read_current_features(shop.serving())
    assert collect_tuples(
        serving_df, CUSTOMER_KEY, "days_since_last_transaction", "income"
    ) == [(1, 1, 50_000), (2, 30, None)]


def test_append_to_attached_extract_is_rejected(namespace, awkward_extract):
    with pytest.raises(ValueError, match="attached"):
        deliver(namespace.attach(awkward_extract, "raw_transactions"), (1, 1.0, 31))


def test_label_backfill_updates_only_earlier_unlabeled_predictions_for_model(
    spark, namespace
):
    base_request = {
        CUSTOMER_KEY: 1,
        "model_name": "churn",
        "prediction_date": TODAY,
        "prediction_timestamp": utc_timestamp(9),
        "status_code": 500,
    }
    overrides = [
        {},
        {"prediction_timestamp": utc_timestamp(9, 0, 0, 1)},
        {"actual_label": 0},
        {"model_name": "upsell"},
        {CUSTOMER_KEY: 2},
    ]
    requests = [
        base_request | {"request_id": request_id} | override
        for request_id, override in enumerate(overrides)
    ]
    for _ in range(2):
        prediction_log.import_requests(
            namespace, source(spark, "inference_log", requests * 2)
        )
        labels_df = source(
            spark,
            "customer_labels",
            [(1, 1, utc_timestamp(9)), (2, 7, utc_timestamp(9))],
        )
        log_df = prediction_log.backfill_prediction_labels(
            namespace, "churn", labels_df
        ).read()
    assert collect_tuples(
        log_df.filter("status_code = 500"), "request_id", "actual_label", "label_source"
    ) == [
        (0, 1, "settled"),
        (1, None, "open"),
        (2, 0, "logged"),
        (3, None, "open"),
        (4, None, "open"),
    ]


def test_erasure_resumes_and_removes_only_versions_written_by_current_run(
    spark, namespace
):
    previous_run_namespace = Namespace(spark, namespace.name)
    lines_table = previous_run_namespace.save(
        TableSpec("basket_lines"),
        source(spark, "basket_lines", [(7, 1), (8, 1), (99, 1)]),
    )
    retained_path = lines_table.location
    transactions_table = namespace.save(
        RAW_TRANSACTIONS,
        source(spark, "raw_transactions", [(7, 1), (7, 1), (8, 2), (9, None)]),
    )
    spec = transactions_table.spec
    erased_ids_df = make_df(spark, f"{CUSTOMER_KEY} bigint", [(1,), (None,)])
    with stopping(erasure, "_remove_own_unused_versions"):
        erasure.erase_customers(namespace, erased_ids_df)
    assert collect_tuples(
        erasure.erase_customers(namespace, erased_ids_df).drop("namespace")
    ) == [
        ("basket_lines", 2, 2, 0, 1, [retained_path]),
        ("raw_transactions", 2, 2, 0, 1, []),
    ]
    assert collect_tuples(lines_table.read(), "transaction_id") == [(8,), (99,)]
    assert (
        collect_tuples(transactions_table.read(), CUSTOMER_KEY),
        transactions_table.spec,
    ) == ([(2,), (None,)], spec)


def test_erasure_preserves_duplicates_and_orphans_and_removes_temp_files(
    spark, namespace, either_plan
):
    transaction_rows = [
        (7, 1),
        (7, 1),
        (8, 2),
        (9, None),
        (None, 1),
        (10, 1),
        (10, 2),
        (11, 3),
        (12, None),
        (12, 1),
    ]
    line_rows = [
        (7, 1),
        (7, 1),
        (7, 2),
        (8, 1),
        (8, 1),
        (9, 1),
        (10, 1),
        (12, 1),
        (99, 1),
        (None, 1),
        (None, 1),
    ]
    namespace.save(
        RAW_TRANSACTIONS, source(spark, "raw_transactions", transaction_rows)
    )
    namespace.save(TableSpec("basket_lines"), source(spark, "basket_lines", line_rows))
    namespace.save(TableSpec("returned_lines"), source(spark, "basket_lines", []))
    report_df = erasure.erase_customers(
        namespace,
        make_df(spark, f"{CUSTOMER_KEY} bigint", [(1,), (1,), (3,), (4,), (None,)]),
    )
    assert collect_tuples(report_df.drop("namespace", "earlier_versions")) == [
        ("basket_lines", 11, 7, 1, 1),
        ("raw_transactions", 10, 4, 2, 1),
        ("returned_lines", 0, 0, 0, 0),
    ]
    assert collect_tuples(namespace["basket_lines"], "transaction_id") == [
        (8,),
        (8,),
        (9,),
        (10,),
        (99,),
        (None,),
        (None,),
    ]
    assert not [
        folder
        for folder in list_subfolders(spark, shared_folder(spark))
        if "/erasure_" in folder
    ]


def test_erasure_fails_if_basket_lines_remain_after_rewrite(
    spark, namespace, monkeypatch
):
    namespace.save(
        RAW_TRANSACTIONS, source(spark, "raw_transactions", [(7, 1), (8, 2)])
    )
    namespace.save(
        TableSpec("basket_lines"), source(spark, "basket_lines", [(7, 1), (8, 1)])
    )
    monkeypatch.setattr(Table, "overwrite", lambda *_: None)
    with pytest.raises(
        erasure.IncompleteErasureError, match="basket_lines still has rows of 1 erased"
    ):
        erasure.erase_customers(
            namespace, make_df(spark, f"{CUSTOMER_KEY} bigint", [(1,)])
        )


def test_erasure_resolves_basket_line_customers_once_and_deletes_without_shuffle(
    spark, namespace, tmp_path
):
    num_transactions = 50_000
    namespace.save(
        RAW_TRANSACTIONS,
        spark.range(num_transactions).selectExpr(
            "id AS transaction_id", f"id % 100 AS {CUSTOMER_KEY}"
        ),
    )
    namespace.save(
        TableSpec("basket_lines"),
        spark.range(1_000).selectExpr("id DIV 2 AS transaction_id"),
    )
    orphaned_ids_df = erasure.find_orphaned_customers(
        spark.range(1, 100).toDF(CUSTOMER_KEY), namespace
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}), rows_moved(
        spark, tmp_path
    ) as row_metrics:
        report_df = erasure.erase_customers(namespace, orphaned_ids_df)
    assert collect_tuples(report_df, "table_name", "rows_after") == [
        ("basket_lines", 990),
        ("raw_transactions", 49_500),
    ]
    # Transactions are scanned five times: orphaned IDs, customer lookup, deletion and two counts. Only the lookup shuffles them.
    assert row_metrics["read"] < 6 * num_transactions
    assert row_metrics["shuffled"] < 2 * num_transactions


@pytest.mark.parametrize(
    "step",
    [
        (incremental, "upsert_grouped"),
        (incremental, "merge_features"),
        (Table, "append_records"),
    ],
)
def test_incremental_refresh_recovers_from_write_failure_without_data_loss_or_duplicates(
    shop, step
):
    incremental.refresh_incrementally(shop, TODAY)
    deliver(shop, (1, 50.0, 2))
    with stopping(*step):
        incremental.refresh_incrementally(shop, TODAY)
    deliver(shop, (2, 5.0, 3))
    run = incremental.refresh_incrementally(shop, TODAY)
    assert (run.run, run.new_transactions, run.refreshed_customers) == (2, 2, 2)
    assert_equals_full_recomputation(shop)


def test_load_overwrites_rows_and_schema_and_records_statistics(
    spark, namespace, awkward_extract
):
    namespace.save(RAW_CUSTOMERS, spark.range(5).toDF(CUSTOMER_KEY))
    first_result, second_result = (
        collect_tuples(ingest.load_raw_tables(namespace, awkward_extract, TODAY))
        for _ in range(2)
    )
    assert first_result == second_result
    for name, row_count, *_ in first_result:
        table = namespace.table(name)
        assert (
            table.statistics["num_rows"] == row_count
            and table.spec.description
            and table.spec.keys
        )

    deliver(namespace, (1, 12345.0, 31))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        recent_df = ingest.filter_arrived_since(
            namespace["raw_transactions"], int(utc_timestamp(31).timestamp() * 1e6)
        )
        assert re.search(
            r"PartitionFilters: \[.*arrival_month#\d+ >= 2025-12-01",
            get_physical_plan(recent_df),
        )
    assert (12345.0,) in collect_tuples(recent_df, "amount")


def test_load_leaves_all_tables_unchanged_if_one_write_fails(spark, shop):
    dfs_by_spec = {
        RAW_CUSTOMERS: spark.range(5),
        RAW_TRANSACTIONS: spark.range(5).selectExpr("id div 0 AS id"),
    }
    with pytest.raises(PySparkException):
        ingest.publish_tables(shop, ingest.stage_tables(shop, dfs_by_spec))
    assert (shop["raw_customers"].count(), shop["raw_transactions"].count()) == (2, 3)


def test_cleaning_rerun_overwrites_accepted_and_quarantine_tables(
    namespace, awkward_extract
):
    namespace.attach(awkward_extract, "raw_customers", "raw_transactions")
    ingest.clean_transactions(namespace, date(2020, 1, 1))
    accepted_df, quarantined_df = (
        table.read() for table in ingest.clean_transactions(namespace, TODAY)
    )
    assert set(collect_tuples(accepted_df, "verdict")) == {("accepted",)}
    assert set(collect_tuples(quarantined_df, "verdict")) == {
        ("unknown_customer",),
        ("bad_amount",),
        ("bad_date",),
    }
    total_deliveries = sum(
        count
        for (count,) in collect_tuples(accepted_df.union(quarantined_df), "deliveries")
    )
    assert total_deliveries == namespace["raw_transactions"].count()
