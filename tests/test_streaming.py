"""Each stream is interrupted after a batch's writes but before its commit, and must still match the batch job."""

import os
import shutil
import time
from pathlib import Path

import pytest
from pyspark.sql.streaming import DataStreamWriter
from churnmill.jobs.tables import CUSTOMER_FEATURES
from churnmill.monitoring.alerts import ALERT_HISTORY
from churnmill.plans.extract import register_production_model
from churnmill.sources.files import read_source
from churnmill.store.serving import PUBLISH_LOG
from churnmill.streaming import features, monitoring, scoring
from churnmill.streaming.runner import STATE_DEFAULTS, start_stream
from churnmill.streaming.sources import deduplicate_events, replay_source, stream_folder
from tests.helpers import utc_timestamp, collect_single_record, source, collect_tuples


def stop_after_writing(monkeypatch, failing_batch_id):
    original_foreach_batch = DataStreamWriter.foreachBatch

    def patched_foreach_batch(writer, write_batch):
        def write_then_interrupt(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == failing_batch_id:
                raise InterruptedError("stopped")

        return original_foreach_batch(writer, write_then_interrupt)

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", patched_foreach_batch)


def run_monitoring_stream(namespace, source_dir, *overrides, backfill=False):
    """Append one request per override, applied to healthy defaults, and run the monitoring stream."""
    defaults = {
        "endpoint_name": "main",
        "inference_time_ms": 20.0,
        "endpoint_state": "READY",
        "prediction": 1,
    }
    requests = [
        defaults | {"request_id": i} | override for i, override in enumerate(overrides)
    ]
    source(namespace.spark, "inference_log", requests).write.mode("append").parquet(
        str(source_dir)
    )
    log_df = stream_folder(namespace.spark, str(source_dir), "inference_log")
    monitoring.monitor_endpoints(
        log_df, namespace, backfill=backfill
    ).awaitTermination()


def test_window_has_single_alert_while_unhealthy(namespace, tmp_path):
    def run_and_get_alerts(minute, state):
        run_monitoring_stream(
            namespace,
            tmp_path,
            {
                "prediction_timestamp": utc_timestamp(31, 8, minute),
                "endpoint_state": state,
            },
        )
        return namespace[monitoring.WINDOW_ALERTS.name]

    alert = collect_single_record(run_and_get_alerts(5, "NOT_READY"))
    assert (alert["window_start"], alert["severity"]) == (
        utc_timestamp(31, 8),
        "critical",
    )
    assert collect_single_record(run_and_get_alerts(1, "READY")) == alert
    assert run_and_get_alerts(14, "READY").isEmpty()
    history_df = namespace[ALERT_HISTORY.name]
    assert collect_tuples(history_df, "checked_at", "check_name", "subject") == [
        (utc_timestamp(31, 8), "endpoint", "main")
    ]


def test_batch_rewrites_only_affected_hour_and_day_partitions(namespace, tmp_path):
    timestamps = [utc_timestamp(25, 8), utc_timestamp(31, 8), utc_timestamp(31, 9)]
    run_monitoring_stream(
        namespace,
        tmp_path,
        *({"prediction_timestamp": ts} for ts in timestamps),
        backfill=True,
    )
    run_monitoring_stream(
        namespace, tmp_path, {"prediction_timestamp": utc_timestamp(31, 9)}
    )
    tables = [
        namespace.table(spec.name)
        for spec in (monitoring.REQUEST_COUNTS, monitoring.WINDOW_HEALTH)
    ]
    folders_before = [table.data_folders() for table in tables]
    run_monitoring_stream(
        namespace,
        tmp_path,
        {
            "prediction_timestamp": utc_timestamp(31, 8, 1),
            "inference_time_ms": 1020.0,
            "prediction": 0,
        },
    )

    rewritten_partitions = [
        folder.split("window_date=")[1]
        for table, old_folders in zip(tables, folders_before)
        for folder in table.data_folders() - old_folders
    ]
    assert rewritten_partitions == ["2025-12-31/window_hour=8", "2025-12-31"]
    assert collect_tuples(
        tables[1].read(), "window_start", "requests", "p95_latency_ms"
    ) == [
        (utc_timestamp(25, 8), 1, 20.0),
        (utc_timestamp(31, 8), 2, 970.0),
        (utc_timestamp(31, 9), 2, 20.0),
    ]
    assert collect_tuples(
        namespace[ALERT_HISTORY.name], "check_name", "checked_at"
    ) == [("endpoint", utc_timestamp(31, 8))]


def test_scored_event_batches_are_compacted_by_day(
    spark, namespace, tmp_path, monkeypatch
):
    monkeypatch.setattr(scoring, "BATCHES_PER_FOLD", 2)
    namespace.serving().ensure(CUSTOMER_FEATURES)
    register_production_model(namespace)
    for batch_id, days in enumerate([(30, 31), (31,), (31,)]):
        rows = [
            {"event_id": f"{batch_id} {day}", "received_timestamp": utc_timestamp(day)}
            for day in days
        ]
        source(spark, "stream_events", rows).write.mode("append").parquet(str(tmp_path))
        scoring.score_events(
            stream_folder(spark, str(tmp_path), "stream_events"), namespace
        ).awaitTermination()
    stored_rows = collect_tuples(
        namespace[scoring.EVENT_PREDICTIONS.name], "event_id", "batch_id"
    )
    assert stored_rows == [("0 30", 0), ("0 31", 1), ("1 31", 1), ("2 31", 2)]


def test_counts_late_events_and_drops_late_duplicates(spark, namespace, tmp_path):
    batches = [
        [("early", 10)],
        [("early", 10), ("recent", 20)],
        [("recent", 20), ("very late", 1)],
    ]
    for batch in batches:
        rows = [
            (event_id, 1, utc_timestamp(1), "purchase", "session", utc_timestamp(day))
            for event_id, day in batch
        ]
        source(spark, "stream_events", rows).write.mode("append").parquet(str(tmp_path))
        events_df = stream_folder(spark, str(tmp_path), "stream_events")
        features.maintain_event_features(events_df, namespace).awaitTermination()
    assert (
        collect_single_record(namespace[features.EVENT_FEATURES.name])["event_count"]
        == 3
    )


def test_most_duplicates_are_dropped_before_state_store(spark, namespace, tmp_path):
    rows = [(f"event {i if i % 100 == 0 else 0}", 1) for i in range(5000)]
    source(spark, "stream_events", rows).coalesce(2).write.mode("append").parquet(
        str(tmp_path)
    )
    events_df = deduplicate_events(
        stream_folder(spark, str(tmp_path), "stream_events"), ["customer_id"]
    )
    batch_counts = []
    query = start_stream(
        events_df,
        namespace,
        "count",
        lambda batch_df, _: batch_counts.append(batch_df.count()),
        None,
    )
    query.awaitTermination()
    assert batch_counts == [50]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_stream_stays_active_with_trigger_interval(spark, namespace, tmp_path):
    updates_df = stream_folder(spark, str(tmp_path), "feature_updates")
    query = features.publish_updates(updates_df, namespace, interval="100 milliseconds")
    try:
        for day, age in ((2, 31), (1, 30)):
            source(spark, "feature_updates", [(1, utc_timestamp(day), age)]).write.mode(
                "append"
            ).parquet(str(tmp_path))
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert (
        collect_single_record(namespace.serving()[CUSTOMER_FEATURES.name])["age"] == 31
    )
    assert (
        collect_tuples(namespace[PUBLISH_LOG.name], "mode", "status")
        == [("stream", "success")] * 2
    )


@pytest.mark.parametrize("tables", ["extract", "awkward_extract"])
def test_replay_delivers_all_rows_in_multiple_batches(
    spark, namespace, request, tables
):
    source_dir = request.getfixturevalue(tables)
    batch_counts = []
    stream_df = replay_source(spark, source_dir, "job_runs")
    start_stream(
        stream_df,
        namespace,
        "count",
        lambda batch_df, _: batch_counts.append(batch_df.count()),
        None,
    ).awaitTermination()
    assert (
        len(batch_counts) > 1
        and sum(batch_counts) == read_source(spark, source_dir, "job_runs").count()
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_DEFAULTS)
