"""Compare each check's rolling p95 latency with a pure-Python reference over the same requests."""

import math
import random
from datetime import timedelta

import pytest

from churnmill.monitoring.running_checks import running_latency
from tests.helpers import utc_timestamp, make_df, rows_moved, collect_tuples

COUNTS = "prediction_date date, window_start timestamp, inference_time_ms double, rows bigint"
DAYS = 7


def generate_request_counts(sample_latency, size, start=utc_timestamp(1), days=3):
    """Generate request counts in random 15-minute windows, some logged a day early or up to two days late."""
    rng = random.Random(size)
    windows = [
        start + timedelta(minutes=15 * rng.randrange(96 * days)) for _ in range(size)
    ]
    prediction_dates = [
        window.date() + timedelta(rng.choice([0] * 20 + [-1, 1, 2]))
        for window in windows
    ]
    return [
        (day, window, sample_latency(rng), rng.choice([1, 1, 1, 4]))
        for day, window in zip(prediction_dates, windows)
    ]


def spark_p95(spark, counts):
    checks = make_df(
        spark, "window_start timestamp", {(window,) for _, window, _, _ in counts}
    )
    return dict(
        collect_tuples(running_latency(make_df(spark, COUNTS, counts), checks, DAYS))
    )


def reference_p95(counts):
    sorted_counts = sorted(
        (row for row in counts if row[2] is not None),
        key=lambda row: (math.isnan(row[2]), row[2]),
    )
    p95_by_window = {}
    for check_window in {window for _, window, _, _ in counts}:
        lookback_dates = {
            check_window.date() - timedelta(days_ago) for days_ago in range(DAYS + 1)
        }
        latencies = [
            latency
            for day, window, latency, count in sorted_counts
            if window <= check_window and day in lookback_dates
            for _ in range(count)
        ]
        if latencies:
            position = (len(latencies) - 1) * 0.95
            lower = latencies[math.floor(position)]
            upper = latencies[math.ceil(position)]
            p95_by_window[check_window] = lower + (upper - lower) * (
                position - math.floor(position)
            )
    return pytest.approx(p95_by_window, rel=0, abs=0, nan_ok=True)


def test_p95_is_exact_for_ties_duplicates_nulls_and_extreme_values(spark, either_plan):
    distributions = [
        (1_500, lambda rng: rng.lognormvariate(4, 1)),
        (
            1_000,
            lambda rng: rng.choice([None, 20.0, 20.0, 20.0, float(rng.randrange(25))]),
        ),
        (600, lambda rng: 30_000 + rng.random()),
        (400, lambda rng: rng.uniform(-50, 2)),
        (
            300,
            lambda rng: rng.choice(
                [math.nan, math.inf, -math.inf, 0.0, 1e300, *[rng.random()] * 40]
            ),
        ),
        (5, lambda rng: rng.random()),
        (3, lambda rng: None),
    ]
    counts = []
    for index, (size, sample_latency) in enumerate(distributions):
        counts += generate_request_counts(
            sample_latency, size, start=utc_timestamp(1) + timedelta(15 * index)
        )
    counts += counts[::10]
    assert spark_p95(spark, counts) == reference_p95(counts)


def test_empty_input_returns_no_p95(spark):
    assert spark_p95(spark, []) == {}


def test_latencies_are_not_reshuffled_for_each_overlapping_window(spark, tmp_path):
    counts = generate_request_counts(
        lambda rng: rng.lognormvariate(4, 1), 100_000, days=10
    )
    with rows_moved(spark, tmp_path) as row_metrics:
        assert len(spark_p95(spark, counts)) == 960
    assert row_metrics["shuffled"] < 4 * len(counts)
