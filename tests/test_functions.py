import math
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from churnmill.functions import clock, conditions, money, stats
from churnmill.functions.draws import Draws
from tests.helpers import (
    assert_mean,
    utc_timestamp,
    make_df,
    collect_single_record,
    settings,
    collect_tuples,
)


@pytest.mark.parametrize("zone", ["UTC", "Asia/Kathmandu", "America/Los_Angeles"])
def test_date_hour_and_window_use_utc_regardless_of_session_time_zone(spark, zone):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        timestamps_df = make_df(
            spark,
            "t timestamp",
            [
                (utc_timestamp(31, 23, 59),),
                (utc_timestamp(1),),
                (before_epoch,),
                (None,),
            ],
        )
        parts_df = timestamps_df.select(
            clock.utc_date("t"), clock.utc_hour("t"), clock.floor_to_minutes("t", 15)
        )
        assert collect_tuples(parts_df) == [
            (date(1969, 12, 31), 23, datetime(1969, 12, 31, 23, 45, tzinfo=UTC)),
            (date(2025, 12, 1), 0, utc_timestamp(1)),
            (date(2025, 12, 31), 23, utc_timestamp(31, 23, 45)),
            (None, None, None),
        ]


def test_minutes_between_truncates_toward_zero(spark):
    intervals_df = make_df(
        spark,
        "a timestamp, b timestamp",
        [
            (utc_timestamp(1), utc_timestamp(1, 0, 1, 59)),
            (utc_timestamp(1, 0, 1, 59), utc_timestamp(1)),
        ],
    )
    assert collect_tuples(intervals_df.select(clock.minutes_between("a", "b"))) == [
        (-1,),
        (1,),
    ]


@pytest.mark.parametrize(
    "as_of", [date(2024, 2, 29), date(2024, 3, 1), date(2024, 3, 30)]
)
def test_month_ends_includes_only_complete_months(as_of):
    assert clock.month_ends(as_of, 3) == [
        date(2023, 12, 31),
        date(2024, 1, 31),
        date(2024, 2, 29),
    ]


def test_money_sum_avoids_floating_point_error(spark):
    amounts_df = spark.range(10_000).select(lit(0.1).alias("amount"))
    sums = collect_single_record(
        amounts_df.agg(
            money.money_sum(col("amount")).alias("exact"),
            F.sum("amount").alias("plain"),
        )
    )
    assert sums["exact"] == 1000.0 != sums["plain"]


@pytest.mark.parametrize(
    "counts", [(20, 100, 23, 100), (1, 3, 23, 60), (40, 70, 34, 70)]
)
def test_relative_change_is_exact_at_fifteen_percent_threshold(spark, counts):
    assert (
        spark.range(1).select(stats.relative_change(*map(lit, counts))).first()[0]
        == 0.15
    )


@pytest.mark.parametrize(
    ("x", "expected"),
    [
        (0.0, 1.0),
        (0.19, 1.0),
        (1.0, 0.26999967),
        (1.3581, 0.05),
        (1.62762, 0.01),
        (25.0, 0.0),
    ],
)
def test_p_values_match_kolmogorov_distribution_tables(spark, x, expected):
    p_value = stats.kolmogorov_p_value(lit(x / 100), lit(20_000), lit(20_000))
    assert spark.range(1).select(p_value).first()[0] == pytest.approx(
        expected, rel=1e-4, abs=0
    )


def test_bucket_index_matches_binary_search(spark):
    bounds = [2, 3, 7, 11, 12]
    actual = collect_tuples(
        spark.range(15).select("id", conditions.bucket_index(col("id"), bounds))
    )
    assert actual == [(value, np.searchsorted(bounds, value)) for value in range(15)]


@pytest.fixture(scope="module")
def drawn(spark):
    rng = Draws(42, "id")
    columns = {
        "unit": rng.unit("a"),
        "other_name": rng.unit("b"),
        "other_seed": Draws(43, "id").unit("a"),
        "next_row": Draws(42, col("id") + 1).unit("a"),
        "integer": rng.integer("c", 3, 6),
        "normal": rng.normal("d", 10, 2),
        "exponential": rng.exponential("e", 30),
        "gamma": rng.gamma2("f", 150),
        "rare": rng.poisson("g", 0.5),
        "frequent": rng.poisson("h", 900),
        "weighted": rng.weighted("i", {1: 0.7, 2: 0.25, 3: 0.05}),
    }
    return spark.range(100_000).withColumns(columns).toPandas()


@pytest.mark.parametrize(
    ("column", "mean", "variance"),
    [
        ("unit", 0.5, 1 / 12),
        ("integer", 4.5, 1.25),
        ("normal", 10, 4),
        ("exponential", 30, 900),
        ("gamma", 150, 150**2 / 2),
        ("rare", 0.5, 0.5),
        ("frequent", 900, 900),
        ("weighted", 1.35, 0.3275),
    ],
)
def test_random_columns_have_expected_mean_and_variance(drawn, column, mean, variance):
    assert_mean(drawn[column], mean)
    assert_mean((drawn[column] - mean) ** 2, variance)


@pytest.mark.parametrize("other", ["other_name", "other_seed", "next_row"])
def test_random_columns_are_independent(drawn, other):
    bin_counts, _, _ = np.histogram2d(
        drawn["unit"], drawn[other], bins=20, range=[[0, 1], [0, 1]]
    )
    chi_squared = ((bin_counts - bin_counts.mean()) ** 2 / bin_counts.mean()).sum()
    assert abs(chi_squared - bin_counts.size) < 5 * math.sqrt(2 * bin_counts.size)


def test_random_columns_do_not_depend_on_partitioning(spark, drawn):
    repartitioned_df = (
        spark.range(500).repartition(7).select("id", Draws(42, "id").unit("a"))
    )
    assert [value for _, value in collect_tuples(repartitioned_df)] == drawn["unit"][
        :500
    ].tolist()
