import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    lit,
    nullif,
    spark_partition_id,
    timestamp_seconds,
    when,
    xxhash64,
)

from churnmill.operators import sampling
from churnmill.operators.cumulative import running_totals, running_totals_by_hash
from churnmill.operators.joins import as_of_join, lookup_join
from churnmill.operators.latest import latest_per_key
from churnmill.operators.percentiles import mean, percentile, rank_values
from churnmill.operators.skew import GROUP_LIMIT_SETTING, find_hot_keys
from tests.helpers import (
    assert_mean,
    utc_timestamp,
    make_df,
    get_physical_plan,
    collect_records,
    settings,
    collect_tuples,
)

# Disable AQE and broadcast joins so tests can measure skew, with one task per shuffle partition.
TASK_SKEW_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    GROUP_LIMIT_SETTING: "1000",
}


def largest_task_share(df):
    rows_per_task = Counter(
        row["task"]
        for row in collect_records(df.withColumn("task", spark_partition_id()))
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def make_skewed_df(spark, hot_value=0):
    """Build a 30,000-row DataFrame in which half the rows share one hot key."""
    key = when(col("id") % 2 == 0, hot_value).otherwise(col("id") % 1000)
    return spark.range(30_000, numPartitions=32).withColumn("key", key)


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    df = make_df(
        spark,
        "k int, t int, a int, b string",
        [(1, 1, 5, "x"), (1, 2, None, "y"), (2, 1, 7, None)] * 2,
    )
    assert collect_tuples(latest_per_key(df, ["k"], "t")) == [
        (1, 2, None, "y"),
        (2, 1, 7, None),
    ]


def test_latest_per_key_never_mixes_tied_rows(spark):
    df = spark.range(5000, numPartitions=9).selectExpr(
        "id % 7 AS k", "1 AS t", "id AS a", "-id AS b"
    )
    assert all(
        row["a"] == -row["b"] for row in collect_records(latest_per_key(df, ["k"], "t"))
    )


@pytest.mark.parametrize("hot_value", [0, None])
def test_detects_hot_keys(spark, hot_value):
    df = make_skewed_df(spark, hot_value)
    assert find_hot_keys(df, ["key"]) is None
    with settings(spark, TASK_SKEW_SETTINGS):
        assert collect_tuples(
            df.filter(find_hot_keys(df, ["key"])).select("key").distinct()
        ) == [(hot_value,)]
        assert find_hot_keys(df, ["key", "id"]) is None


def test_keys_above_limit_are_not_hot_when_row_fraction_is_small(spark):
    uniform_df = spark.range(30_000).withColumn("key", col("id") % 300)
    with settings(spark, TASK_SKEW_SETTINGS | {GROUP_LIMIT_SETTING: "10"}):
        assert find_hot_keys(uniform_df, ["key"]) is None
        assert find_hot_keys(uniform_df.filter("key = 7"), ["key"]) is not None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, either_plan, how):
    facts_df = make_df(
        spark,
        "key int, n int",
        [(key, n % 3) for n, key in enumerate([1] * 20 + [None] * 9 + [2, 3, 9])],
    )
    lookup_df = make_df(
        spark,
        "key int, name string",
        [(1, "hot"), (2, None), (3, "c"), (4, "unused"), (None, "null")],
    )
    assert collect_tuples(
        lookup_join(facts_df, lookup_df, ["key"], how)
    ) == collect_tuples(facts_df.join(lookup_df, ["key"], how))


@pytest.mark.parametrize("hot_value", [0, None])
def test_lookup_join_mitigates_skew_from_duplicate_rows(spark, hot_value):
    facts_df = make_skewed_df(spark, hot_value).select("key")
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS value")
    with settings(spark, TASK_SKEW_SETTINGS):
        assert largest_task_share(facts_df.join(lookup_df, "key", "left")) > 0.5
        assert largest_task_share(lookup_join(facts_df, lookup_df, ["key"])) < 0.25


def test_lookup_join_mitigates_skew_with_single_input_partition(spark):
    facts_df = (
        make_skewed_df(spark).withColumn("tags", create_map("id", "key")).coalesce(1)
    )
    with settings(spark, TASK_SKEW_SETTINGS):
        assert (
            largest_task_share(
                lookup_join(facts_df, spark.range(1000).toDF("key"), ["key"])
            )
            < 0.25
        )


def test_lookup_join_shuffles_facts_once_for_multiple_tables(spark):
    lookup_dfs = [
        spark.range(1000).selectExpr("id AS key", f"{factor} * id AS times_{factor}")
        for factor in (2, 3)
    ]
    with settings(spark, TASK_SKEW_SETTINGS):
        joined_df = lookup_join(make_skewed_df(spark), lookup_dfs, ["key"])
        assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == 3
        assert (
            joined_df.filter("times_2 = 2 * key AND times_3 = 3 * key").count()
            == 30_000
        )


@pytest.mark.parametrize("newest_by", [None, "version"])
def test_as_of_join_matches_brute_force(spark, either_plan, newest_by):
    rng = random.Random(3)
    keys = [1, 1, 1, 2, 3, None, *range(10, 30)]
    times = [
        utc_timestamp(1, 0, minute, second)
        for minute in range(0, 40, 3)
        for second in (0, 30, 59)
    ] + [None]
    probes = [(n, rng.choice(keys), rng.choice(times)) for n in range(300)]
    arrivals = dict.fromkeys((rng.choice(keys), rng.choice(times)) for _ in range(150))
    versions = rng.sample(range(1000), len(arrivals))
    history = [
        (*arrival, version, rng.choice([1.5, None]))
        for arrival, version in zip(arrivals, versions)
    ]

    def get_expected_match(key, time):
        candidates = [
            row
            for row in history
            if None not in (key, time, row[1]) and row[0] == key and row[1] <= time
        ]
        return (
            max(candidates, key=lambda row: row[2 if newest_by else 1])[2:]
            if candidates
            else (None, None)
        )

    joined_df = as_of_join(
        make_df(spark, "n int, key int, asked timestamp", probes),
        make_df(
            spark, "key int, arrived timestamp, version int, value double", history * 2
        ),
        ["key"],
        at="asked",
        known_from="arrived",
        newest_by=newest_by,
        columns=["version", "value"],
    )
    assert collect_tuples(joined_df) == [
        (n, key, time, *get_expected_match(key, time)) for n, key, time in probes
    ]


def test_as_of_join_mitigates_skew_on_both_sides(spark):
    probes_df = make_skewed_df(spark).withColumn("time", timestamp_seconds("id"))
    history_df = probes_df.withColumnRenamed("id", "found")
    with settings(spark, TASK_SKEW_SETTINGS):
        joined_df = as_of_join(
            probes_df,
            history_df,
            ["key"],
            at="time",
            known_from="time",
            columns=["found"],
        )
        assert largest_task_share(joined_df) < 0.25
        assert joined_df.filter("found = id").count() == 30_000


def test_as_of_join_forward_fills_hot_key_across_time_buckets_without_history(spark):
    probes_df = make_skewed_df(spark).withColumn(
        "time", timestamp_seconds(nullif("id", lit(20_000)))
    )
    history_df = make_df(spark, "key bigint, found bigint", [(0, 100), (0, 9_000)])
    history_df = history_df.withColumn("time", timestamp_seconds("found"))
    expected = "CASE WHEN key != 0 OR time IS NULL THEN NULL WHEN id >= 9000 THEN 9000 WHEN id >= 100 THEN 100 END"
    with settings(spark, TASK_SKEW_SETTINGS):
        joined_df = as_of_join(
            probes_df,
            history_df,
            ["key"],
            at="time",
            known_from="time",
            columns=["found"],
        )
        assert (
            joined_df.filter(f"found <=> {expected}").count()
            == joined_df.count()
            == 30_000
        )


def test_as_of_join_mitigates_skew_from_duplicate_rows(spark):
    duplicates_df = make_skewed_df(spark).select(
        "key", timestamp_seconds("key").alias("time")
    )
    history_df = duplicates_df.withColumn("found", -col("key"))
    with settings(spark, TASK_SKEW_SETTINGS):
        joined_df = as_of_join(
            duplicates_df,
            history_df,
            ["key"],
            at="time",
            known_from="time",
            columns=["found"],
        )
        assert largest_task_share(joined_df) < 0.25
        assert joined_df.filter("found = -key").count() == joined_df.count() == 30_000


def test_running_totals_match_brute_force(spark, either_plan):
    rng = random.Random(5)
    rows = [
        (group, position, rng.randint(0, 9))
        for group in ("a", "b", None)
        for position in range(70)
    ]
    expected, sums = [], defaultdict(int)
    for group, position, weight in rows:
        expected.append((group, position, weight, sums[group]))
        sums[group] += weight
    totals_df = running_totals(
        make_df(spark, "g string, place int, w bigint", rows), ["g"], "place", ["w"]
    )
    assert collect_tuples(totals_df, "g", "place", "w", "w_before", "w_total") == [
        (*row, sums[row[0]]) for row in expected
    ]


def test_running_totals_avoid_skew_for_single_group_of_nearly_equal_values(spark):
    df = spark.range(30_000).selectExpr("id", "1 - id * 1e-12 AS score", "1 AS w")
    with settings(spark, TASK_SKEW_SETTINGS):
        totals_df = running_totals(df, [], "score", ["w"])
        assert largest_task_share(totals_df) < 0.3
        assert (
            totals_df.filter("w_before = 29999 - id AND w_total = 30000").count()
            == 30_000
        )


def test_running_totals_by_hash_is_deterministic_across_partition_counts(spark):
    def get_row_numbers(num_partitions):
        with settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            df = spark.range(2000, numPartitions=num_partitions).withColumn("w", lit(1))
            return collect_tuples(
                running_totals_by_hash(df, [], xxhash64("id"), ["w"]), "w_before", "id"
            )

    assert [row_number for row_number, _ in get_row_numbers(3)] == list(range(2000))
    assert get_row_numbers(3) == get_row_numbers(50)


def test_percentiles_match_numpy(spark, either_plan):
    rng = np.random.default_rng(7)
    samples = {
        "one": [4.0],
        "two": [-1.0, 3.0],
        "tied": rng.integers(0, 6, 101).astype(float).tolist(),
        "spread": rng.lognormal(0, 4, 500).tolist(),
    }
    rows = [
        (name, value) for name, values in samples.items() for value in [*values, None]
    ] + [("nulls", None)]
    counts_df = (
        make_df(spark, "g string, v double", rows)
        .groupBy("g", "v")
        .agg(count("*").alias("rows"))
    )
    quantiles = [0.0, 0.25, 0.5, 0.95, 1.0]
    stats_df = (
        rank_values(counts_df, ["g"], "v")
        .groupBy("g")
        .agg(mean("v"), *(percentile("v", q) for q in quantiles))
    )
    actual = {name: values for name, *values in stats_df.collect()}
    assert actual.pop("nulls") == [None] * 6
    for name, values in samples.items():
        assert actual[name] == pytest.approx(
            [np.mean(values), *np.quantile(values, quantiles)], rel=1e-12
        )


@pytest.fixture
def labelled(spark):
    class_sizes = {0: 2003, 1: 499, 2: 4, 3: 1, None: 10}
    labels = [label for label, size in class_sizes.items() for _ in range(size)]
    return make_df(spark, "id bigint, label int", enumerate(labels)), class_sizes


def test_stratified_split_is_exact_per_label_uniform_and_deterministic(labelled):
    df, class_sizes = labelled
    split_rows = collect_tuples(sampling.stratified_split(df, ["id"], "label"))
    test_counts = Counter(label for _, label, split in split_rows if split == "test")
    assert all(
        abs(test_counts[label] - 0.2 * size) < 1 for label, size in class_sizes.items()
    )
    assert_mean((split == "test" for key, _, split in split_rows if key < 1000), 0.2)
    assert split_rows == collect_tuples(
        sampling.stratified_split(df.repartition(5), ["id"], "label")
    )
    assert split_rows != collect_tuples(
        sampling.stratified_split(df, ["id"], "label", seed=1)
    )


def test_folds_differ_by_at_most_one_row_per_label(labelled):
    df, class_sizes = labelled
    counts = Counter(
        collect_tuples(
            sampling.stratified_folds(df, ["id"], "label", 5), "label", "fold"
        )
    )
    for label, size in class_sizes.items():
        fold_sizes = [counts[label, fold] for fold in range(1, 6)]
        assert sum(fold_sizes) == size and max(fold_sizes) - min(fold_sizes) <= 1


@pytest.mark.parametrize(
    ("share", "expected"), [(0.29, 29), (0.0, 0), (1.0, 100), (1 / 3, 33)]
)
def test_split_fraction_is_treated_as_exact_decimal(spark, share, expected):
    assert (
        sampling.assign_random_splits(spark.range(100), ["id"], "part", {"in": share})
        .filter("part = 'in'")
        .count()
        == expected
    )


@pytest.mark.parametrize(
    ("share", "expected"), [(0.29, 290), (0.0, 0), (0.001, 1), (1.0, 1000)]
)
def test_exact_sample_selects_lowest_distinct_hashes(spark, share, expected):
    df = make_skewed_df(spark).union(spark.range(1000).withColumn("key", col("id")))
    hashes_df = df.select(xxhash64("key").alias("ticket"))
    sampled_df = hashes_df.filter(
        sampling.exact_sample_condition(hashes_df, col("ticket"), share)
    )
    assert (
        collect_tuples(sampled_df.distinct())
        == collect_tuples(hashes_df.distinct())[:expected]
    )


def test_keyed_sample_is_stable_when_rows_are_added(spark):
    small_sample, large_sample = (
        set(collect_tuples(sampling.keyed_sample(spark.range(n), ["id"], 0.1)))
        for n in (5000, 20_000)
    )
    assert small_sample == {row for row in large_sample if row[0] < 5000}
    assert_mean(((key,) in large_sample for key in range(20_000)), 0.1)
