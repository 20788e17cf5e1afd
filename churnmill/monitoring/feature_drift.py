"""Detect drift in feature distributions relative to a baseline. Nulls are ignored."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    try_divide,
)

from churnmill.features.definitions import FEATURES
from churnmill.functions.clock import days_before
from churnmill.functions.conditions import holds
from churnmill.functions.stats import kolmogorov_p_value, relative_change, total
from churnmill.operators.cumulative import running_totals
from churnmill.operators.reshape import (
    unpivot_features,
    union_by_name,
    pad_missing_features,
)

SIGNIFICANCE = 0.05
MEAN_SHIFT_LIMIT = 0.20

SIDES = ("baseline", "current")


def mean_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    feature_cols: Sequence[str] = FEATURES,
    threshold: float = MEAN_SHIFT_LIMIT,
) -> DataFrame:
    """Compare each feature's baseline and current means, and flag relative changes above `threshold`."""
    sums_df = (
        _union_tagged_values(baseline_df, current_df, feature_cols)
        .groupBy("feature_name")
        .agg(*_sum_and_count_aggs())
    )
    change = _mean_change()
    return sums_df.select(
        "feature_name",
        *_mean_columns(),
        change.alias("drift_percentage"),
        holds(change > threshold).alias("drift_detected"),
    )


def ks_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    feature_cols: Sequence[str] = FEATURES,
    alpha: float = SIGNIFICANCE,
) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic, its p-value and both means per feature.

    Both samples are aggregated into one histogram, whose running totals give the two empirical CDFs.
    """
    return _run_ks_tests(
        _union_tagged_values(baseline_df, current_df, feature_cols), alpha
    )


def build_histogram(df: DataFrame, feature_cols: Sequence[str] = FEATURES) -> DataFrame:
    """Count rows per `feature_name` and `value`. The result is a sufficient baseline for later drift tests."""
    values_df = unpivot_features(df, feature_cols).filter(isnotnull("value"))
    return values_df.groupBy("feature_name", "value").agg(count("*").alias("rows"))


def ks_drift_from_histogram(
    histogram_df: DataFrame,
    current_df: DataFrame,
    period_col: str,
    periods: Sequence[date],
    feature_cols: Sequence[str] = FEATURES,
    alpha: float = SIGNIFICANCE,
) -> DataFrame:
    """Compute the `ks_drift` metrics per period against a baseline from `build_histogram`.

    The baseline is replicated for each of `periods`, so the list should be short.
    """
    baseline_df = histogram_df.filter(
        col("feature_name").isin(*feature_cols)
    ).selectExpr("feature_name", "value", "rows AS baseline")
    replicated_df = pad_missing_features(baseline_df, feature_cols).withColumn(
        period_col, explode(lit(sorted(set(periods))))
    )
    return _run_ks_tests(
        union_by_name(
            [
                replicated_df,
                _tag_feature_values(current_df, feature_cols, "current", [period_col]),
            ]
        ),
        alpha,
        [period_col],
    )


def ks_drift_by_period(
    baseline_df: DataFrame,
    current_df: DataFrame,
    period_col: str,
    feature_cols: Sequence[str] = FEATURES,
    alpha: float = SIGNIFICANCE,
) -> DataFrame:
    """Compute the `ks_drift` metrics for each period in `current_df`. Tests with an empty sample are omitted.

    The baseline is not replicated per period. A period's empirical CDF is constant between its observed
    values, so the maximum distance occurs at or just below one of them. The baseline CDF is computed
    once and joined on those values.
    """
    period_counts_df = (
        unpivot_features(current_df, feature_cols, keep=[period_col])
        .filter(isnotnull("value"))
        .groupBy(period_col, "feature_name", "value")
        .agg(count("*").alias("current"))
    )
    period_cumulative_df = running_totals(
        period_counts_df, [period_col, "feature_name"], "value", ["current"]
    )
    baseline_counts_df = (
        union_by_name(
            [
                _tag_feature_values(baseline_df, feature_cols, "baseline"),
                period_cumulative_df.select("feature_name", "value"),
            ]
        )
        .groupBy("feature_name", "value")
        .agg(count("baseline").alias("baseline"))
        .withColumn("sum", col("value") * col("baseline"))
    )
    baseline_cumulative_df = running_totals(
        baseline_counts_df, ["feature_name"], "value", ["baseline", "sum"]
    )
    joined_df = period_cumulative_df.join(
        baseline_cumulative_df.filter("baseline_total > 0"), ["feature_name", "value"]
    )
    # The join keeps only the period's values, so the baseline's sums come from its group totals.
    baseline_aggs = [
        F.max("sum_total").alias("baseline_sum"),
        F.max("baseline_total").alias("baseline_count"),
    ]
    return _compute_ks_results(
        joined_df,
        [period_col, "feature_name"],
        alpha,
        [*baseline_aggs, *_sum_and_count_aggs(["current"])],
    )


def drifted_features(tests: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Return the daily test results that detected drift in the last `days` days, largest drift first."""
    drifted_df = tests.filter(
        col("drift_detected") & (col("check_date") >= days_before(as_of, days))
    )
    return drifted_df.drop("drift_detected").orderBy(
        desc("drift_percentage"), "check_date", "feature_name"
    )


def _run_ks_tests(
    weighted_values_df: DataFrame, alpha: float, extra_group_cols: Sequence[str] = ()
) -> DataFrame:
    group_cols = [*extra_group_cols, "feature_name"]
    counts_df = weighted_values_df.groupBy(*group_cols, "value").agg(
        *(total(sample).alias(sample) for sample in SIDES)
    )
    return _compute_ks_results(
        running_totals(counts_df, group_cols, "value", SIDES), group_cols, alpha
    )


def _tag_feature_values(
    df: DataFrame,
    feature_cols: Sequence[str],
    sample: str,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    return (
        unpivot_features(df, feature_cols, passthrough_cols)
        .filter(isnotnull("value"))
        .withColumn(sample, lit(1))
    )


def _union_tagged_values(
    baseline_df: DataFrame, current_df: DataFrame, feature_cols: Sequence[str]
) -> DataFrame:
    """Union the values of both samples, giving each a weight of 1 in the column named after its sample."""
    values_df = union_by_name(
        [
            _tag_feature_values(baseline_df, feature_cols, "baseline"),
            _tag_feature_values(current_df, feature_cols, "current"),
        ]
    )
    return pad_missing_features(values_df, feature_cols)


def _sum_and_count_aggs(samples: Sequence[str] = SIDES) -> list[Column]:
    return [
        *(
            F.sum(col("value") * col(sample)).alias(f"{sample}_sum")
            for sample in samples
        ),
        *(F.sum(sample).alias(f"{sample}_count") for sample in samples),
    ]


def _mean_columns() -> list[Column]:
    return [
        try_divide(f"{sample}_sum", f"{sample}_count").alias(f"{sample}_mean")
        for sample in SIDES
    ]


def _mean_change() -> Column:
    return relative_change(
        *map(col, ["baseline_sum", "baseline_count", "current_sum", "current_count"])
    )


def _compute_ks_results(
    cumulative_df: DataFrame,
    group_cols: Sequence[str],
    alpha: float,
    sum_aggs: Sequence[Column] | None = None,
) -> DataFrame:
    cdf_below = [try_divide(f"{sample}_before", f"{sample}_total") for sample in SIDES]
    cdf_at = [
        try_divide(col(f"{sample}_before") + col(sample), f"{sample}_total")
        for sample in SIDES
    ]
    cdf_distance = greatest(
        F.abs(cdf_below[0] - cdf_below[1]), F.abs(cdf_at[0] - cdf_at[1])
    )
    stats_df = cumulative_df.groupBy(*group_cols).agg(
        F.max(cdf_distance).alias("ks_statistic"), *(sum_aggs or _sum_and_count_aggs())
    )
    p_value = kolmogorov_p_value(
        col("ks_statistic"), col("baseline_count"), col("current_count")
    )
    return stats_df.select(
        *group_cols,
        "ks_statistic",
        p_value.alias("p_value"),
        *_mean_columns(),
        F.abs(_mean_change()).alias("drift_percentage"),
    ).withColumn("drift_detected", holds(col("p_value") < alpha))
