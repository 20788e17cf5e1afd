"""Completeness, range, freshness and distribution metrics for a feature table. Invalid values are included."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    sqrt,
    trunc,
    try_divide,
    when,
)

from churnmill.features.definitions import FEATURES, RECENCY, SPEND
from churnmill.functions.clock import days_before, start_of_day, utc_date
from churnmill.functions.stats import share, total
from churnmill.operators.percentiles import (
    estimated_percentiles,
    mean,
    percentile,
    rank_values,
)
from churnmill.operators.reshape import unpivot_features, pad_missing_features
from churnmill.quality.validation import has_invalid_age

# Features monitored for nulls and value ranges, keyed by the short names used in reports.
MONITORED_FEATURES = {"age": "age", "spend": SPEND, "recency": RECENCY}
# Rows with recency above this threshold are stale, including customers with no purchases.
STALE_DAYS = 60
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def completeness_report(features: DataFrame) -> DataFrame:
    """Return one row with the null count of each monitored feature and their overall completeness rate."""
    return _aggregate_by_recency(features).agg(*_completeness_aggs())


def range_report(features: DataFrame) -> DataFrame:
    """Return one row with each monitored feature's min and max, plus invalid age and negative spend counts."""
    return _aggregate_by_recency(features).agg(*_range_aggs())


def freshness_report(features: DataFrame) -> DataFrame:
    """Return one row with the max, mean and p95 recency, plus the count and fraction of stale rows."""
    return _rank_by_recency(features).agg(
        F.max(RECENCY).alias("max_recency"), *_freshness_aggs()
    )


def quality_report(features: DataFrame) -> DataFrame:
    """Return one row of completeness, range and freshness metrics, computed in a single scan."""
    return _rank_by_recency(features).agg(
        *_completeness_aggs(), *_range_aggs(), *_freshness_aggs()
    )


def quality_tile(features: DataFrame, as_of: date) -> DataFrame:
    """Return a one-row summary of the feature table for the dashboard."""
    return _rank_by_recency(features).agg(
        lit(as_of).alias("check_date"),
        total("rows").alias("total_features"),
        total("null_age").alias("null_age_count"),
        total("null_spend").alias("null_spend_count"),
        try_divide(F.sum("spend"), F.sum("rows") - F.sum("null_spend")).alias(
            "avg_spend"
        ),
        percentile(RECENCY, 0.95).alias("p95_recency"),
    )


def completeness_trend(updates: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Compute daily null rates and completeness for feature updates, newest first."""
    non_null_count = sum(F.count(column) for column in MONITORED_FEATURES.values())
    return (
        updates.filter(
            col("feature_timestamp") >= start_of_day(days_before(as_of, days))
        )
        .groupBy(utc_date("feature_timestamp").alias("feature_date"))
        .agg(
            F.count("*").alias("total_features"),
            share(isnull("age")).alias("null_age_rate"),
            share(isnull(SPEND)).alias("null_spend_rate"),
            (non_null_count / (len(MONITORED_FEATURES) * F.count("*"))).alias(
                "avg_completeness"
            ),
        )
        .orderBy(desc("feature_date"))
    )


def feature_statistics(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute each feature's count, mean, sample standard deviation, min, max and exact percentiles, ignoring nulls."""
    values_df = pad_missing_features(unpivot_features(df, features), features)
    counts_df = values_df.groupBy("feature_name", "value").agg(
        F.count("*").alias("rows")
    )
    counts_df = counts_df.withColumn("sum", col("value") * col("rows"))
    ranked_df = rank_values(counts_df, ["feature_name"], "value", also_total=["sum"])
    # Sum squared deviations from the mean to avoid the catastrophic cancellation of a raw sum of squares.
    deviation = col("value") - try_divide("sum_total", "ranked_total")
    variance = try_divide(
        F.sum(deviation * deviation * col("ranked")), F.sum("ranked") - 1
    )
    return ranked_df.groupBy("feature_name").agg(
        F.sum("ranked").alias("value_count"),
        mean("value").alias("mean_value"),
        sqrt(variance).alias("std_value"),
        F.min("value").alias("min_value"),
        *(percentile("value", q).alias(name) for name, q in QUANTILES.items()),
        F.max("value").alias("max_value"),
    )


def monthly_quantiles_approx(
    updates: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute approximate quartiles and p95 per feature and month using mergeable sketches."""
    monthly_df = updates.withColumn(
        "feature_month", trunc(utc_date("feature_timestamp"), "month")
    )
    return (
        unpivot_features(monthly_df, features, keep=["feature_month"])
        .filter(isnotnull("value"))
        .groupBy("feature_month", "feature_name")
        .agg(
            F.count("*").alias("value_count"),
            *estimated_percentiles("value", QUANTILES),
        )
    )


def _aggregate_by_recency(features: DataFrame) -> DataFrame:
    """Pre-aggregate the report metrics by recency. The result also serves as the histogram for p95 recency."""
    return features.groupBy(RECENCY).agg(
        F.count("*").alias("rows"),
        *(
            count_if(isnull(column)).alias(f"null_{name}")
            for name, column in MONITORED_FEATURES.items()
        ),
        *(
            F.min(column).alias(f"min_{name}")
            for name, column in MONITORED_FEATURES.items()
        ),
        *(
            F.max(column).alias(f"max_{name}")
            for name, column in MONITORED_FEATURES.items()
        ),
        count_if(has_invalid_age()).alias("invalid_age_count"),
        count_if(col(SPEND) < 0).alias("negative_spend_count"),
        F.sum(SPEND).alias("spend"),
    )


def _rank_by_recency(features: DataFrame) -> DataFrame:
    return rank_values(_aggregate_by_recency(features), [], RECENCY)


def _completeness_aggs() -> list[Column]:
    null_counts = {f"null_{name}": total(f"null_{name}") for name in MONITORED_FEATURES}
    total_cells = len(MONITORED_FEATURES) * total("rows")
    return [
        total("rows").alias("total_rows"),
        *(count.alias(name) for name, count in null_counts.items()),
        try_divide(total_cells - sum(null_counts.values()), total_cells).alias(
            "completeness_rate"
        ),
    ]


def _range_aggs() -> list[Column]:
    agg_funcs = {"min": F.min, "max": F.max}
    return [
        *(
            agg_func(f"{stat}_{name}").alias(f"{stat}_{name}")
            for name in MONITORED_FEATURES
            for stat, agg_func in agg_funcs.items()
        ),
        *(
            total(name).alias(name)
            for name in ("invalid_age_count", "negative_spend_count")
        ),
    ]


def _freshness_aggs() -> list[Column]:
    stale_count = total(when(col(RECENCY) > STALE_DAYS, col("rows")))
    return [
        mean(RECENCY).alias("avg_recency"),
        percentile(RECENCY, 0.95).alias("p95_recency"),
        stale_count.alias("stale_count"),
        try_divide(stale_count, F.sum("rows")).alias("stale_fraction"),
    ]
