"""Volume, confidence, accuracy and latency metrics from the inference log.

All logged rows are counted, including duplicates and failed requests. A null prediction is not counted as positive.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    try_divide,
)

from churnmill.functions.clock import (
    days_before,
    bounded_date_sequence,
    start_of_day,
    utc_date,
    utc_hour,
)
from churnmill.functions.stats import share, total
from churnmill.operators.percentiles import (
    estimated_percentiles,
    mean,
    percentile,
    rank_values,
)

LATENCY_COLUMN = "inference_time_ms"
LATENCY_QUANTILES = {
    "p50_latency_ms": 0.5,
    "p95_latency_ms": 0.95,
    "p99_latency_ms": 0.99,
}
MODEL_KEYS = ("model_name", "model_version")


def is_positive() -> Column:
    return col("prediction") == 1


def filter_by_model(log: DataFrame, name: str, version: int) -> DataFrame:
    return log.filter((col("model_name") == name) & (col("model_version") == version))


def latency_percentiles(*names: str) -> list[Column]:
    """Return aggregate expressions for the named exact percentiles over ranked latencies."""
    return [
        percentile(LATENCY_COLUMN, LATENCY_QUANTILES[name]).alias(name)
        for name in names
    ]


def prediction_metrics(
    log: DataFrame, start_date: date, end_date: date, by: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Compute volume, confidence, positive rate and latency over an inclusive date range.

    Returns one row per combination of non-null `by` values, or a single row if `by` is empty.
    """
    filtered_df = log.filter(
        col("prediction_date").between(start_date, end_date)
    ).dropna(subset=list(by))
    counts_df = filtered_df.groupBy(*by, LATENCY_COLUMN).agg(
        count("*").alias("rows"),
        count_if(is_positive()).alias("positives"),
        F.sum("prediction_confidence").alias("confidence"),
        count("prediction_confidence").alias("confidences"),
    )
    return (
        rank_values(counts_df, by, LATENCY_COLUMN)
        .groupBy(*by)
        .agg(
            total("rows").alias("total_predictions"),
            try_divide(F.sum("confidence"), F.sum("confidences")).alias(
                "avg_confidence"
            ),
            try_divide(F.sum("positives"), F.sum("rows")).alias("positive_rate"),
            mean(LATENCY_COLUMN).alias("avg_latency_ms"),
            *latency_percentiles("p95_latency_ms", "p99_latency_ms"),
        )
    )


def trailing_latency(
    log: DataFrame, start_date: date, end_date: date, days: int
) -> DataFrame:
    """Compute p95 latency for each `check_date` in the date range, over that day and the preceding `days` days.

    The log is scanned once, and each daily histogram is replicated to the check dates that cover it.
    """
    date_col = col("prediction_date")
    daily_df = (
        log.filter(date_col.between(days_before(start_date, days), end_date))
        .groupBy(date_col, LATENCY_COLUMN)
        .count()
    )
    counts_df = (
        daily_df.withColumn(
            "check_date",
            explode(bounded_date_sequence(date_col, days, start_date, end_date)),
        )
        .groupBy("check_date", LATENCY_COLUMN)
        .agg(F.sum("count").alias("rows"))
    )
    ranked_df = rank_values(counts_df, ["check_date"], LATENCY_COLUMN)
    return ranked_df.groupBy("check_date").agg(*latency_percentiles("p95_latency_ms"))


def daily_performance(log: DataFrame, as_of: date, days: int = 7) -> DataFrame:
    """Compute volume, confidence, positive rate and mean latency per UTC serving date, newest first."""
    return (
        log.filter(
            col("prediction_timestamp") >= start_of_day(days_before(as_of, days))
        )
        .groupBy(utc_date("prediction_timestamp").alias("prediction_date"))
        .agg(
            count("*").alias("num_predictions"),
            avg("prediction_confidence").alias("avg_confidence"),
            share(is_positive()).alias("positive_rate"),
            avg(LATENCY_COLUMN).alias("avg_latency_ms"),
        )
        .orderBy(desc("prediction_date"))
    )


def accuracy_trend(log: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Compute daily accuracy, confidence and positive rate, newest first. Unlabeled rows count as incorrect."""
    return (
        log.filter(col("prediction_date") >= days_before(as_of, days))
        .groupBy("prediction_date")
        .agg(
            count("*").alias("total_predictions"),
            share(col("prediction") == col("actual_label")).alias("accuracy"),
            avg("prediction_confidence").alias("avg_confidence"),
            share(is_positive()).alias("positive_rate"),
        )
        .orderBy(desc("prediction_date"))
    )


def hourly_latency(log: DataFrame, day: date) -> DataFrame:
    """Compute latency metrics per UTC serving hour for the requests logged on `day`."""
    counts_df = (
        log.filter(col("prediction_date") == day)
        .groupBy(utc_hour("prediction_timestamp").alias("hour_of_day"), LATENCY_COLUMN)
        .agg(count("*").alias("rows"))
    )
    return (
        rank_values(counts_df, ["hour_of_day"], LATENCY_COLUMN)
        .groupBy("hour_of_day")
        .agg(
            mean(LATENCY_COLUMN).alias("avg_latency_ms"),
            *latency_percentiles("p95_latency_ms", "p99_latency_ms"),
            F.max(LATENCY_COLUMN).alias("max_latency_ms"),
        )
        .orderBy(asc_nulls_last("hour_of_day"))
    )


def daily_latency_approx(log: DataFrame) -> DataFrame:
    """Compute approximate latency percentiles per endpoint and day in a single pass that shuffles only sketches."""
    return (
        log.filter(isnotnull("endpoint_name") & isnotnull(LATENCY_COLUMN))
        .groupBy("endpoint_name", "prediction_date")
        .agg(
            count("*").alias("timed_requests"),
            F.max(LATENCY_COLUMN).alias("max_latency_ms"),
            *estimated_percentiles(LATENCY_COLUMN, LATENCY_QUANTILES),
        )
    )
