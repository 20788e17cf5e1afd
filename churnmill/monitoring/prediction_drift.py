"""Detect drift in the positive prediction rate."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    lit,
    try_divide,
    unix_date,
    when,
)

from churnmill.functions.clock import days_before, bounded_date_sequence
from churnmill.functions.conditions import holds
from churnmill.functions.stats import relative_change
from churnmill.monitoring.predictions import MODEL_KEYS, is_positive

DRIFT_LIMIT = 0.15


@dataclass(frozen=True)
class DriftPeriods:
    """The baseline and current periods compared by a drift check.

    The current period starts `current_days` before the check date, and the baseline `baseline_days` before that.
    Both ranges are inclusive, so the boundary day belongs to both unless `disjoint` is set.
    """

    baseline_days: int = 7
    current_days: int = 1
    disjoint: bool = False

    @property
    def reach(self) -> int:
        return self.baseline_days + self.current_days


def prediction_drift(
    log: DataFrame,
    as_of: date,
    periods: DriftPeriods = DriftPeriods(),
    threshold: float = DRIFT_LIMIT,
) -> DataFrame:
    """Return one row with each period's positive rate, the relative change, and whether it exceeds `threshold`."""
    daily_df = _daily_counts(
        log.filter(
            col("prediction_date").between(days_before(as_of, periods.reach), as_of)
        )
    )
    return daily_df.agg(*_period_sums(lit(as_of), periods)).select(
        *_drift_result_columns(threshold)
    )


def daily_prediction_drift(
    log: DataFrame,
    start_date: date,
    end_date: date,
    periods: DriftPeriods = DriftPeriods(),
    threshold: float = DRIFT_LIMIT,
) -> DataFrame:
    """Compute `prediction_drift` in a single scan for each `check_date` in the date range that has data."""
    date_col = col("prediction_date")
    daily_df = _daily_counts(
        log.filter(date_col.between(days_before(start_date, periods.reach), end_date))
    )
    exploded_df = daily_df.withColumn(
        "check_date",
        explode(bounded_date_sequence(date_col, periods.reach, start_date, end_date)),
    )
    return compute_drift_per_check(exploded_df, ["check_date"], periods, threshold)


def compute_drift_per_check(
    counts_df: DataFrame,
    check_keys: Sequence[str],
    periods: DriftPeriods = DriftPeriods(),
    threshold: float = DRIFT_LIMIT,
) -> DataFrame:
    """Compute drift per check from the `rows` and `positives` of each `prediction_date` its `check_date` covers."""
    return (
        counts_df.groupBy(*check_keys)
        .agg(*_period_sums(col("check_date"), periods))
        .select(*check_keys, *_drift_result_columns(threshold))
    )


def drift_by_model(
    log: DataFrame, baseline_days: int = 7, threshold: float = DRIFT_LIMIT
) -> DataFrame:
    """Compare each model version's daily positive rate with its pooled rate over the preceding calendar days.

    The window runs over daily counts, so it holds one row per day regardless of request volume.
    """
    daily_df = _daily_counts(log.dropna(subset=list(MODEL_KEYS)), *MODEL_KEYS)
    baseline_window = (
        Window.partitionBy(*MODEL_KEYS)
        .orderBy(unix_date("prediction_date"))
        .rangeBetween(-baseline_days, -1)
    )
    return daily_df.withColumns(
        {
            "baseline_positives": F.sum("positives").over(baseline_window),
            "baseline_rows": F.sum("rows").over(baseline_window),
            "current_positives": col("positives"),
            "current_rows": col("rows"),
        }
    ).select(*MODEL_KEYS, "prediction_date", *_drift_result_columns(threshold))


def _daily_counts(log: DataFrame, *group_cols: str) -> DataFrame:
    return log.groupBy(*group_cols, "prediction_date").agg(
        count("*").alias("rows"), count_if(is_positive()).alias("positives")
    )


def _period_sums(check_date: Column, periods: DriftPeriods) -> list[Column]:
    age_days = datediff(check_date, "prediction_date")
    period_conditions = {
        "baseline": (
            age_days > periods.current_days
            if periods.disjoint
            else age_days >= periods.current_days
        ),
        "current": age_days <= periods.current_days,
    }
    return [
        F.sum(when(in_period, col(count_col))).alias(f"{period}_{count_col}")
        for period, in_period in period_conditions.items()
        for count_col in ("positives", "rows")
    ]


def _drift_result_columns(threshold: float) -> list[Column]:
    """Build the output columns. Drift is null if a period is empty, and 0 if the baseline has no positives."""
    count_cols = [
        "baseline_positives",
        "baseline_rows",
        "current_positives",
        "current_rows",
    ]
    change = relative_change(*map(col, count_cols))
    drift = when(
        isnotnull("baseline_rows") & isnotnull("current_rows"),
        coalesce(change, lit(0.0)),
    )
    return [
        try_divide("baseline_positives", "baseline_rows").alias(
            "baseline_positive_rate"
        ),
        try_divide("current_positives", "current_rows").alias("current_positive_rate"),
        drift.alias("drift_percentage"),
        holds(drift > threshold).alias("drift_detected"),
    ]
