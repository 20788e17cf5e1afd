"""Model checks evaluated at the end of each intraday time window.

Both public functions take `checks_df`, with the `window_start` of each check, and `counts_df`, with request counts
by `prediction_date` and `window_start`. A check includes requests from its own and all earlier windows that were
logged within its lookback period. Counts shared by all checks on a day are aggregated once, to avoid reprocessing
a week of requests for each check. Tables with a broadcast hint have one row per day regardless of request volume.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    date_add,
    desc,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    lit,
    log1p,
    rint,
    sequence,
    sqrt,
    when,
)

from churnmill.functions.clock import utc_date
from churnmill.monitoring.prediction_drift import DriftPeriods, compute_drift_per_check
from churnmill.monitoring.predictions import (
    LATENCY_COLUMN,
    LATENCY_QUANTILES,
    latency_percentiles,
)
from churnmill.operators.cumulative import running_totals
from churnmill.operators.joins import lookup_join
from churnmill.operators.percentiles import rank_values
from churnmill.sources.scratch import materialize

QUANTILE = LATENCY_QUANTILES["p95_latency_ms"]
TAIL_FRACTION = 1 - QUANTILE
# Approximate relative width of a latency bin. Affects only shuffle volume, not results.
BIN_WIDTH = 0.02


def running_latency(
    counts_df: DataFrame, checks_df: DataFrame, lookback_days: int
) -> DataFrame:
    """Compute exact `p95_latency_ms` for each check with latency data, over its day and the preceding `lookback_days`.

    Counts narrow the search before any latency values are shuffled: first to the latency band containing the p95
    of every check on a day, then to the slice of that band containing each check's p95.
    """
    latency_bin = rint(log1p(greatest(LATENCY_COLUMN, lit(0.0))) / BIN_WIDTH)
    binned_df = _expand_to_check_dates(
        counts_df.filter(isnotnull(LATENCY_COLUMN)).withColumn("bin", latency_bin),
        checks_df,
        lookback_days,
    )
    sliced_df = _slice_histogram(_build_banded_histogram(binned_df))
    candidates_df = sliced_df.join(
        _find_p95_slices(sliced_df, checks_df), ["check_date", "slice"]
    ).filter("seen_from <= window_start")
    ranked_df = rank_values(
        candidates_df.drop("check_date", "seen_from"),
        ["window_start", "slice"],
        LATENCY_COLUMN,
    ).withColumns(
        {
            "ranked_before": col("below_slice") + col("ranked_before"),
            "ranked_total": col("check_rows"),
        }
    )
    return ranked_df.groupBy("window_start").agg(*latency_percentiles("p95_latency_ms"))


def running_drift(
    counts_df: DataFrame, checks_df: DataFrame, periods: DriftPeriods = DriftPeriods()
) -> DataFrame:
    """Compute prediction drift for each check that includes at least one request."""
    grouped = _expand_to_check_dates(counts_df, checks_df, periods.reach).groupBy(
        "check_date", "seen_from", "prediction_date"
    )
    totals_df = grouped.agg(
        F.sum("rows").alias("rows"), F.sum("positives").alias("positives")
    )
    return compute_drift_per_check(
        _expand_to_checks(totals_df, checks_df), ["window_start"], periods
    )


def _build_banded_histogram(binned_df: DataFrame) -> DataFrame:
    """Build a histogram per check date, replacing latencies outside that day's p95 band with +/- infinity.

    Every check includes at least the requests of the day's first check and at most those of its last. Bin totals,
    which are few regardless of request volume, can therefore rule out most latency values before the shuffle.
    """
    bins_df = binned_df.groupBy("check_date", "bin").agg(
        F.sum("rows").alias("rows"),
        F.sum(when(col("seen_by_all"), col("rows")).otherwise(0)).alias("early"),
    )
    desc_window = Window.partitionBy("check_date").orderBy(desc("bin"))
    day_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_above = (
        F.sum("rows").over(desc_window)
        < TAIL_FRACTION * F.sum("early").over(day_window) - 2
    )
    is_below = (
        F.sum("early").over(desc_window) - col("early")
        > TAIL_FRACTION * F.sum("rows").over(day_window) + 2
    )
    in_band_df = bins_df.withColumn("in_band", ~is_above & ~is_below).filter("in_band")
    bands_df = in_band_df.groupBy("check_date").agg(
        F.min("bin").alias("lowest"), F.max("bin").alias("highest")
    )

    latency = (
        when(expr("bin > highest"), math.inf)
        .when(expr("bin < lowest"), -math.inf)
        .otherwise(col(LATENCY_COLUMN))
    )
    joined_df = binned_df.join(broadcast(bands_df), "check_date")
    return joined_df.groupBy(
        "check_date", "seen_from", latency.alias(LATENCY_COLUMN)
    ).agg(F.sum("rows").alias("rows"))


def _slice_histogram(histogram_df: DataFrame) -> DataFrame:
    """Split each day's histogram into latency-ordered slices that scale with the square root of its request count."""
    ranked_df = running_totals(histogram_df, ["check_date"], LATENCY_COLUMN, ["rows"])
    rank_bucket = floor(col("rows_before") / sqrt(TAIL_FRACTION * col("rows_total")))
    slice_id = when(F.abs(LATENCY_COLUMN) < math.inf, rank_bucket).otherwise(
        col(LATENCY_COLUMN)
    )
    # Tied latencies can fall on either side of a slice boundary, so materialize the assignment before reusing it.
    return materialize(ranked_df.select(*histogram_df.columns, slice_id.alias("slice")))


def _find_p95_slices(sliced_df: DataFrame, checks_df: DataFrame) -> DataFrame:
    """Return the one or two slices containing each check's p95, with the `check_rows` and `below_slice` row counts."""
    slice_counts_df = sliced_df.groupBy("check_date", "seen_from", "slice").agg(
        F.sum("rows").alias("rows")
    )
    per_check_df = (
        _expand_to_checks(slice_counts_df, checks_df)
        .groupBy("window_start", "slice")
        .agg(F.sum("rows").alias("rows"))
    )
    running_window = Window.partitionBy("window_start").orderBy("slice")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = per_check_df.withColumns(
        {
            "below_slice": F.sum("rows").over(running_window) - col("rows"),
            "check_rows": F.sum("rows").over(full_window),
        }
    )
    position = (col("check_rows") - 1) * QUANTILE
    offset = col("below_slice")
    p95_slices_df = offsets_df.filter(
        (offset <= ceil(position)) & (floor(position) < offset + col("rows"))
    )
    return p95_slices_df.withColumn("check_date", utc_date("window_start")).drop("rows")


def _checks_by_day(checks_df: DataFrame) -> DataFrame:
    return checks_df.groupBy(utc_date("window_start").alias("check_date")).agg(
        F.min("window_start").alias("first_check"),
        F.max("window_start").alias("last_check"),
        collect_set("window_start").alias("checks"),
    )


def _expand_to_check_dates(
    counts_df: DataFrame, checks_df: DataFrame, lookback_days: int
) -> DataFrame:
    """Replicate counts to each `check_date` that covers them. `seen_from` is when that day's checks start including them."""
    check_dates = sequence(
        "prediction_date", date_add("prediction_date", lookback_days)
    )
    bounds_df = broadcast(_checks_by_day(checks_df).drop("checks"))
    joined_df = lookup_join(
        counts_df.withColumn("check_date", explode(check_dates)),
        bounds_df,
        ["check_date"],
        "inner",
    )
    return joined_df.filter("window_start <= last_check").withColumns(
        {
            "seen_from": greatest("window_start", "first_check"),
            "seen_by_all": expr("window_start <= first_check"),
        }
    )


def _expand_to_checks(counts_df: DataFrame, checks_df: DataFrame) -> DataFrame:
    applicable_checks = F.filter("checks", lambda start: start >= col("seen_from"))
    joined_df = counts_df.join(
        _checks_by_day(checks_df).select("check_date", "checks"), "check_date"
    )
    return joined_df.withColumn("window_start", explode(applicable_checks)).drop(
        "checks"
    )
