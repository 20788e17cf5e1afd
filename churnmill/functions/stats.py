"""Small numeric and statistical expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    rint,
    sequence,
    sqrt,
    try_divide,
    when,
)

KOLMOGOROV_TERMS = 100
# Below this argument the series converges badly and the true probability is 1 to twelve digits.
KOLMOGOROV_MIN_ARGUMENT = 0.2
SMALLEST_P_VALUE = 1e-300


def clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Integer division, truncated toward zero and exact over all 64 bits."""
    return call_function("div", dividend.cast("bigint"), lit(divisor).cast("bigint"))


def round_to_decimals(value: Column, places: int) -> Column:
    """The nearest number with that many decimals, without the BigDecimal per row of the built-in."""
    return rint(value * 10.0**places) / 10.0**places


def share(condition: Column) -> Column:
    """Aggregate: the fraction of all rows on which the condition holds, or null without rows."""
    return try_divide(count_if(condition), count("*"))


def total(counts: Column | str) -> Column:
    """Aggregate: the sum of partial counts, or 0 without rows."""
    return coalesce(F.sum(counts), lit(0))


def relative_change(
    baseline_sum: Column,
    baseline_count: Column,
    current_sum: Column,
    current_count: Column,
) -> Column:
    """``|current mean - baseline mean| / baseline mean``; null on an empty side or a zero baseline.

    Cross-multiplying leaves a single division, so a change of exactly 15% compares equal to 0.15
    instead of landing a last digit above the threshold.
    """
    baseline = baseline_sum.cast("double") * current_count
    current = current_sum.cast("double") * baseline_count
    return try_divide(F.abs(current - baseline), baseline)


def kolmogorov_p_value(statistic: Column, n: Column, m: Column) -> Column:
    """Asymptotic p-value of a two-sample Kolmogorov-Smirnov statistic for sample sizes `n` and `m`."""
    x = statistic * sqrt(try_divide(n.cast("double") * m, n + m))
    series = aggregate(
        sequence(lit(1), lit(KOLMOGOROV_TERMS)),
        lit(0.0),
        lambda partial, k: partial
        + 2 * F.pow(lit(-1), k - 1) * exp(-2 * k * k * x * x),
    )
    return (
        when(x < KOLMOGOROV_MIN_ARGUMENT, 1.0)
        .when(series < SMALLEST_P_VALUE, 0.0)
        .otherwise(series)
    )
