"""Rules for flagging promotional transactions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, dayofmonth, when

from churnmill.functions.draws import DEFAULT_SEED, Draws

MONDAY, FRIDAY = 0, 4

# Annual calendar promotions as (month, start day, end day, required weekday or None).
PROMOTION_CALENDAR = {
    "black_friday": (11, 22, 28, FRIDAY),
    "cyber_monday": (11, 25, 30, MONDAY),
    "christmas_week": (12, 20, 26, None),
}
# Probability that a transaction is promoted on any other day, and the discount rate for all promotions.
PROMOTION_PROBABILITY = 0.15
PROMOTION_DISCOUNT = 0.2


def calendar_rule(date_col: Column) -> Column:
    """Return the name of the calendar promotion active on the given date, or null if there is none."""
    matches = []
    for name, (month, start_day, end_day, weekday) in PROMOTION_CALENDAR.items():
        in_date_range = (F.month(date_col) == month) & dayofmonth(date_col).between(
            start_day, end_day
        )
        matches.append(
            when(
                (
                    in_date_range
                    if weekday is None
                    else in_date_range & (F.weekday(date_col) == weekday)
                ),
                name,
            )
        )
    return coalesce(*matches)


def is_promoted(
    date_col: Column, rng: Draws, probability: float = PROMOTION_PROBABILITY
) -> Column:
    """Return true on calendar promotion dates, true with `probability` on other dates, and false for null dates."""
    return date_col.isNotNull() & (
        rng.chance("promotion", probability) | calendar_rule(date_col).isNotNull()
    )


def mark_promotions(
    transactions: DataFrame,
    probability: float = PROMOTION_PROBABILITY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return deduplicated transaction IDs and dates with their `calendar_rule` and `promoted` flag."""
    date_col = col("transaction_date")
    promoted = is_promoted(date_col, Draws(seed, "transaction_id"), probability)
    deduplicated_df = transactions.select("transaction_id", date_col).distinct()
    return deduplicated_df.withColumns(
        {"calendar_rule": calendar_rule(date_col), "promoted": promoted}
    )
