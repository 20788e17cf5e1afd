"""Synthetic A/B test outcomes with a known lift, to verify that an analysis detects it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, isnotnull, least, when

from churnmill.features.definitions import CUSTOMER_KEY
from churnmill.functions.conditions import flag, translate
from churnmill.functions.draws import DEFAULT_SEED, Draws
from churnmill.functions.money import round_to_cents
from churnmill.retail.experiments import ARMS, CONTROL, TREATMENT

CONTROL_RATE = 0.10
LIFT = 0.15
MEAN_CONVERSION_VALUE = {CONTROL: 130, TREATMENT: 150}
MAX_DAYS_TO_CONVERT = 6


def get_first_assignments(assignments: DataFrame) -> DataFrame:
    """Return each customer's earliest assignment, ignoring unknown arms and null dates. Ties go to control."""
    first_date_by_arm = {
        arm: F.min(when(col("ab_variant") == arm, col("assignment_date")))
        for arm in ARMS
    }
    first_date = least(*first_date_by_arm.values())
    arm = when(first_date_by_arm[CONTROL] == first_date, CONTROL).otherwise(TREATMENT)
    valid_df = assignments.filter(
        col("ab_variant").isin(*ARMS) & isnotnull("assignment_date")
    )
    return valid_df.groupBy(CUSTOMER_KEY).agg(
        arm.alias("ab_variant"), first_date.alias("assignment_date")
    )


def generate_outcomes(
    assignments: DataFrame,
    control_rate: float = CONTROL_RATE,
    lift: float = LIFT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate an outcome for each customer's first assignment.

    The treatment conversion rate is ``control_rate * (1 + lift)``.
    """
    rng = Draws(seed, CUSTOMER_KEY)
    arm = col("ab_variant")
    conversion_rate = translate(
        arm, {CONTROL: control_rate, TREATMENT: control_rate * (1 + lift)}
    )
    converted = rng.chance("converted", conversion_rate)
    conversion_value = round_to_cents(
        rng.gamma2("conversion_value", translate(arm, MEAN_CONVERSION_VALUE))
    )
    conversion_date = date_add(
        "assignment_date", rng.integer("days_to_convert", 0, MAX_DAYS_TO_CONVERT)
    )
    return get_first_assignments(assignments).withColumns(
        {
            "converted": flag(converted),
            "conversion_value": when(converted, conversion_value).otherwise(0.0),
            "conversion_date": when(converted, conversion_date),
        }
    )
