"""A/B tests: arm assignment and conversion metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    date_sub,
    lit,
    try_divide,
    when,
)

from churnmill.features.definitions import CUSTOMER_KEY
from churnmill.functions.draws import DEFAULT_SEED, Draws

CONTROL, TREATMENT = ARMS = ("control", "treatment")
ENROLMENT_DAYS = 29


def assign_arms(
    customers: DataFrame, as_of: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly assign each customer an arm (50/50) and an assignment date in the `ENROLMENT_DAYS` before `as_of`.

    Assignment is deterministic given the seed and customer ID, so adding customers never reassigns existing ones.
    Use a different seed for each experiment.
    """
    rng = Draws(seed, CUSTOMER_KEY)
    days_ago = rng.integer("assignment_date", 1, ENROLMENT_DAYS)
    return customers.select(
        CUSTOMER_KEY,
        rng.one_of("ab_variant", ARMS).alias("ab_variant"),
        date_sub(lit(as_of), days_ago).alias("assignment_date"),
    )


def summarize_experiment(assignments: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return one row with each arm's customer count and conversion rate, plus the relative lift.

    Only customers with a known outcome are included. Customers are deduplicated within each arm, but a
    customer assigned to both arms counts in both.
    """
    arm_flags = assignments.groupBy(CUSTOMER_KEY).agg(
        *(bool_or(col("ab_variant") == arm).alias(arm) for arm in ARMS)
    )
    conversions = (
        outcomes.dropna(subset="converted")
        .groupBy(CUSTOMER_KEY)
        .agg(F.max("converted").alias("converted"))
    )
    summary = arm_flags.join(conversions, CUSTOMER_KEY).agg(
        *(count_if(arm).alias(f"{arm}_customers") for arm in ARMS),
        *(avg(when(col(arm), col("converted"))).alias(f"{arm}_rate") for arm in ARMS),
    )
    return summary.withColumn("lift", try_divide("treatment_rate", "control_rate") - 1)
