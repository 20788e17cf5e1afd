"""Corrupt an exact fraction of rows to verify that validation detects them.

Both functions return every input row with its other columns unchanged, plus the injected `issue`, if
any, and the `old_value`. Duplicate rows count as one and are treated identically.
"""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from churnmill.features.definitions import CUSTOMER_KEY
from churnmill.functions.draws import DEFAULT_SEED, Draws
from churnmill.operators.sampling import exact_fraction, exact_sample_condition

CORRUPTION_RATE = 0.02
IMPOSSIBLE_AGES = (150, -5, 999)
AUDIT_COLUMNS = ("issue", "old_value")


def corrupt_ages(
    customers: DataFrame, rate: float = CORRUPTION_RATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Set ``rate / 2`` of the ages to null, then set an independent sample of equal size to one invalid age."""
    rng = Draws(seed, CUSTOMER_KEY)
    half_rate = exact_fraction(rate) / 2
    inject_null = exact_sample_condition(customers, rng.ticket("erased"), half_rate)
    inject_invalid = exact_sample_condition(
        customers, rng.ticket("falsified"), half_rate
    )
    invalid_age = random.Random(seed).choice(IMPOSSIBLE_AGES)
    return customers.withColumns(
        {
            "age": when(inject_invalid, invalid_age).when(~inject_null, col("age")),
            "issue": when(inject_invalid, "invalid_age").when(inject_null, "null_age"),
            "old_value": col("age"),
        }
    )


def corrupt_amounts(
    transactions: DataFrame, rate: float = CORRUPTION_RATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Make the amount negative for a fraction `rate` of the transactions."""
    inject_negative = exact_sample_condition(
        transactions, Draws(seed, "transaction_id").ticket("negated"), rate
    )
    return transactions.withColumns(
        {
            "amount": when(inject_negative, 0 - F.abs("amount")).otherwise(
                col("amount")
            ),
            "issue": when(inject_negative, "negative_amount"),
            "old_value": col("amount"),
        }
    )
