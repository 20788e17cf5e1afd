"""Range and date validation rules for raw customers and transactions. Bounds are inclusive."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, lit, when

from churnmill.features.definitions import CUSTOMER_KEY
from churnmill.functions.clock import days_before
from churnmill.functions.conditions import any_of, holds
from churnmill.operators.joins import lookup_join
from churnmill.operators.reshape import union_by_name
from churnmill.quality.validation import has_invalid_age

logger = logging.getLogger(__name__)

MAX_AMOUNT = 5000
ACCEPTED = "accepted"


def find_rule_violations(
    df: DataFrame, table_name: str, id_col: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Return `table_name`, `row_id` and `rule_name` for each row and each rule whose condition it matches."""
    rule_names = array(*(when(condition, name) for name, condition in rules.items()))
    invalid_df = df.filter(any_of(rules.values()))
    violations = invalid_df.select(
        lit(table_name).alias("table_name"),
        col(id_col).alias("row_id"),
        explode(rule_names).alias("rule_name"),
    )
    return violations.dropna(subset="rule_name")


def find_raw_violations(
    transactions: DataFrame,
    customers: DataFrame,
    as_of: date,
    max_tenure_days: int | None = None,
) -> DataFrame:
    """Return one row per violated rule for each customer and transaction. Duplicate transactions count once.

    Only a null age is itself a violation; the other rules skip null values.
    `max_tenure_days` adds a rule that flags implausibly old signup dates.
    """
    customer_rules = {
        "age_missing": isnull("age"),
        "age_out_of_range": has_invalid_age(),
        "joined_in_future": col("customer_since_date") > as_of,
    }
    if max_tenure_days is not None:
        customer_rules["joined_too_early"] = col("customer_since_date") < days_before(
            as_of, max_tenure_days
        )
    transaction_rules = {
        "amount_negative": col("amount") < 0,
        "amount_too_high": col("amount") > MAX_AMOUNT,
        "dated_in_future": col("transaction_date") > as_of,
        "dated_before_joining": _is_before_signup(),
    }
    enriched_df = _with_customer_since_date(
        transactions.select(
            "transaction_id", CUSTOMER_KEY, "amount", "transaction_date"
        ),
        customers,
    )
    return union_by_name(
        [
            find_rule_violations(
                customers, "raw_customers", CUSTOMER_KEY, customer_rules
            ),
            find_rule_violations(
                enriched_df, "raw_transactions", "transaction_id", transaction_rules
            ).distinct(),
        ]
    )


def log_violations(violations: DataFrame) -> dict[str, int]:
    """Log a warning for each violated rule without raising, and return the violation count per rule."""
    counts = violations.groupBy("table_name", "rule_name").count().collect()
    for table_name, rule_name, count in sorted(counts):
        logger.warning("%d rows of %s break the rule %s", count, table_name, rule_name)
    return {rule_name: count for _, rule_name, count in counts}


def validate_transactions(
    transactions: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Deduplicate transactions, adding an occurrence count (`deliveries`) and a validation status (`verdict`).

    The status is the first match among 'unknown_customer', 'bad_amount' and 'bad_date', otherwise
    'accepted'. Null amounts and dates are invalid.
    """
    validation_status = (
        when(isnull("is_known"), "unknown_customer")
        .when(~holds(col("amount").between(0, MAX_AMOUNT)), "bad_amount")
        .when(
            ~holds(col("transaction_date") <= as_of) | _is_before_signup(), "bad_date"
        )
        .otherwise(ACCEPTED)
    )
    return (
        _with_customer_since_date(transactions, customers)
        .groupBy(*transactions.columns, "is_known", "customer_since_date")
        .agg(F.count("*").alias("deliveries"))
        .select(*transactions.columns, "deliveries", validation_status.alias("verdict"))
    )


def _with_customer_since_date(
    transactions: DataFrame, customers: DataFrame
) -> DataFrame:
    signup_dates = customers.select(
        CUSTOMER_KEY, "customer_since_date", lit(True).alias("is_known")
    )
    return lookup_join(transactions, signup_dates, [CUSTOMER_KEY])


def _is_before_signup() -> Column:
    return col("transaction_date") < col("customer_since_date")
