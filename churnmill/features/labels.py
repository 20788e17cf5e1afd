"""Rule-based churn risk scores and churn labels for training."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit

from churnmill.features.definitions import CUSTOMER_KEY, LABEL
from churnmill.functions.clock import days_before
from churnmill.functions.conditions import flag, translate
from churnmill.functions.draws import DEFAULT_SEED, Draws
from churnmill.functions.money import money_sum
from churnmill.functions.stats import clip, round_to_decimals

# Lookback window for recent transactions, in days (inclusive).
RECENT_DAYS = 60

# Rule-based churn probability: base rate, per-factor adjustments and upper bound.
BASE_RISK = 0.1
RISK_BY_RECENT_TRANSACTIONS = {0: 0.6, 1: 0.3}
LOW_SPEND, LOW_SPEND_RISK = 100, 0.2
RISK_BY_SEGMENT = {
    "senior_declining": 0.15,
    "new_customer": 0.10,
    "young_active": -0.15,
}
SHORT_TENURE_DAYS, SHORT_TENURE_RISK = 30, 0.2
MAX_RISK = 0.95


def compute_recent_activity(
    transactions: DataFrame, as_of: date, lookback_days: int = RECENT_DAYS
) -> DataFrame:
    """Aggregate count and spend per customer for transactions dated on or after `as_of` minus `lookback_days`."""
    recent_transactions = transactions.filter(
        isnotnull(CUSTOMER_KEY)
        & (col("transaction_date") >= days_before(as_of, lookback_days))
    )
    return recent_transactions.groupBy(CUSTOMER_KEY).agg(
        count("*").alias("recent_txn_count"),
        coalesce(money_sum(col("amount")), lit(0.0)).alias("recent_spend"),
    )


def compute_churn_risk(
    transactions: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Compute recent activity and `churn_probability` per customer. A null segment or signup date adds no risk."""
    activity = customers.join(
        compute_recent_activity(transactions, as_of), CUSTOMER_KEY, "left"
    )
    activity = activity.fillna({"recent_txn_count": 0, "recent_spend": 0.0})
    risk = (
        BASE_RISK
        + translate(col("recent_txn_count"), RISK_BY_RECENT_TRANSACTIONS, 0.0)
        + flag(col("recent_spend") < LOW_SPEND) * LOW_SPEND_RISK
        + translate(col("segment"), RISK_BY_SEGMENT, 0.0)
        + flag(col("customer_since_date") > days_before(as_of, SHORT_TENURE_DAYS))
        * SHORT_TENURE_RISK
    )
    probability = round_to_decimals(clip(risk, 0.0, MAX_RISK), 3)
    return activity.select(
        CUSTOMER_KEY,
        "recent_txn_count",
        "recent_spend",
        probability.alias("churn_probability"),
    )


def generate_synthetic_labels(
    transactions: DataFrame, customers: DataFrame, as_of: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a 0/1 label per customer from the rule-based probability, as noisy ground truth for testing models."""
    is_churned = Draws(seed, CUSTOMER_KEY).chance(
        "churn_label", col("churn_probability")
    )
    return compute_churn_risk(transactions, customers, as_of).select(
        CUSTOMER_KEY, "churn_probability", flag(is_churned).alias(LABEL)
    )


def compute_inactivity_labels(
    transactions: DataFrame,
    customers: DataFrame,
    as_of: date,
    lookback_days: int = RECENT_DAYS,
) -> DataFrame:
    """Label customers with no transaction in the last `lookback_days` as churned (1), regardless of tenure."""
    last_dates = transactions.groupBy(CUSTOMER_KEY).agg(
        F.max("transaction_date").alias("last_transaction_date")
    )
    is_active = flag(col("last_transaction_date") >= days_before(as_of, lookback_days))
    return customers.join(last_dates, CUSTOMER_KEY, "left").select(
        CUSTOMER_KEY, "last_transaction_date", (1 - is_active).alias(LABEL)
    )
