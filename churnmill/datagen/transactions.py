"""Generate synthetic transactions. Customers with an unknown segment or a null signup date get none."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from churnmill.datagen.activity import (
    CHURN_RATE,
    HISTORY_DAYS,
    add_transaction_dates,
    explode_customers,
)
from churnmill.datagen.baskets import add_basket_totals
from churnmill.datagen.customers import (
    CHANNELS,
    LIFE_STAGES,
    SHOPPER_TYPES,
    get_segment_attribute,
)
from churnmill.features.definitions import CUSTOMER_KEY
from churnmill.functions.conditions import flag, translate
from churnmill.functions.draws import DEFAULT_SEED, Draws
from churnmill.functions.money import round_to_cents
from churnmill.functions.stats import clip
from churnmill.retail.pricing import seasonal_factor
from churnmill.retail.promotions import (
    PROMOTION_DISCOUNT,
    PROMOTION_PROBABILITY,
    is_promoted,
)

MEAN_TRANSACTIONS = 15
AMOUNT_RANGE = (10, 5000)

# Fraction of a churning shopper's transactions that are recent; the rest get older dates.
CHURNING_RECENT_SHARE = 0.6
SEASONAL_NOISE = (0.95, 1.05)
# Fraction of transactions that use a randomly sampled channel instead of the preferred one.
CHANNEL_SWITCH_RATE = 0.2


def generate_transactions(
    customers: DataFrame,
    as_of: date,
    *,
    mean_transactions: float = MEAN_TRANSACTIONS,
    history_days: int = HISTORY_DAYS,
    churn_rate: float = CHURN_RATE,
    first_id: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate transactions with counts and amounts based on life stage. Churned customers have no recent ones."""
    customer_rng = Draws(seed, CUSTOMER_KEY)
    transaction_rng = Draws(seed, CUSTOMER_KEY, "ordinal")
    counts_by_segment = {
        segment: customer_rng.poisson(
            "transactions", mean_transactions * stage.activity
        )
        for segment, stage in LIFE_STAGES.items()
    }
    profiles = customers.select(CUSTOMER_KEY, "segment", "customer_since_date")
    transactions = explode_customers(
        profiles,
        translate(col("segment"), counts_by_segment, 0),
        "transaction_id",
        first_id,
    )
    with_dates = add_transaction_dates(
        transactions,
        transaction_rng,
        customer_rng.chance("churned", churn_rate),
        as_of,
        history_days,
    )
    amount = clip(
        transaction_rng.gamma2(
            "amount", get_segment_attribute(LIFE_STAGES, "mean_amount")
        ),
        *AMOUNT_RANGE,
    )
    return with_dates.select(
        "transaction_id",
        CUSTOMER_KEY,
        round_to_cents(amount).alias("amount"),
        "transaction_date",
    )


def generate_seasonal_transactions(
    shoppers: DataFrame,
    products: DataFrame,
    as_of: date,
    *,
    history_days: int = HISTORY_DAYS,
    churn_rate: float = CHURN_RATE,
    promotion_probability: float = PROMOTION_PROBABILITY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate basket transactions with seasonal pricing, promotions and occasional channel switching.

    Premium shoppers favour expensive products. A fraction of shoppers, `churn_rate`, has declining activity.
    """
    shopper_rng = Draws(seed, CUSTOMER_KEY)
    transaction_rng = Draws(seed, CUSTOMER_KEY, "ordinal")
    counts_by_segment = {
        segment: shopper_rng.poisson("transactions", shopper_type.mean_transactions)
        for segment, shopper_type in SHOPPER_TYPES.items()
    }
    profiles = shoppers.select(
        CUSTOMER_KEY, "segment", "customer_since_date", "preferred_channel"
    )
    transactions = explode_customers(
        profiles, translate(col("segment"), counts_by_segment, 0), "transaction_id"
    )
    is_lapsed = shopper_rng.chance("churned", churn_rate) & (
        col("ordinal") > col("repeats") * CHURNING_RECENT_SHARE
    )
    with_dates = add_transaction_dates(
        transactions, transaction_rng, is_lapsed, as_of, history_days
    )

    transaction_date = col("transaction_date")
    price_factor = seasonal_factor(transaction_date) * transaction_rng.uniform(
        "seasonal_noise", *SEASONAL_NOISE
    )
    channel_override = when(
        transaction_rng.chance("switch", CHANNEL_SWITCH_RATE),
        transaction_rng.one_of("channel", CHANNELS),
    )
    return (
        add_basket_totals(
            with_dates, products, transaction_rng, by_price=col("segment") == "premium"
        )
        .withColumn(
            "is_promotion",
            is_promoted(transaction_date, transaction_rng, promotion_probability),
        )
        .withColumn("discount_applied", flag(col("is_promotion")) * PROMOTION_DISCOUNT)
        .select(
            "transaction_id",
            CUSTOMER_KEY,
            "transaction_date",
            round_to_cents(
                col("list_amount") * price_factor * (1 - col("discount_applied"))
            ).alias("amount"),
            "num_items",
            coalesce(channel_override, col("preferred_channel")).alias("channel"),
            "is_promotion",
            "discount_applied",
        )
    )
