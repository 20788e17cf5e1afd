"""Synthetic engagement histories and shop event streams."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, make_dt_interval, when

from churnmill.datagen.activity import (
    HISTORY_DAYS,
    random_recent_date,
    explode_customers,
)
from churnmill.features.definitions import CUSTOMER_KEY
from churnmill.functions.clock import MINUTES_PER_DAY
from churnmill.functions.conditions import translate
from churnmill.functions.draws import DEFAULT_SEED, Draws

# Engagement events: mean count by shopper type, mean age in days, and event type probabilities.
MEAN_EVENTS = {"premium": 50, "frequent": 40}
OTHERS_MEAN_EVENTS = 20
MEAN_EVENT_AGE_DAYS = 15
SUBSCRIBER_EVENTS = {
    "page_view": 0.5,
    "email_open": 0.2,
    "email_click": 0.1,
    "search": 0.15,
    "cart_add": 0.05,
}
NON_SUBSCRIBER_EVENTS = {"page_view": 0.6, "search": 0.3, "cart_add": 0.1}

# Stream events: event type probabilities and the range of session numbers.
SHOP_EVENTS = {
    "page_view": 0.6,
    "product_view": 0.25,
    "add_to_cart": 0.1,
    "purchase": 0.05,
}
SESSION_NUMBER_RANGE = (1000, 9998)


def generate_engagement_events(
    shoppers: DataFrame,
    as_of: date,
    history_days: int = HISTORY_DAYS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate mostly recent events on each shopper's preferred channel. Only subscribers get email events."""
    shopper_rng = Draws(seed, CUSTOMER_KEY)
    event_rng = Draws(seed, lit("engagement"), CUSTOMER_KEY, "ordinal")
    count_by_segment = {
        segment: shopper_rng.poisson("events", mean)
        for segment, mean in MEAN_EVENTS.items()
    }
    event_count = translate(
        col("segment"),
        count_by_segment,
        shopper_rng.poisson("events", OTHERS_MEAN_EVENTS),
    )
    event_type = when(
        col("email_subscriber"), event_rng.weighted("type", SUBSCRIBER_EVENTS)
    )
    return explode_customers(shoppers, event_count, "event_id").select(
        "event_id",
        CUSTOMER_KEY,
        random_recent_date(event_rng, as_of, MEAN_EVENT_AGE_DAYS, history_days).alias(
            "event_date"
        ),
        event_type.otherwise(event_rng.weighted("type", NON_SUBSCRIBER_EVENTS)).alias(
            "event_type"
        ),
        col("preferred_channel").alias("channel"),
    )


def generate_stream_events(
    customers: DataFrame, count: int, now: datetime, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate `count` shop events in the 24 hours up to `now`, sampling customers with replacement.

    Customer ids are sparse, so customers are assigned a dense index and each event samples from that index.
    """
    indexed_customers = explode_customers(
        customers.select(CUSTOMER_KEY), lit(1), "customer_number", first_id=0
    )
    rng = Draws(seed, "id")
    event_age = make_dt_interval(
        mins=rng.integer("minutes_ago", 0, MINUTES_PER_DAY - 1)
    )
    return (
        customers.sparkSession.range(count)
        .withColumn("customer_number", rng.below("customer", customers.count()))
        .join(indexed_customers, "customer_number")
        .select(
            concat(lit("stream_"), col("id").cast("string")).alias("event_id"),
            CUSTOMER_KEY,
            (lit(now) - event_age).alias("event_timestamp"),
            rng.weighted("type", SHOP_EVENTS).alias("event_type"),
            concat(
                lit("session_"),
                rng.integer("session", *SESSION_NUMBER_RANGE).cast("string"),
            ).alias("session_id"),
        )
    )
