"""Synthetic customers, segmented by life stage or shopping behaviour."""

from collections.abc import Mapping
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, get, lit

from churnmill.features.definitions import CUSTOMER_KEY
from churnmill.functions.conditions import bucket_index, translate
from churnmill.functions.draws import DEFAULT_SEED, Draws
from churnmill.functions.stats import clip
from churnmill.operators.sampling import exact_fraction


class LifeStage(NamedTuple):
    share: float
    mean_age: int
    age_deviation: int
    min_tenure: int
    max_tenure: int
    activity: float
    mean_amount: int


class ShopperType(NamedTuple):
    share: float
    mean_age: int
    mean_income: int
    min_tenure: int
    max_tenure: int
    channel_shares: tuple[float, float, float]
    mean_transactions: int


# Customer segments. Tenure is in days; activity is a multiplier on the mean number of transactions.
LIFE_STAGES = {
    "young_active": LifeStage(0.25, 28, 5, 180, 729, 1.5, 150),
    "mid_stable": LifeStage(0.40, 42, 8, 730, 1824, 1.0, 250),
    "senior_declining": LifeStage(0.20, 58, 7, 1095, 2554, 0.5, 180),
    "new_customer": LifeStage(0.15, 35, 10, 1, 89, 0.7, 120),
}
SHOPPER_TYPES = {
    "premium": ShopperType(0.1, 45, 100_000, 730, 2554, (0.4, 0.3, 0.3), 25),
    "frequent": ShopperType(0.2, 35, 70_000, 180, 1094, (0.5, 0.4, 0.1), 18),
    "occasional": ShopperType(0.4, 40, 60_000, 180, 1094, (0.3, 0.3, 0.4), 8),
    "bargain": ShopperType(0.2, 50, 50_000, 180, 1094, (0.3, 0.3, 0.4), 12),
    "new": ShopperType(0.1, 30, 55_000, 1, 89, (0.5, 0.4, 0.1), 5),
}

# Parameters shared by all segments.
CHANNELS = ("web", "mobile", "store")
CITIES = ("New York", "Los Angeles", "Chicago", "Houston", "Phoenix")
CUSTOMER_AGES = (18, 80)
SHOPPER_AGES, SHOPPER_AGE_DEVIATION = (18, 75), 8
INCOMES = (30_000, 200_000)
INCOME_DEVIATION = 15_000
SUBSCRIBER_SHARE = 0.6


def get_segment_attribute(segments: Mapping[str, tuple], attribute: str) -> Column:
    """Look up `attribute` for the row's `segment`, returning null for an unknown segment."""
    return translate(
        col("segment"),
        {segment: getattr(profile, attribute) for segment, profile in segments.items()},
    )


def generate_customers(
    spark: SparkSession,
    count: int,
    as_of: date,
    first_id: int = 1,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate customers with consecutive ids, a random life stage, and an age and tenure sampled for that stage."""
    rng = Draws(seed, CUSTOMER_KEY)
    segment = rng.weighted(
        "life_stage", {name: stage.share for name, stage in LIFE_STAGES.items()}
    )
    age = rng.normal(
        "age",
        get_segment_attribute(LIFE_STAGES, "mean_age"),
        get_segment_attribute(LIFE_STAGES, "age_deviation"),
    )
    return (
        spark.range(count)
        .select((col("id") + first_id).alias(CUSTOMER_KEY))
        .withColumn("segment", segment)
        .select(
            CUSTOMER_KEY,
            clip(age, *CUSTOMER_AGES).cast("int").alias("age"),
            _random_signup_date(rng, LIFE_STAGES, as_of),
            "segment",
        )
    )


def generate_shoppers(
    spark: SparkSession, count: int, as_of: date, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate customers with one contiguous id range per shopper type.

    Each segment's share of `count` is rounded down, so the result may have slightly fewer than `count` rows.
    """
    segment_end_ids = list(
        accumulate(
            int(count * exact_fraction(profile.share))
            for profile in SHOPPER_TYPES.values()
        )
    )
    segment = get(
        lit(list(SHOPPER_TYPES)), bucket_index(col(CUSTOMER_KEY), segment_end_ids[:-1])
    )
    rng = Draws(seed, CUSTOMER_KEY)
    age = rng.normal(
        "age", get_segment_attribute(SHOPPER_TYPES, "mean_age"), SHOPPER_AGE_DEVIATION
    )
    income = rng.normal(
        "income", get_segment_attribute(SHOPPER_TYPES, "mean_income"), INCOME_DEVIATION
    )
    channel_by_segment = {
        name: rng.weighted(
            "preferred_channel", dict(zip(CHANNELS, profile.channel_shares))
        )
        for name, profile in SHOPPER_TYPES.items()
    }
    return (
        spark.range(1, segment_end_ids[-1] + 1)
        .toDF(CUSTOMER_KEY)
        .withColumn("segment", segment)
        .select(
            CUSTOMER_KEY,
            "segment",
            clip(age, *SHOPPER_AGES).cast("int").alias("age"),
            clip(income, *INCOMES).cast("bigint").alias("income"),
            rng.one_of("city", CITIES).alias("city"),
            _random_signup_date(rng, SHOPPER_TYPES, as_of),
            translate(col("segment"), channel_by_segment).alias("preferred_channel"),
            rng.chance("email_subscriber", SUBSCRIBER_SHARE).alias("email_subscriber"),
        )
    )


def _random_signup_date(
    rng: Draws, segments: Mapping[str, tuple], as_of: date
) -> Column:
    tenure = rng.integer(
        "tenure",
        get_segment_attribute(segments, "min_tenure"),
        get_segment_attribute(segments, "max_tenure"),
    )
    return date_sub(lit(as_of), tenure).alias("customer_since_date")
