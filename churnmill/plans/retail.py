"""Plans that analyze sales, promotions, prices and experiments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from churnmill.jobs.tables import DAILY_METRICS
from churnmill.plans.extract import AS_OF
from churnmill.retail import daily, experiments, pricing, promotions
from churnmill.sources.catalog import Namespace
from churnmill.sources.files import read_source


def daily_metrics(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Save and return a gap-filled time series of the year's daily transactions and revenue."""
    metrics_df = daily.daily_metrics(
        read_source(spark, source_dir, "raw_transactions"), as_of
    )
    return Namespace.scratch(spark).save(DAILY_METRICS, metrics_df).read()


def latest_days(spark: SparkSession, source_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return the latest seven days of daily metrics."""
    return daily.latest_days(
        daily.daily_metrics(read_source(spark, source_dir, "raw_transactions"), as_of)
    )


def promotion_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add each transaction's calendar promotion and flag whether a calendar or random promotion applies."""
    return promotions.mark_promotions(
        read_source(spark, source_dir, "raw_transactions")
    )


def dimension_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich basket lines with product name, category and price, dropping lines with no matching product."""
    return pricing.enrich_lines(
        *(read_source(spark, source_dir, name) for name in ("basket_lines", "products"))
    )


def seasonal_pricing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price each itemised basket using list prices, seasonal adjustments and discounts."""
    table_names = ("raw_transactions", "basket_lines", "products")
    return pricing.price_baskets(
        *(read_source(spark, source_dir, name) for name in table_names)
    )


def ab_assignment(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Deterministically assign each customer to control or treatment."""
    return experiments.assign_arms(
        read_source(spark, source_dir, "raw_customers"), as_of
    )


def ab_test_readout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each experiment arm's conversion rate and the lift."""
    return experiments.summarize_experiment(
        *(
            read_source(spark, source_dir, name)
            for name in ("ab_assignments", "ab_outcomes")
        )
    )
