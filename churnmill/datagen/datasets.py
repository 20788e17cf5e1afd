"""Synthetic datasets made up of related tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from churnmill.datagen.activity import CHURN_RATE, HISTORY_DAYS
from churnmill.datagen.customers import generate_customers, generate_shoppers
from churnmill.datagen.events import generate_engagement_events, generate_stream_events
from churnmill.datagen.products import PRICE_RANGES, generate_products
from churnmill.datagen.transactions import (
    MEAN_TRANSACTIONS,
    generate_seasonal_transactions,
    generate_transactions,
)
from churnmill.features.labels import generate_synthetic_labels
from churnmill.functions.clock import end_of_day_column, end_of_day
from churnmill.functions.draws import DEFAULT_SEED
from churnmill.retail.promotions import PROMOTION_PROBABILITY


@dataclass(frozen=True)
class ChurnDataset:
    """Synthetic inputs for the churn jobs: customers, transactions, labels and daily metrics."""

    customers: int = 10_000
    mean_transactions: float = MEAN_TRANSACTIONS
    history_days: int = HISTORY_DAYS
    churn_rate: float = CHURN_RATE
    corruption_rate: float = 0.0
    seed: int = DEFAULT_SEED

    def sales(self, spark: SparkSession, as_of: date) -> tuple[DataFrame, DataFrame]:
        """Return ``(transactions, customers)``. `change_timestamp` is midnight at the end of the transaction date."""
        customers = generate_customers(spark, self.customers, as_of, seed=self.seed)
        transactions = generate_transactions(
            customers,
            as_of,
            mean_transactions=self.mean_transactions,
            history_days=self.history_days,
            churn_rate=self.churn_rate,
            seed=self.seed,
        )
        return (
            transactions.withColumn(
                "change_timestamp", end_of_day_column("transaction_date")
            ),
            customers,
        )

    def labels(
        self, transactions: DataFrame, customers: DataFrame, as_of: date
    ) -> DataFrame:
        labels = generate_synthetic_labels(transactions, customers, as_of, self.seed)
        return labels.withColumn("label_timestamp", lit(end_of_day(as_of)))


# Size presets: number of customers, mean transactions per customer, days of history.
PRESETS = {
    "small": ChurnDataset(1_000, 10, 180),
    "medium": ChurnDataset(10_000, 15, 365),
    "large": ChurnDataset(100_000, 20, 730),
}


@dataclass(frozen=True)
class ShopDataset:
    """Synthetic retail data: products, shoppers, seasonal purchases, engagement and one day of stream events."""

    customers: int = 10_000
    products: int = 50
    stream_events: int = 1_000
    categories: int = len(PRICE_RANGES)
    history_days: int = HISTORY_DAYS
    promotion_probability: float = PROMOTION_PROBABILITY
    seed: int = DEFAULT_SEED

    def catalogue(self, spark: SparkSession) -> DataFrame:
        return generate_products(
            spark.range(1, self.products + 1).toDF("product_id"),
            self.categories,
            self.seed,
        )

    def shoppers(self, spark: SparkSession, as_of: date) -> DataFrame:
        return generate_shoppers(spark, self.customers, as_of, self.seed)

    def purchases(
        self, shoppers: DataFrame, products: DataFrame, as_of: date
    ) -> DataFrame:
        return generate_seasonal_transactions(
            shoppers,
            products,
            as_of,
            history_days=self.history_days,
            promotion_probability=self.promotion_probability,
            seed=self.seed,
        )

    def engagement(self, shoppers: DataFrame, as_of: date) -> DataFrame:
        return generate_engagement_events(shoppers, as_of, self.history_days, self.seed)

    def stream(self, shoppers: DataFrame, as_of: date) -> DataFrame:
        return generate_stream_events(
            shoppers, self.stream_events, end_of_day(as_of), self.seed
        )
