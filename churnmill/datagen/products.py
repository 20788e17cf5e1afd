"""A synthetic product catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from churnmill.functions.conditions import translate
from churnmill.functions.draws import DEFAULT_SEED, Draws
from churnmill.functions.money import round_to_cents

# Minimum and maximum list price by product category.
PRICE_RANGES = {
    "Electronics": (50, 1000),
    "Clothing": (20, 200),
    "Home & Garden": (30, 500),
    "Sports": (25, 300),
    "Books": (10, 50),
    "Toys": (15, 100),
    "Beauty": (10, 150),
    "Food": (5, 50),
    "Automotive": (20, 500),
    "Health": (15, 200),
}
COST_SHARE = 0.6
STOCK_RANGE = (10, 999)


def generate_products(
    ids: DataFrame, num_categories: int = len(PRICE_RANGES), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a product for each `product_id`.

    Each product gets one of the first `num_categories` categories and a price within that category's range.
    """
    rng = Draws(seed, "product_id")
    category_names = list(PRICE_RANGES)[:num_categories]
    category = col("category")
    low, high = (
        translate(
            category, {name: PRICE_RANGES[name][bound] for name in category_names}
        )
        for bound in (0, 1)
    )
    return (
        ids.select(
            "product_id", rng.one_of("category", category_names).alias("category")
        )
        .withColumn("base_price", round_to_cents(rng.uniform("base_price", low, high)))
        .select(
            "product_id",
            concat_ws("_Product_", category, col("product_id").cast("string")).alias(
                "product_name"
            ),
            "category",
            "base_price",
            round_to_cents(col("base_price") * COST_SHARE).alias("unit_cost"),
            rng.integer("stock_quantity", *STOCK_RANGE)
            .cast("bigint")
            .alias("stock_quantity"),
        )
    )
