"""Basket pricing based on the product catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, element_at, lit, month

from churnmill.functions.money import money_sum_product
from churnmill.operators.joins import lookup_join

# Monthly list price multipliers, January to December.
SEASONAL_FACTORS = [0.8, 0.85, 0.95, 1.0, 1.0, 0.95, 1.05, 1.0, 0.95, 1.1, 1.3, 1.4]


def seasonal_factor(date_col: Column | str) -> Column:
    return element_at(lit(SEASONAL_FACTORS), month(date_col))


def enrich_lines(line_items: DataFrame, products: DataFrame) -> DataFrame:
    """Add product name, category, price and `list_amount` to line items, dropping those with no matching product."""
    product_cols = ["product_name", "category", "base_price"]
    enriched_df = lookup_join(
        line_items,
        products.select("product_id", *product_cols),
        ["product_id"],
        "inner",
    )
    list_amount = col("base_price") * col("quantity")
    return enriched_df.select(
        *line_items.columns, *product_cols, list_amount.alias("list_amount")
    )


def price_baskets(
    transactions: DataFrame, line_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute the list and final price of each transaction, counting duplicate rows once.

    Only line items with a quantity and a product price are included. Transactions with no date or no such
    line items are dropped. The final `basket_amount` applies the seasonal factor and the transaction's discount.
    """
    prices = products.dropna(subset="base_price").select("product_id", "base_price")
    baskets = (
        lookup_join(
            line_items.dropna(subset="quantity"), prices, ["product_id"], "inner"
        )
        .select("transaction_id", "line_number", "base_price", "quantity")
        .distinct()
        .groupBy("transaction_id")
        .agg(
            count("*").alias("num_items"),
            money_sum_product(col("base_price"), col("quantity")).alias("list_amount"),
        )
    )
    # Grouping by the join key alone deduplicates transactions and leaves both sides co-partitioned for the join.
    price_adjustments = (
        transactions.dropna(subset="transaction_date")
        .groupBy("transaction_id")
        .agg(
            seasonal_factor(F.max("transaction_date")).alias("seasonal_factor"),
            coalesce(F.max("discount_applied"), lit(0.0)).alias("discount"),
        )
    )
    basket_amount = col("list_amount") * col("seasonal_factor") * (1 - col("discount"))
    return (
        baskets.join(price_adjustments, "transaction_id")
        .withColumn("basket_amount", basket_amount)
        .drop("discount")
    )
