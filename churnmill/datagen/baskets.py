"""Generate baskets by sampling products without replacement, either uniformly or weighted by price.

Each product is assigned an interval of the cumulative weight range, with a width equal to its weight. To
sample a product, draw a point in the range, skip the intervals of products already in the basket, and
look up the interval containing it. The range is split into as many equal-width bins (the `cell` column)
as there are products, which turns the range lookup into an equi-join with about two candidates per draw.
The cost per draw is therefore independent of catalogue size, and an expensive product spans many bins,
so it does not create a hot join key.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from churnmill.functions.conditions import flag
from churnmill.functions.draws import Draws
from churnmill.functions.money import from_cents, to_cents
from churnmill.functions.stats import integer_divide
from churnmill.operators.cumulative import running_totals_by_hash
from churnmill.sources.scratch import materialize

# Probability distributions of the number of products per basket and the quantity per product.
BASKET_SIZES = {1: 0.5, 2: 0.3, 3: 0.15, 4: 0.05}
QUANTITIES = {1: 0.7, 2: 0.25, 3: 0.05}

ALL_PARTITIONS = 2**31 - 1


@dataclass(frozen=True)
class _SamplingRanges:
    """Two adjacent sampling ranges: the uniform range, followed by the range weighted by price in cents."""

    products: int
    priced_length: int

    @property
    def cell_width(self) -> int:
        return self.priced_length // self.products

    @property
    def even_length(self) -> int:
        return self.cell_width * self.products


def add_basket_totals(
    orders: DataFrame, products: DataFrame, rng: Draws, by_price: Column
) -> DataFrame:
    """Add `num_items` and `list_amount` to each order, sampling only products with a positive price.

    Sampling is weighted by price where `by_price` is true, and uniform otherwise.
    Return an empty DataFrame if no product has a positive price.
    """
    prices = products.select(
        "product_id", to_cents(col("base_price")).alias("cents")
    ).filter("cents > 0")
    ranges = _SamplingRanges(*prices.agg(count("*"), F.sum("cents")).first())
    if not ranges.products:
        return orders.limit(0).withColumns(
            {"num_items": lit(0), "list_amount": lit(0.0)}
        )
    intervals = materialize(_build_product_intervals(prices, ranges))

    max_basket_size = min(max(BASKET_SIZES), ranges.products)
    baskets = orders.withColumns(
        {
            "num_items": least(
                rng.weighted("basket_size", BASKET_SIZES), lit(max_basket_size)
            ),
            "line_start": flag(by_price) * ranges.even_length,
            "free_length": when(by_price, ranges.priced_length).otherwise(
                ranges.even_length
            ),
            "list_cents": lit(0),
        }
    )
    for slot in range(max_basket_size):
        # This coalesce merges no partitions. It stops whole-stage codegen from fusing all sampling steps
        # into one method, which would be too large to JIT-compile and would run many times slower.
        baskets = _sample_next_product(
            baskets, intervals, ranges.cell_width, rng, slot
        ).coalesce(ALL_PARTITIONS)
    return baskets.select(
        *orders.columns, "num_items", from_cents(col("list_cents")).alias("list_amount")
    )


def _build_product_intervals(prices: DataFrame, ranges: _SamplingRanges) -> DataFrame:
    """Return the `start`, `width` and price in `cents` of the intervals overlapping each bin in both ranges."""
    weights_df = prices.withColumn("even", lit(ranges.cell_width).cast("bigint"))
    cumulative_df = running_totals_by_hash(
        weights_df, [], xxhash64("product_id"), ["even", "cents"]
    )
    intervals = array(
        struct(col("even_before").alias("start"), col("even").alias("width")),
        struct(
            (col("cents_before") + ranges.even_length).alias("start"),
            col("cents").alias("width"),
        ),
    )
    first = col("start")
    last = col("start") + col("width") - 1
    bins = sequence(
        integer_divide(first, ranges.cell_width),
        integer_divide(last, ranges.cell_width),
    )
    return cumulative_df.select("cents", inline(intervals)).withColumn(
        "cell", explode(bins)
    )


def _sample_next_product(
    baskets: DataFrame, intervals: DataFrame, bin_width: int, rng: Draws, slot: int
) -> DataFrame:
    """Sample one more product for each unfilled basket and remove its interval from the basket's range.

    Each removed interval is recorded by its position in the range at the time of removal. Replaying the
    removals in reverse order maps an offset in the reduced range back to a point in the full range.
    """
    point = col("offset")
    for prev_slot in reversed(range(slot)):
        point = point + flag(point >= col(f"cut_at_{prev_slot}")) * col(
            f"cut_width_{prev_slot}"
        )
    # Salt full baskets with a random negative join key that never matches. A single sentinel would cause skew.
    unmatched_bin = -1 - shiftrightunsigned(rng.ticket("nowhere"), 1)
    sampled_df = (
        baskets.withColumn("offset", rng.below(f"product/{slot}", col("free_length")))
        .withColumn("point", when(col("num_items") > slot, point + col("line_start")))
        .withColumn(
            "point_cell",
            coalesce(integer_divide(col("point"), bin_width), unmatched_bin),
        )
    )

    interval_offset = col("point") - col("start")
    join_condition = (
        (col("point_cell") == col("cell"))
        & (interval_offset >= 0)
        & (interval_offset < col("width"))
    )
    item_cents = col("cents") * rng.weighted(f"quantity/{slot}", QUANTITIES)
    updates = {
        f"cut_at_{slot}": col("offset") - interval_offset,
        f"cut_width_{slot}": col("width"),
        "free_length": col("free_length") - col("width"),
        "list_cents": col("list_cents") + coalesce(item_cents, lit(0)),
    }
    return (
        sampled_df.join(intervals, join_condition, "left")
        .withColumns(updates)
        .drop(*intervals.columns)
    )
