"""Exact arithmetic for monetary amounts.

Amounts are stored as doubles with at most two decimal places. Floating-point rounding error depends on
row order and can flip a comparison such as ``spend > 1000``, so sums are computed in integer cents.

Very large amounts would overflow a 64-bit count of cents, so each is summed in two parts: blocks of `BLOCK_AMOUNT`
and a remainder in cents. Both are whole numbers and avoid the per-row object allocation of high-precision decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint

# Use a power of two so that splitting an amount loses no precision.
BLOCK_AMOUNT = float(2**24)
BLOCK_CENTS = int(100 * BLOCK_AMOUNT)


def to_cents(amount: Column) -> Column:
    return rint(amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    return cents / 100


def round_to_cents(amount: Column) -> Column:
    return from_cents(to_cents(amount))


def to_parts(amount: Column) -> tuple[Column, Column]:
    """Split an amount into the nearest number of blocks (zero for typical amounts) and a remainder in cents."""
    blocks = rint(amount / BLOCK_AMOUNT)
    return blocks, to_cents(amount - blocks * BLOCK_AMOUNT)


def from_parts(blocks: Column, cents: Column) -> Column:
    return from_cents(blocks * BLOCK_CENTS + cents)


def money_sum(amount: Column) -> Column:
    """Return an aggregate for the exact sum of the non-null amounts, or null if there are none."""
    return from_parts(*map(F.sum, to_parts(amount)))


def money_sum_product(price: Column, quantity: Column) -> Column:
    """Sum prices times 32-bit quantities like `money_sum`, carrying each product's excess cents into blocks."""
    blocks, cents = (part * quantity for part in to_parts(price))
    remainder = cents % BLOCK_CENTS
    return from_parts(
        F.sum(blocks + (cents - remainder) / BLOCK_CENTS), F.sum(remainder)
    )
