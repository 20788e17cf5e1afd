"""A size-bounded Bloom filter for 64-bit hashes. Overfilling it adds false positives, but never false negatives."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, call_function, col, lit, shiftrightunsigned

# The high bits of a hash select a 64-bit cell, and groups of its low bits select bit positions within that cell.
# The filter allocates at least two cells per hash, with its total size clamped to between 0.5 and 64 MB.
MIN_CELL_BITS, MAX_CELL_BITS = 16, 23
HASH_BIT_SHIFTS = (0, 6, 12, 18, 24, 30)


def build_filter(df: DataFrame, column: str) -> Broadcast:
    """Build and broadcast a Bloom filter from a column of hashes.

    The bits are aggregated in Spark, so the driver collects at most one row per cell.
    """
    cell_bits = min(max(df.count().bit_length() + 1, MIN_CELL_BITS), MAX_CELL_BITS)
    hash_value, mask = col(column), lit(0)
    for shift in HASH_BIT_SHIFTS:
        bit_index = shiftrightunsigned(hash_value, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    cell_index = shiftrightunsigned(hash_value, 64 - cell_bits).alias("cell")
    cell_masks = df.groupBy(cell_index).agg(bit_or(mask).alias("bits")).toArrow()
    cells = np.zeros(1 << cell_bits, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def may_contain(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    hashes = hashes.view(np.uint64)
    cell_bits = len(cells).bit_length() - 1
    bits = cells[(hashes >> np.uint64(64 - cell_bits)).view(np.int64)]
    all_bits_set = np.uint64(1)
    for shift in HASH_BIT_SHIFTS:
        all_bits_set = all_bits_set & (
            bits >> ((hashes >> np.uint64(shift)) & np.uint64(63))
        )
    return all_bits_set.astype(bool)
