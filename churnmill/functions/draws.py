"""Deterministic, hash-based random column expressions.

Spark's ``rand`` depends on partitioning, so a task retry or input compaction can change the result.
Here each value is derived from a hash of the seed, a stream name and the row key, so a row gets the
same values on every run, regardless of partitioning or the other rows in the dataset.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    cos,
    expr,
    floor,
    get,
    lit,
    log,
    shiftrightunsigned,
    sort_array,
    sqrt,
    xxhash64,
)

from churnmill.functions.conditions import case_when

DEFAULT_SEED = 42

# Hash bits used per uniform sample. The 0.5 offset needs one more, filling a double's 53-bit significand.
UNIFORM_BITS = 52
# Truncate the Poisson CDF table at mean + cutoff * (standard deviation + 1).
# The remaining tail probability is below the resolution of a uniform sample.
POISSON_TAIL_CUTOFF = 10

Number = Column | float


class Draws:
    """Random column generator for rows identified by `keys`. Each `name` selects an independent random stream."""

    def __init__(self, seed: int, *keys: Column | str):
        self._seed = seed
        self._keys = keys

    def ticket(self, name: str) -> Column:
        """Return a uniformly distributed 64-bit hash, usable as a random sort key."""
        stream_seed = xxhash64(lit(f"{self._seed}/{name}"))
        return xxhash64(stream_seed, *self._keys)

    def unit(self, name: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        return (
            shiftrightunsigned(self.ticket(name), 64 - UNIFORM_BITS) + 0.5
        ) * 2.0**-UNIFORM_BITS

    def chance(self, name: str, probability: Number) -> Column:
        return self.unit(name) < probability

    def uniform(self, name: str, low: Number, high: Number) -> Column:
        return self.unit(name) * (high - low) + low

    def below(self, name: str, bound: Column | int) -> Column:
        """Sample a bigint uniformly from 0 to ``bound - 1``, inclusive."""
        return floor(self.unit(name) * bound)

    def integer(self, name: str, low: Column | int, high: Column | int) -> Column:
        """Sample an int uniformly from `low` to `high`, inclusive."""
        return (self.below(name, high - low + 1) + low).cast("int")

    def exponential(self, name: str, mean: Number) -> Column:
        return -log(self.unit(name)) * mean

    def gamma2(self, name: str, mean: Number) -> Column:
        """Sample from a gamma distribution with shape 2 by summing two exponential samples."""
        return -log(self.unit(f"{name}/1") * self.unit(f"{name}/2")) * mean / 2

    def normal(self, name: str, mean: Number, stddev: Number) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = sqrt(self.exponential(f"{name}/radius", 2))
        return radius * cos(self.unit(f"{name}/angle") * math.tau) * stddev + mean

    def poisson(self, name: str, mean: float) -> Column:
        """Sample from a Poisson distribution by inverse transform: count the CDF values below a uniform sample."""
        if mean <= 0:
            return lit(0)
        support = range(math.ceil(mean + POISSON_TAIL_CUTOFF * (math.sqrt(mean) + 1)))
        cdf = accumulate(
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in support
        )
        cdf_array = expr(f"array({', '.join(f'{p!r}D' for p in cdf)})")
        sample = self.unit(name)
        return (
            array_position(sort_array(concat(cdf_array, array(sample))), sample) - 1
        ).cast("int")

    def one_of(self, name: str, values: Sequence[Any]) -> Column:
        """Sample uniformly from `values`."""
        return get(lit(list(values)), self.integer(name, 0, len(values) - 1))

    def weighted(self, name: str, probabilities: Mapping[Any, float]) -> Column:
        """Sample from a categorical distribution given as a mapping of values to probabilities."""
        *leading_values, last_value = probabilities
        sample = self.unit(name)
        cdf = accumulate(probabilities.values())
        return case_when(
            ((sample < bound, value) for value, bound in zip(leading_values, cdf)),
            last_value,
        )
