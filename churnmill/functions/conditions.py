"""Boolean and conditional expressions with consistent null handling."""

import operator
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def isin_null_safe(value: Column, candidates: Collection[Any]) -> Column:
    """Test membership like `isin`, but also match nulls if `candidates` contains None."""
    non_null = [candidate for candidate in candidates if candidate is not None]
    return (
        value.isin(non_null)
        if len(non_null) == len(candidates)
        else value.isin(non_null) | value.isNull()
    )


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, result)`` pairs. Results may be columns."""
    expr = None
    for condition, result in cases:
        expr = when(condition, result) if expr is None else expr.when(condition, result)
    return lit(default) if expr is None else expr.otherwise(default)


def translate(value: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Look up `value` in a small constant mapping."""
    return case_when(
        ((value == key, result) for key, result in mapping.items()), default
    )


def bucket_index(value: Column, bounds: Sequence[Any], offset: int = 0) -> Column:
    """Count the sorted `bounds` less than `value` using binary search. Nulls go in the last bucket."""
    if not bounds:
        return lit(offset)
    mid = len(bounds) // 2
    left = bucket_index(value, bounds[:mid], offset)
    right = bucket_index(value, bounds[mid + 1 :], offset + mid + 1)
    return when(value <= bounds[mid], left).otherwise(right)
