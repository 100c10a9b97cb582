"""General helpers for building expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    create_map,
    explode_outer,
    get,
    lit,
    transform,
    try_divide,
    try_element_at,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it.

    Spark does not eliminate common subexpressions across conditional branches or lambda calls, and
    the optimizer inlines aliases into filters, so aliasing an expensive expression is not enough.
    """
    return get(transform(array(value), lambda bound: body(bound)), 0)


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once as a top-level column, using a generator to block filter pushdown."""
    return explode_outer(array(value))


def lookup(mapping: Mapping[str, str], key: Column) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    map_col = create_map(*(lit(item) for entry in mapping.items() for item in entry))
    return try_element_at(map_col.cast("map<string,string>"), key)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 on division by zero or null input."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(value: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))
