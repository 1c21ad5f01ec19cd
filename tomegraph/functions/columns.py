"""Small helpers for composing column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row regardless of how often ``func`` references it."""
    return transform(array(value), lambda x: func(x))[0]


def coalesce_array(col: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(col, array())


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false, so that it can be safely negated or reported."""
    return condition.eqNullSafe(True)
