"""Helpers for composing column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, lit


def named(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in a mapping with its key."""
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so that downstream filters don't re-evaluate it.

    Spark pushes a filter below a projection by inlining the projected expression everywhere the filter
    references it. Wrapping the expression in a generator blocks this predicate pushdown.
    """
    return explode(array(value))
