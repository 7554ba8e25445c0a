"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, get, transform


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` so that it is evaluated once per row.

    Catalyst inlines a projected expression into every filter pushed down past it, which would
    parse a document several times. A generator acts as a barrier to this predicate pushdown.
    """
    return explode(array(expr))


def let(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once no matter how often `func` references it."""
    return get(transform(array(expr), func), 0)
