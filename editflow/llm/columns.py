"""Small helpers for column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once per row.

    An expression named inside a lambda is otherwise worked out again for every element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def number_table(values: Iterable[float]) -> Column:
    """An array literal of many numbers, folded to one constant when the query is planned."""
    return F.split(F.lit(",".join(f"{value:.4f}" for value in values)), ",").cast("array<double>")
