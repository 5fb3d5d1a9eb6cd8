"""Small aggregate expressions shared across reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def first_where(value: Column, condition: Column, order_col: str) -> Column:
    """Return ``value``, even if null, from the first matching row ordered by ``order_col``."""
    return F.min_by(value, F.when(condition, F.col(order_col)))


def matching_labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true."""
    labels = [
        F.when(condition, F.lit(label)) for label, condition in conditions.items()
    ]
    return F.array_compact(F.array(*labels))
