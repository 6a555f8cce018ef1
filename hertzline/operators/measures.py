"""Measures that support partial aggregation and merging."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from hertzline.functions.columns import ColumnOrName, column


class Measure(NamedTuple):
    """A per-row value, its aggregate function, and a function merging two nullable partials."""

    value: Column
    aggregate: Callable[[ColumnOrName], Column]
    merge: Callable[[Column, Column], Column]


Measures = Mapping[str, Measure]


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def total(value: ColumnOrName) -> Measure:
    """Return a measure for the sum, which is 0 for empty input."""
    return Measure(column(value), F.sum, _null_safe_add)


def row_count() -> Measure:
    """Return a measure that counts rows."""
    return total(F.lit(1))


def min_measure(value: ColumnOrName) -> Measure:
    """Return a measure for the minimum non-null value."""
    return Measure(column(value), F.min, F.least)


def max_measure(value: ColumnOrName) -> Measure:
    """Return a measure for the maximum non-null value."""
    return Measure(column(value), F.max, F.greatest)


def row_aggregates(measures: Measures) -> list[Column]:
    """Build the expressions that aggregate the measures over input rows."""
    return [
        measure.aggregate(measure.value).alias(name)
        for name, measure in measures.items()
    ]


def merge_aggregates(measures: Measures) -> list[Column]:
    """Build the expressions that merge the partial aggregates produced by ``row_aggregates``."""
    return [measure.aggregate(name).alias(name) for name, measure in measures.items()]
