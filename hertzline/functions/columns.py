"""Small helpers for building column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def all_not_null(*col_names: str) -> Column:
    """Check that all the given columns are non-null."""
    return all_of(F.col(name).isNotNull() for name in col_names)


def non_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.when(column(text) != "", column(text))


def fill_template(template: str, **values: object) -> Column:
    """Format a template with columns and literals, like ``str.format``."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(F.lit(values[name]).cast("string"))
    return F.concat(*parts)


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated exactly once per row.

    Catalyst inlines a projected expression into every filter that references it, which would parse
    a message several times. A generator, even a single-row one, acts as an optimization barrier.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    projected_df = df.withColumns(dict(columns))
    return projected_df.select(
        *passthrough_cols, F.inline_outer(F.array(F.struct(*columns)))
    )
