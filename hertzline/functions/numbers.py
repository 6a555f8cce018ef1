"""Column expressions for numeric parsing and NaN-safe comparisons."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hertzline.functions.columns import ColumnOrName, column

# A decimal number with optional sign and exponent, and the stricter format the collector accepts.
DECIMAL = r"[+-]?(?:\d+(?:\.\d+)?|\.\d+)(?:[eE][+-]?\d+)?"
STRICT_DECIMAL = r"-?\d+(?:\.\d+)?"


def _parse_double_if_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast("double"))


def _normalize_decimal_separator(text: ColumnOrName) -> Column:
    return F.replace(text, F.lit(","), F.lit("."))


def decimal_number(text: ColumnOrName) -> Column:
    """Parse the whole string as a double, ignoring surrounding whitespace; null if invalid."""
    return _parse_double_if_matches(column(text), rf"\s*{DECIMAL}\s*")


def parse_decimal_or_nan(text: ColumnOrName) -> Column:
    """Parse like ``decimal_number``, but also accept the literal ``NaN``."""
    return _parse_double_if_matches(column(text), rf"\s*(?:{DECIMAL}|NaN)\s*")


def strict_decimal(text: ColumnOrName) -> Column:
    """Parse digits with an optional minus sign and decimal point or comma; null otherwise."""
    return _parse_double_if_matches(_normalize_decimal_separator(text), STRICT_DECIMAL)


def leading_decimal(text: ColumnOrName) -> Column:
    """Parse the numeric prefix of a string like ``-3,5 s``; 0 if absent, null for null input."""
    prefix = F.regexp_extract(
        _normalize_decimal_separator(text), rf"\A\s*({DECIMAL})", 1
    )
    return F.when(
        column(text).isNotNull(), F.coalesce(prefix.try_cast("double"), F.lit(0.0))
    )


def is_finite(value: ColumnOrName) -> Column:
    """Check that a double is neither infinite nor NaN, in a form that allows predicate pushdown."""
    return (column(value) > float("-inf")) & (column(value) < float("inf"))


def finite(value: ColumnOrName) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), column(value))


def nan_to_null(value: ColumnOrName) -> Column:
    """Convert NaN to null. Spark orders NaN above all numbers; null satisfies no comparison."""
    return F.nanvl(value, F.lit(None).cast("double"))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", column(value) - F.pmod(value, F.lit(divisor)), F.lit(divisor)
    )
