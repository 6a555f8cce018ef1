"""Joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hertzline.functions.columns import all_of


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution broadcasts the lookup table if it is small at runtime, and otherwise
    splits skewed partitions. Splitting requires both sides to come directly from a shuffle, which
    is not the case if the table was just aggregated by the join keys. The null-safe condition has
    different partitioning expressions from that aggregate, so skew join optimization still applies.
    """
    aliases = {key: f"_key_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    )
    return df.join(lookup.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
