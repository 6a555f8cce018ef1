"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hertzline.operators.sequences import cumulative_window

# In JVM regexes, whitespace is only the space and the ASCII controls from tab to carriage return.
WORD = r"\S+"

# Chunks are hash-partitioned, so each partition needs several to balance the load.
CHUNKS_PER_PARTITION = 4

MAX_BROADCAST_KEYS = 1_000_000


def chunk_count(spark: SparkSession) -> int:
    """Return the number of chunks needed to spread a table evenly across shuffle partitions."""
    return CHUNKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that tasks expect."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def with_row_struct(
    df: DataFrame, replaced_cols: Iterable[str], /, **temp_cols: Column
) -> DataFrame:
    """Pack all input columns except ``replaced_cols`` into a ``row`` struct and add ``temp_cols``.

    Nesting prevents name collisions with the temporary columns. Select ``row.*`` to unpack.
    """
    quoted_names = (
        f"`{name.replace('`', '``')}`" for name in df.drop(*replaced_cols).columns
    )
    aliased_cols = (value.alias(name) for name, value in temp_cols.items())
    return df.select(F.struct(*quoted_names).alias("row"), *aliased_cols)


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop unmatched rows before a join on a single long column to avoid shuffling them.

    Uses a broadcast semi join. If there are too many keys to broadcast, all rows are returned.
    """
    if keys.count() > MAX_BROADCAST_KEYS:
        return df
    return df.join(F.broadcast(keys), keys.columns, "left_semi")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate a value once, even if the body uses it for every element of an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def long_array(values: Iterable[int]) -> Column:
    """Build a constant array of longs, sent to the JVM in one call instead of one per element."""
    serialised = F.lit(" ".join(map(str, values)))
    return F.regexp_extract_all(serialised, F.lit(r"\S+"), 0).cast("array<long>")


def count_at_most(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count the elements of an ascending array that are at most ``value``, by binary search."""
    steps = F.lit(
        [1 << bit for bit in reversed(range(max(max_length, 1).bit_length()))]
    )

    def search(target: Column) -> Column:
        def advance(pos: Column, step: Column) -> Column:
            return F.when(
                F.get(sorted_array, pos + step - 1) <= target, pos + step
            ).otherwise(pos)

        return F.aggregate(steps, F.lit(0), advance)

    return F.coalesce(let(value, search), F.lit(0))


def with_hash_chunks(df: DataFrame, n_chunks: Column | int) -> DataFrame:
    """Add a ``chunk`` column that buckets the 64-bit hash ``draw`` into equal-width ranges."""
    scaled_hash = F.col("draw") / 2.0**64 + 0.5
    return df.withColumn("chunk", F.coalesce(F.floor(scaled_hash * n_chunks), F.lit(0)))


def chunk_totals(df: DataFrame, key: str, amount: Column) -> DataFrame:
    """Sum ``amount`` by key and ``chunk`` into a ``total`` column."""
    return df.groupBy(key, "chunk").agg(F.sum(amount).alias("total"))


def with_prefix_sum(
    df: DataFrame, key: str, amount: Column, totals: DataFrame | None = None
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` per key, ordered by ``draw``.

    Rows are shuffled once, by key and ``chunk``, so even a skewed key is spread across all tasks.
    Only the ``chunk_totals`` are partitioned by key alone; pass them as ``totals`` if already
    computed. The key must not be null.
    """
    totals = chunk_totals(df, key, amount) if totals is None else totals
    key_window = cumulative_window(Window.partitionBy(key).orderBy("chunk"))
    chunk_offset = F.sum("total").over(key_window) - F.col("total")
    chunk_window = cumulative_window(Window.partitionBy(key, "chunk").orderBy("draw"))
    joined = df.join(
        totals.select(key, "chunk", chunk_offset.alias("before")), [key, "chunk"]
    )
    return joined.withColumn(
        "before", F.col("before") + F.sum(amount).over(chunk_window) - amount
    )
