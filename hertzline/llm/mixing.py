"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated in a seeded order, repeated per epoch, and split into
blocks. Blocks are apportioned to sources by highest quotient, shard by shard, so every shard has
an integer quota per source and follows the target weights. Each source then contributes its
allocated number of blocks in that order, and a seeded permutation assigns them to shards.
"""

import heapq
import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hertzline.llm import frames
from hertzline.session import materialize

Weights = Mapping[str | None, float]

# The block size is chosen so that every source's target spans at least this many blocks.
_MIN_BLOCKS_PER_SOURCE = 500

_QUOTA_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "block_words": pa.int64(),
        "blocks": pa.int64(),
        "blocks_to_shard_end": pa.list_(pa.int64()),
        "stride": pa.int64(),
        "rotation": pa.int64(),
    }
)


@dataclass(frozen=True)
class MixSettings:
    """Size and sharding settings for the mix.

    The mix has ``share`` times the corpus word count and uses each source at most ``max_epochs``
    times. Quotas are planned on the driver and broadcast, so exceeding ``max_sources`` is an error.
    """

    share: float = 1.0
    max_epochs: int = 3
    shards: int = 40
    max_block_words: int = 2048
    seed: int = 0
    max_sources: int = 100_000


def cyclic_weights(
    docs: DataFrame, weights: Sequence[float], settings: MixSettings = MixSettings()
) -> Weights:
    """Assign the weights round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    names = [name for [name] in _collect_source_rows(sources, settings.max_sources)]
    return dict(zip(sorted(names, key=_nulls_last_key), cycle(weights)))


def plan_mix(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Add columns describing how much of each document is sampled into the mix.

    ``size`` is the document's word count, ``source_size`` and ``target`` describe its source, and
    ``taken`` counts its words in the sampled blocks, including repeats. ``taken`` is a multiple of
    ``size`` for all but one document per source; ``copies`` is their ratio, rounded to nearest.

    Null is treated as a regular source, and sources without a weight are not sampled. Null or empty
    texts have no words and are never sampled. Duplicate rows and rows with null ids count as
    separate documents. The result is deterministic for a seed, regardless of input partitioning.
    """
    stat_cols = ["size", "source_size", "target"]
    with_offsets, _ = _compute_offsets_and_quotas(
        docs, weights, settings, [*stat_cols, "taken", "copies"]
    )
    # Unpack the row struct immediately, or Spark will not prune unused text from the shuffle.
    planned = with_offsets.select(
        "row.*", *stat_cols, _sampled_word_count().alias("taken")
    )
    return planned.withColumn("copies", _copy_count(F.col("taken")))


def mix_documents(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the mix as whole documents, repeating each row ``copies`` times (see ``plan_mix``)."""
    with_offsets, _ = _compute_offsets_and_quotas(docs, weights, settings, [])
    repeats = F.explode(F.array_repeat(F.lit(0), _copy_count(_sampled_word_count())))
    return with_offsets.select("row", repeats).select("row.*")


def mix_blocks(
    docs: DataFrame, weights: Weights, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the mix as fixed-size blocks, one row per document segment in a source's ``block``.

    A segment starts at ``first_word`` in its document, has length ``words``, and is placed at
    ``offset`` in the block. Each block is assigned to a ``shard``.
    """
    with_offsets, quotas = _compute_offsets_and_quotas(docs, weights, settings, [])
    block_size = F.col("block_words")
    start = F.col("start")
    end = F.col("end")
    segment_start = F.greatest(start, F.col("block") * block_size)
    permuted = F.col("block").cast("decimal(19)") * F.col("stride") + F.col("rotation")
    permuted_index = (permuted % F.col("blocks")).cast("long")
    shard = frames.count_at_most(
        F.col("blocks_to_shard_end"), permuted_index, settings.shards
    )
    return (
        with_offsets.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(settings.max_epochs - 1)))
        )
        .withColumn("start", F.col("epoch") * F.col("source_size") + F.col("before"))
        .withColumn("end", F.least(start + F.col("size"), F.col("blocks") * block_size))
        .filter(start < end)
        .withColumn(
            "block",
            F.explode(F.sequence(_div(start, block_size), _div(end - 1, block_size))),
        )
        .join(
            F.broadcast(
                quotas.select("key", "blocks_to_shard_end", "stride", "rotation")
            ),
            "key",
        )
        .select(
            shard.alias("shard"),
            "key.source",
            "block",
            (segment_start % block_size).alias("offset"),
            "row.doc_id",
            (segment_start - start).alias("first_word"),
            (F.least(end, (F.col("block") + 1) * block_size) - segment_start).alias(
                "words"
            ),
        )
    )


def capped_targets(
    total: Fraction, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate a total in proportion to the weights, redistributing any excess over the caps."""
    targets = [Fraction(0)] * len(caps)
    remaining_weight = sum(weights)
    nonzero_indices = (i for i, weight in enumerate(weights) if weight)
    for i in sorted(nonzero_indices, key=lambda i: caps[i] / weights[i]):
        targets[i] = min(total * weights[i] / remaining_weight, Fraction(caps[i]))
        total = total - targets[i]
        remaining_weight = remaining_weight - weights[i]
    return targets


def sainte_lague(
    total: int, weights: Sequence[Fraction], caps: Sequence[int]
) -> list[int]:
    """Apportion ``total`` units by the Sainte-Laguë method, subject to caps.

    Each unit goes to the entry below its cap with the highest weight / (2 * allocated + 1). Ties go
    to the lower index. All but the last few units are allocated in bulk, using a divisor guaranteed
    to under-allocate, so the running time does not depend on ``total``.
    """
    initial_targets = capped_targets(
        max(total - Fraction(len(weights), 2), Fraction(0)), weights, caps
    )
    allocated = [math.floor(target + Fraction(1, 2)) for target in initial_targets]
    heap = []

    def push_if_eligible(i: int) -> None:
        if weights[i] and allocated[i] < caps[i]:
            heapq.heappush(heap, (-weights[i] / (2 * allocated[i] + 1), i))

    for i in range(len(weights)):
        push_if_eligible(i)
    for _ in range(total - sum(allocated)):
        if not heap:
            break
        _, i = heapq.heappop(heap)
        allocated[i] += 1
        push_if_eligible(i)
    return allocated


def source_quotas(
    sizes: Mapping[str | None, int], weights: Weights, settings: MixSettings
) -> pa.Table:
    """Return each source's target word count and cumulative block quota at each shard's end."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    sources = sorted(sizes, key=_nulls_last_key)
    caps = [settings.max_epochs * sizes[source] for source in sources]
    target_words = Fraction(settings.share) * sum(sizes.values())
    targets = capped_targets(
        target_words, [Fraction(weights.get(source, 0)) for source in sources], caps
    )
    block_size_limit = min(filter(None, targets), default=0) // _MIN_BLOCKS_PER_SOURCE
    block_size = max(min(block_size_limit, settings.max_block_words), 1)
    total_blocks = round(sum(targets) / block_size)
    block_caps = [cap // block_size for cap in caps]
    # Allocations never shrink as the total grows, so shard quotas are successive differences.
    shard_ends = (
        total_blocks * shard // settings.shards
        for shard in range(1, settings.shards + 1)
    )
    cumulative_quotas = zip(
        *(sainte_lague(shard_end, targets, block_caps) for shard_end in shard_ends)
    )
    rows = []
    for source, target, cumulative_blocks in zip(sources, targets, cumulative_quotas):
        rng, n_blocks = random.Random(repr((settings.seed, source))), max(
            cumulative_blocks[-1], 1
        )
        stride = next(
            n for n in count(rng.randrange(n_blocks)) if math.gcd(n, n_blocks) == 1
        )
        row = (
            source,
            sizes[source],
            float(target),
            block_size,
            cumulative_blocks[-1],
            cumulative_blocks,
            stride,
        )
        rows.append(dict(zip(_QUOTA_SCHEMA.names, [*row, rng.randrange(n_blocks)])))
    return pa.Table.from_pylist(rows, _QUOTA_SCHEMA)


def _compute_offsets_and_quotas(
    docs: DataFrame,
    weights: Weights,
    settings: MixSettings,
    replaced_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Return rows with word offsets (``before``) in their source's seeded order, and the quotas."""
    spark = docs.sparkSession
    # Wrap the source in a struct to make the join key null-safe.
    key = F.struct(F.col("source").cast("string").alias("source"))
    rows = frames.with_row_struct(
        docs,
        replaced_cols,
        key=key,
        size=F.coalesce(F.regexp_count("text", F.lit(frames.WORD)), F.lit(0)).cast(
            "long"
        ),
        draw=F.xxhash64(F.lit(settings.seed), "doc_id", "text"),
    )
    rows = frames.with_hash_chunks(rows, frames.chunk_count(spark))
    totals = materialize(
        frames.chunk_totals(rows, "key", F.col("size")), "source-chunks"
    )
    sizes = dict(
        _collect_source_rows(
            totals.groupBy("key.source").sum("total"), settings.max_sources
        )
    )
    quotas = spark.createDataFrame(source_quotas(sizes, weights, settings)).withColumn(
        "key", key
    )
    quota_lookup = quotas.select(
        "key", "source_size", "target", "block_words", "blocks"
    )
    with_offsets = frames.with_prefix_sum(rows, "key", F.col("size"), totals)
    return with_offsets.join(F.broadcast(quota_lookup), "key"), quotas


def _sampled_word_count() -> Column:
    quota_words = F.col("blocks") * F.col("block_words")
    epoch_size = F.greatest("source_size", F.lit(1))
    partial_epoch_words = F.least(
        F.greatest(quota_words % epoch_size - F.col("before"), F.lit(0)), "size"
    )
    return _div(quota_words, epoch_size) * F.col("size") + partial_epoch_words


def _copy_count(sampled_words: Column) -> Column:
    return _div(
        2 * sampled_words + F.col("size"), F.greatest(2 * F.col("size"), F.lit(1))
    ).cast("int")


def _collect_source_rows(sources: DataFrame, max_sources: int) -> list[tuple]:
    rows = sources.limit(max_sources + 1).toArrow().to_pylist()
    if len(rows) > max_sources:
        raise ValueError(f"there are more than max_sources = {max_sources} sources")
    return [tuple(row.values()) for row in rows]


def _nulls_last_key(source: str | None) -> tuple[bool, str]:
    return source is None, source or ""


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
