"""Build shingle sets and partition them into cells so that no Jaccard match spans two cells.

A single R-tree over the corpus would pair nearly every task with every other. Prefix filtering
avoids this: two sets that meet the threshold share a shingle among the rarest of each (Chaudhuri,
Ganti and Kaushik 2006). Sets connected by such shingles form a cell; a set is in at most one cell.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hertzline.llm.batches import (
    offsets_from_counts,
    hash_ngrams,
    row_sums,
    split_text_batches,
)
from hertzline.llm.frames import select_id_and_text, prefilter_by_keys
from hertzline.operators.components import connected_components
from hertzline.operators.joins import join_lookup
from hertzline.session import spread

# The first pass samples this multiple of the fraction of shingles that matching sets can differ in.
_SCREENING_FACTOR = Fraction(5, 3)
_SHINGLE_SET_SCHEMA = (
    "doc_id long, row_key long, key long, size long, shingles array<long>"
)


@dataclass(frozen=True)
class JoinSettings:
    """Matching and partitioning settings for the similarity join.

    ``groups`` is the number of R-tree dimensions. ``lot_weight`` is the approximate maximum number
    of shingles that a task holds at once. Neither affects the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    groups: int = 128
    lot_weight: int = 600_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as an integer ratio, so pairs exactly at the threshold always match."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size must share with a match."""
        numerator, denominator = self.fraction.as_integer_ratio()
        return F.call_function(
            "div", size * numerator + denominator - 1, F.lit(denominator)
        )


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish rows even when ids are null or duplicated."""
    return F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def assign_cells(
    docs: DataFrame,
    settings: JoinSettings,
    materialise: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their set's ``key`` and ``size``, and the distinct candidate sets.

    Candidates have the columns ``key``, ``size``, ``shingles`` and ``cell``. ``materialise``
    writes intermediate tables.
    """
    texts = select_id_and_text(docs).withColumn("row_key", row_key())
    sample_rate = min(_SCREENING_FACTOR * (1 - settings.fraction), 1)
    sketches = materialise(
        shingle_sets(spread(texts), settings.shingle_words, sample_rate)
    )
    keys = materialise(_prefilter_sets(sketches, settings))
    candidates = (
        prefilter_by_keys(texts, keys).join(keys, "row_key", "left_semi").distinct()
    )
    sets = materialise(
        shingle_sets(candidates, settings.shingle_words).select(
            "key", "size", "shingles"
        )
    )

    prefixes = materialise(_prefix_shingles(sets, settings))
    hubs = prefixes.groupBy("shingle").agg(F.min("key").alias("a"))
    edges = join_lookup(prefixes, hubs, ["shingle"], "inner").select(
        "a", F.col("key").alias("b")
    )
    cells = connected_components(edges).select(
        F.col("vertex").alias("key"), F.col("component").alias("cell")
    )
    return sketches.drop("shingles"), materialise(sets.join(cells, "key"))


def shingle_sets(
    texts: DataFrame, words: int, sample_rate: Fraction = Fraction(1)
) -> DataFrame:
    """Compute the ``key``, ``size`` and hash-sampled ``shingles`` of each row's shingle set."""
    max_hash = max(int(sample_rate * 2**64) - 1, 0)
    return texts.mapInArrow(
        partial(_shingle_sets, words=words, highest=max_hash), _SHINGLE_SET_SCHEMA
    )


def _shingle_sets(
    batches: Iterator[pa.RecordBatch], words: int, highest: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        shingles, offsets = hash_ngrams(batch["text"], words)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct = np.ones(len(shingles), bool)
        distinct[1:] = shingles[1:] != shingles[:-1]
        distinct[offsets[offsets < len(shingles)]] = True
        sampled = distinct & (shingles <= np.uint64(highest))
        out_offsets = pa.array(
            offsets_from_counts(row_sums(sampled, offsets)), pa.int32()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "key": row_sums(shingles * distinct, offsets).view(np.int64),
                "size": row_sums(distinct, offsets),
                "shingles": pa.ListArray.from_arrays(
                    out_offsets, shingles[sampled].view(np.int64)
                ),
            }
        )


def _prefilter_sets(sketches: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one ``row_key`` per set, pruning sets with too many exclusive shingles to match.

    All sets sample the same hash range, so a shingle found in only one sketch is in no other set.
    This rules out most of a corpus before any full set is shuffled.
    """
    exclusive_counts = (
        sketches.select("key", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("key").alias("key"), F.max("key").alias("last_key"))
        .filter(F.col("key") == F.col("last_key"))
        .groupBy("key")
        .count()
    )
    size = F.col("size")
    return (
        sketches.filter(size > 0)
        .groupBy("key")
        .agg(F.min("row_key").alias("row_key"), F.max(size).alias("size"))
        .join(exclusive_counts, "key", "left")
        .filter(size - F.coalesce("count", F.lit(0)) >= settings.least_overlap(size))
        .select("row_key")
    )


def _prefix_shingles(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return each set's shared shingles, excluding the ``least_overlap - 1`` most frequent."""
    postings = sets.select("key", "size", F.explode("shingles").alias("shingle"))
    shared_counts = postings.groupBy("shingle").count().filter(F.col("count") > 1)
    frequency_window = Window.partitionBy("key").orderBy(F.desc("count"), "shingle")
    return (
        join_lookup(postings, shared_counts, ["shingle"], "inner")
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter(F.col("rank") >= settings.least_overlap(F.col("size")))
        .select("key", "shingle")
    )
