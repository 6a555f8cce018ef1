"""Pack documents into training sequences by minimum bin slack (Gupta and Ho 1999).

Pieces of equal length are interchangeable, so the plan is built from a histogram of piece lengths,
whose size is bounded by the sequence capacity regardless of corpus size. Spark then ranks the
pieces within each length, and each piece's rank determines its position in the plan.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hertzline.llm import frames
from hertzline.llm.batches import (
    binary_array,
    offsets_from_counts,
    ranges,
    split_text_batches,
)
from hertzline.llm.tokens import ID_TYPE, TEXT_BYTES_AT_ONCE, Encoder
from hertzline.session import materialize, spread

_RUN_FIELDS = ("first_rank", "first_sequence", "repeats", "first_offset")


class PackingPattern(NamedTuple):
    """The piece counts by length for one sequence, and the number of sequences that use them."""

    pieces: dict[int, int]
    repeats: int


def tokenize_and_split(
    docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Each piece has a ``doc_id``, a ``start`` and ``length`` within the document's ``doc_tokens``,
    its token ``ids`` and their ``ids_crc32``. A null or empty text yields one piece containing only
    ``end_id``. Rows with null or duplicate ids are processed like any others.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenize_batches = partial(
        _tokenize_and_split_batches,
        tokenizer_json=tokenizer_json,
        end_id=end_id,
        capacity=capacity,
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    pieces = spread(frames.select_id_and_text(docs)).mapInArrow(
        tokenize_batches, schema
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _tokenize_and_split_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in split_text_batches(batches, TEXT_BYTES_AT_ONCE):
        encoder = encoder or Encoder(tokenizer_json, end_id)
        ids, offsets = encoder.encode(batch["text"])
        token_counts = np.diff(offsets)
        piece_counts = (token_counts + capacity - 1) // capacity
        row_indices = np.repeat(np.arange(len(batch)), piece_counts)
        start = capacity * ranges(np.zeros_like(piece_counts), piece_counts)
        length = np.minimum(token_counts[row_indices] - start, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "start": start,
                "length": length,
                "doc_tokens": token_counts[row_indices],
                "ids": binary_array(ids, offsets_from_counts(length)),
            }
        )


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Assign each piece from ``tokenize_and_split`` a ``sequence_id`` and an ``offset`` within it.

    Sequences are numbered from 0 and filled from offset 0, both without gaps. Placement of
    equal-length pieces is deterministic for a seed, regardless of input partitioning. Duplicate
    pieces each get their own position. Drop ``ids`` beforehand if only the layout is needed.
    """
    spark = pieces.sparkSession
    sort_hash = F.xxhash64(F.lit(seed), "doc_id", "start", "ids_crc32")
    rows = frames.with_row_struct(
        pieces, ["sequence_id", "offset"], length=F.col("length"), draw=sort_hash
    )
    rows = materialize(rows, "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )

    placements = _build_placement_table(spark, counts, plan_sequences(counts, capacity))
    chunked = frames.with_hash_chunks(
        rows.join(F.broadcast(placements.select("length", "chunks")), "length"),
        F.col("chunks"),
    )
    ranked = frames.with_prefix_sum(chunked, "length", F.lit(1))
    run_number = frames.count_at_most(
        F.col("first_rank"), F.col("before"), max(counts.values(), default=0)
    )
    first_rank, first_sequence, repeats, first_offset = (
        F.col(name)[F.col("run")] for name in _RUN_FIELDS
    )
    # Adjacent ranks may be duplicates, so distribute them round-robin across sequences.
    rank_in_run = F.col("before") - first_rank
    slot_index = F.call_function("div", rank_in_run, repeats)
    return (
        ranked.join(F.broadcast(placements.drop("chunks")), "length")
        .withColumn("run", run_number - 1)
        .select(
            "row.*",
            (first_sequence + rank_in_run % repeats).alias("sequence_id"),
            (first_offset + slot_index * F.col("length")).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence: padded ``ids``, unpadded length (``tokens``) and ``pieces``.

    The pieces' offsets and lengths can be used to mask attention across document boundaries.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "doc_id", "start", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("tokens"), sorted_pieces.alias("pieces"))
        .withColumn(
            "ids", F.rpad(concatenated_ids, capacity * ID_TYPE.itemsize, padding)
        )
        .withColumn(
            "pieces", F.transform("pieces", lambda piece: piece.dropFields("ids"))
        )
    )


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that exactly cover the given piece counts by length.

    Each pattern starts with the longest remaining piece, since long pieces are the hardest to place
    later, and is filled to minimize slack. It repeats as many times as the remaining pieces allow.
    """
    remaining = {
        length: counts[length]
        for length in sorted(counts, reverse=True)
        if counts[length]
    }
    patterns = []
    while remaining:
        longest = next(iter(remaining))
        pieces = solve_subset_sum(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        pieces[longest] += 1
        repeats = min(remaining[length] // count for length, count in pieces.items())
        for length, count in pieces.items():
            remaining[length] -= repeats * count
            if not remaining[length]:
                del remaining[length]
        patterns.append(
            PackingPattern(dict(sorted(pieces.items(), reverse=True)), repeats)
        )
    return patterns


def solve_subset_sum(counts: Mapping[int, int], max_sum: int) -> Counter[int]:
    """Select pieces with the largest total length up to ``max_sum``, preferring earlier lengths.

    Uses bitset dynamic programming, where bit n is set if a sum of n is reachable. Each length's
    count is binary-split into groups of 1, 2, 4 and so on, which can combine to any smaller count.
    """
    reachable, mask, steps = 1, (2 << max_sum) - 1, []
    for length, count in counts.items():
        available = min(count, max_sum // length)
        group_size = 1
        while available:
            steps.append((reachable, length, group_size))
            reachable |= reachable << length * group_size & mask
            available -= group_size
            group_size = min(2 * group_size, available)
        if reachable >> max_sum:
            break
    selected = Counter()
    remaining_sum = reachable.bit_length() - 1
    for prev_reachable, length, group_size in reversed(steps):
        if not prev_reachable >> remaining_sum & 1:
            selected[length] += group_size
            remaining_sum -= length * group_size
    return selected


def _build_placement_table(
    spark: SparkSession, counts: Mapping[int, int], patterns: list[PackingPattern]
) -> DataFrame:
    """Build one row per length with each pattern's rank range and a share of the ``chunks``."""
    runs = defaultdict(list)
    next_rank = Counter()
    next_sequence_id = 0
    for pieces, repeats in patterns:
        offset = 0
        for length, count in pieces.items():
            runs[length].append((next_rank[length], next_sequence_id, repeats, offset))
            next_rank[length] += count * repeats
            offset += count * length
        next_sequence_id += repeats
    pieces_per_chunk = sum(counts.values()) / frames.chunk_count(spark)
    rows = [
        {"length": length, "chunks": math.ceil(counts[length] / pieces_per_chunk)}
        | dict(zip(_RUN_FIELDS, zip(*length_runs)))
        for length, length_runs in runs.items()
    ]
    fields = dict.fromkeys(["length", "chunks"], pa.int64())
    schema = pa.schema(fields | dict.fromkeys(_RUN_FIELDS, pa.list_(pa.int64())))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))
