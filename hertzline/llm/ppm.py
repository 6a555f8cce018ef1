"""Prediction by partial matching over bytes (Cleary and Witten 1984; method C of Moffat 1990).

A *gram* of order k is k context bytes plus the next byte, encoded as a little-endian integer.
Shifting it right by one byte gives the gram of order k - 1.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hertzline.llm.batches import (
    offsets_from_counts,
    byte_lengths,
    uint64_windows,
    slice_by_size,
    utf8_buffers,
)

MAX_ORDER = 6
WINDOW_BYTES = 1 << 20


def byte_grams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the gram ending at each byte, in windows of (rows, gram count per row, grams).

    Texts are left-padded with spaces to provide initial context. Long texts span several windows.
    """
    padding = pa.scalar(" " * order, texts.type)
    separator = pa.scalar("", texts.type)
    for row_slice in slice_by_size(byte_lengths(texts) + order, WINDOW_BYTES):
        data, bounds = utf8_buffers(
            pc.binary_join_element_wise(
                padding, texts[row_slice].fill_null(""), separator
            )
        )
        packed_bytes, spans = uint64_windows(data).view("<i8"), [
            bounds[:-1],
            bounds[1:] - order,
        ]
        for window_start in range(0, len(data), 2 * WINDOW_BYTES):
            starts, ends = np.clip(spans, window_start, window_start + 2 * WINDOW_BYTES)
            if len(rows := np.flatnonzero(ends > starts)):
                grams = np.concatenate(
                    [packed_bytes[starts[row] : ends[row]] for row in rows]
                )
                grams &= _low_bytes_mask(order + 1)
                yield rows + row_slice.start, (ends - starts)[rows], grams


def code_lengths(
    trees: Sequence["ContextTree"], texts: pa.Array, order: int
) -> np.ndarray:
    """Return the code length in bits of each text (rows) under each context tree (columns)."""
    bits = np.zeros((len(texts), len(trees)))
    for rows, counts, grams in byte_grams(texts, order):
        encoded = pa.array(grams).dictionary_encode()
        distinct, inverse = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        indices = encoded.indices.to_numpy().astype(np.intp)
        row_starts = offsets_from_counts(counts)[:-1]
        for column, tree in enumerate(trees):
            bits[rows, column] += np.add.reduceat(
                tree.bits(distinct)[inverse][indices], row_starts
            )
    return bits


class GramCounts(NamedTuple):
    """Gram counts for one order, with each context's total and branch count before pruning."""

    grams: np.ndarray
    counts: np.ndarray
    totals: np.ndarray
    branches: np.ndarray


class ContextTree:
    """A static PPM model of one language, with one level per order starting at the empty context.

    ``levels`` contains the grams of each order and their counts, and must include every suffix of
    each gram. The counts of pruned grams are added to their context's escape weight.
    """

    def __init__(self, levels: Sequence[GramCounts]):
        self._order = len(levels) - 1
        self._levels: list[_Level] = []
        for order, gram_counts in enumerate(levels):
            if len(gram_counts.grams):
                self._levels.append(_Level(order, gram_counts, *self._levels[-1:]))

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Return the exact code length of the last byte of each highest-order gram.

        Coding starts in the longest known context. If the byte is unseen there, an escape is coded,
        weighted by the number of distinct candidate bytes. Those bytes are then excluded from the
        shorter contexts. After the empty context, all remaining bytes are equally likely.
        """
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded_symbols = excluded_weight = 0
        for level in reversed(self._levels):
            gram = grams[pending] >> 8 * (self._order - level.order)
            node, has_context = _search_sorted(
                level.contexts, gram & _low_bytes_mask(level.order)
            )
            leaf, has_gram = _search_sorted(level.grams, gram)
            escape_weight = has_context * (level.branches[node] - excluded_symbols)
            weight = np.where(
                has_gram,
                level.counts[leaf],
                escape_weight + has_context * level.left_out[node],
            )
            total_weight = (
                has_context * (level.totals[node] - excluded_weight) + escape_weight
            )
            bits[pending] += np.log2(
                np.maximum(total_weight, 1) / np.maximum(weight, 1)
            )
            pending = pending[~has_gram]
            excluded_symbols = (has_context * level.kept_branches[node])[~has_gram]
            excluded_weight = (has_context * level.totals_in_parent[node])[~has_gram]
        bits[pending] += np.log2(256 - excluded_symbols)
        return bits


class _Level:
    """The contexts of one order, with precomputed exclusion totals for escapes."""

    def __init__(
        self, order: int, gram_counts: GramCounts, parent: "_Level | None" = None
    ):
        sort_indices = np.argsort(gram_counts.grams)
        self.order = order
        self.grams, self.counts, totals, branches = (
            column[sort_indices] for column in gram_counts
        )
        self.contexts, first, node = np.unique(
            self.grams & _low_bytes_mask(order), return_index=True, return_inverse=True
        )
        self.totals = totals[first]
        self.branches = branches[first].astype(np.int32)
        self.kept_branches = np.bincount(node).astype(np.int32)
        self.left_out = self.totals - np.bincount(node, self.counts)
        parent_counts = (
            parent.counts[_search_sorted(parent.grams, self.grams >> 8)[0]]
            if parent
            else None
        )
        self.totals_in_parent = np.bincount(node, parent_counts)


def _search_sorted(
    sorted_values: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return indices, sorted_values[indices] == wanted


def _low_bytes_mask(count: int) -> int:
    return (1 << 8 * count) - 1
