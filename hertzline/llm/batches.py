"""Vectorised operations on a task's Arrow batches: byte buffers, tokenisation and hashing.

Values from many rows are stored in one flat array. Its *offsets* give the start index of each
row, followed by the array's length.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use about 40 times the memory of the text, so batches are split to this size.
SLICE_BYTES = 1 << 20

_ODD_CONSTANT = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordSpans(NamedTuple):
    """Byte ranges of all words in a batch, with per-text word offsets in ``bounds``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def offsets_from_counts(counts: np.ndarray) -> np.ndarray:
    """Convert per-row value counts to row offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = offsets_from_counts(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row. Empty rows sum to 0."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into contiguous slices that exceed the size limit by at most one row."""
    starts = np.flatnonzero(
        np.diff(offsets_from_counts(sizes)[:-1] // limit, prepend=-1)
    )
    return (slice(*pair) for pair in pairwise([*starts.tolist(), len(sizes)]))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to bound the byte size of their ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_size(byte_lengths(batch["text"]), limit):
            yield batch[row_slice]


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a flat byte array and its row offsets."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row's values into a single Arrow binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection whose output bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def find_words(
    data: np.ndarray, offsets: np.ndarray, splits: np.ndarray | None = None
) -> WordSpans:
    """Tokenise on ASCII whitespace and at any byte positions given in ``splits``."""
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    before, after = in_word[:-1], in_word[1:]
    is_boundary = before != after
    is_boundary[offsets] = True
    if splits is not None:
        is_boundary[splits] = True
    starts = np.flatnonzero(is_boundary & after)
    return WordSpans(
        starts, np.flatnonzero(is_boundary & before), np.searchsorted(starts, offsets)
    )


def hash_words(texts: pa.Array) -> tuple[WordSpans, np.ndarray]:
    """Return the word spans and a 64-bit hash of each word, ignoring ASCII case."""
    data, offsets = utf8_buffers(texts)
    words = find_words(data, offsets)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    chunks = uint64_windows(data | (is_upper.view(np.uint8) << 5))

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        content = chunks[positions] & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
        return splitmix64_mix(
            content + remaining_bytes.astype(np.uint64) * _ODD_CONSTANT
        )

    lengths = words.ends - words.starts
    hashes = hash_chunks(words.starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra)
    pos = 8 * ranges(np.ones_like(long_words), n_extra)
    extra_hashes = hash_chunks(words.starts[word_idx] + pos, lengths[word_idx] - pos)
    hashes[long_words] += row_sums(extra_hashes, offsets_from_counts(n_extra))
    return words, hashes


def hash_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all word n-grams in text order, and their row offsets.

    A text with fewer than ``n`` words yields one n-gram of all its words, or none if it has none.
    """
    return ngrams_from_word_hashes(*hash_words(texts), n)


def ngrams_from_word_hashes(
    words: WordSpans, hashes: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the result of ``hash_ngrams`` from precomputed word hashes."""
    padded = np.insert(hashes, np.repeat(words.bounds[1:], n - 1), 0)
    ngrams = np.zeros(max(len(padded) - n + 1, 0), np.uint64)
    for i in range(n):
        ngrams *= _ODD_CONSTANT
        ngrams += padded[i : i + len(ngrams)]
    n_words = np.diff(words.bounds)
    counts = np.maximum(n_words - n + 1, np.minimum(n_words, 1))
    starts = words.bounds[:-1] + (n - 1) * np.arange(len(n_words))
    return splitmix64_mix(ngrams[ranges(starts, counts)]), offsets_from_counts(counts)
