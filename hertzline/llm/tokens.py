"""Turning the texts of a task into token ids with the tokenizers library.

Wherever a DataFrame holds ids, they are one binary value of little-endian unsigned 32-bit integers.
"""

import json
import os
import string
from collections.abc import Iterable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from hertzline.llm.batches import (
    binary_array,
    offsets_from_counts,
    find_words,
    ranges,
    utf8_buffers,
)

ID_TYPE = np.dtype("<u4")
TEXT_BYTES_AT_ONCE = 1 << 21
WORDS_REMEMBERED = 500_000

# A tokenizer with these steps gives a word the same ids whatever stands around it.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRETOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# These letters never compose with each other, so such steps treat them one by one.
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The JSON that defines a tokenizer, from a local folder that defaults to ``$TOKENIZER_DIR``.

    Operators take this text and send it with their tasks, so executors need no such file.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


class Encoder:
    """Encodes whole texts without special tokens, and ends each with ``end_id``.

    Most words of a corpus repeat. If the tokenizer works word by word, each distinct word is
    therefore encoded once and remembered, which gives the same ids several times faster.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _works_wordwise(self._tokenizer)
        if self._wordwise:
            self._spelling = {
                ord(letter): self._spell(letter) for letter in _LATIN_LETTERS
            }
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and their bounds. A null text has only the end id."""
        if self._wordwise:
            ids, bounds = self._encode_wordwise(texts)
        else:
            ids, bounds = _flatten(
                map(self._encode_text, texts.fill_null("").to_pylist())
            )
        return np.insert(ids, bounds[1:], self._end_id), bounds + np.arange(len(bounds))

    def _encode_wordwise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = utf8_buffers(texts)
        words = find_words(data, text_bounds, _find_punctuation_splits(data))
        lengths = words.ends - words.starts
        letters = data[ranges(words.starts, lengths)]
        known = self._remember(binary_array(letters, offsets_from_counts(lengths)))
        counts = np.diff(self._id_bounds)[known]
        return (
            self._ids[ranges(self._id_bounds[known], counts)],
            offsets_from_counts(counts)[words.bounds],
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """The number of each word among those remembered, after encoding the new ones."""
        if (
            len(self._words) > WORDS_REMEMBERED
            or len(self._ids) > 16 * WORDS_REMEMBERED
        ):
            self._forget()
        old = len(self._words)
        numbered = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = numbered.dictionary
        new = self._words[old:].cast(pa.string()).to_numpy(zero_copy_only=False)
        ids, bounds = _flatten(map(self._encode_word, new))
        self._id_bounds = np.concatenate([self._id_bounds, len(self._ids) + bounds[1:]])
        self._ids = np.concatenate([self._ids, ids])
        return numbered.indices.to_numpy()[old:].astype(np.intp)

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids, self._id_bounds = _flatten([])

    def _encode_word(self, word: str) -> list[int]:
        if word.strip(_LATIN_LETTERS):
            return self._encode_text(word)
        tokens = self._tokenizer.model.tokenize(word.translate(self._spelling))
        return [token.id for token in tokens]

    def _encode_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _spell(self, letter: str) -> str:
        """A letter as the tokenizer's own steps hand it to its model."""
        normal = self._tokenizer.normalizer.normalize_str(letter)
        [(spelled, _)] = self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        return spelled


def _works_wordwise(tokenizer: Tokenizer) -> bool:
    def steps(part: object, name: str) -> list[dict] | None:
        return None if part is None else json.loads(part.__getstate__()).get(name)

    def bracketed_letters(token: str) -> bool:
        return token.startswith("<") and token.strip("</|>").isalpha()

    return (
        steps(tokenizer.normalizer, "normalizers") == _WORDWISE_NORMALIZERS
        and steps(tokenizer.pre_tokenizer, "pretokenizers") == _WORDWISE_PRETOKENIZERS
        and all(
            bracketed_letters(t.content)
            for t in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_punctuation_splits(data: np.ndarray) -> np.ndarray:
    """Where a full stop or comma follows an ASCII letter. The tokenizer splits there too."""
    stops = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    folded = data[stops - 1] | 0x20
    return stops[(folded >= ord("a")) & (folded <= ord("z"))]


def _flatten(rows: Iterable[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    rows = list(rows)
    bounds = offsets_from_counts(np.fromiter(map(len, rows), np.int64, len(rows)))
    return np.fromiter(chain.from_iterable(rows), ID_TYPE, bounds[-1]), bounds
