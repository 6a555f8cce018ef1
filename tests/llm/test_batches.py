"""Test word splitting, hashing and tokenization of Arrow batches against plain Python."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hertzline.llm import tokens
from hertzline.llm.batches import hash_ngrams, slice_by_size
from hertzline.llm.queries import TOKENIZER_FILE
from tests.llm.corpus import generate_text, token_ids

TEXT_FRAGMENTS = [
    *("a", "A", "é", "É", "ß", "İ", "Σ", "J", "̌", "é", "×", "漢", "😀", "1", "\x00"),
    *(" ", "\n", "\x0b", "\x1c", "\x85", " ", ".", ",", "'s", "'LL", "'", "abcdefgh"),
    *("<|endoftext|>", "<|ENDOFTEXT|>"),
]
TEXTS = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, n):
    hashes, offsets = hash_ngrams(pa.array(["sliced off", *texts], pa.string())[1:], n)
    ngrams = []
    for text, count in zip(texts, np.diff(offsets), strict=True):
        words = (text or "").encode().lower().split()
        text_ngrams = [
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))
        ]
        assert count == (len(text_ngrams) if words else 0)
        ngrams.extend(text_ngrams[:count])
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_slices_cover_all_rows_and_exceed_limit_by_at_most_one_row():
    sizes = np.array([0, 3, 3, 50, 0, 1, 9, 9])
    assert list(slice_by_size(sizes, 10)) == [slice(0, 4), slice(4, 7), slice(7, 8)]
    assert list(slice_by_size(sizes[:0])) == []


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    encoder = tokens.Encoder(tokens.read_tokenizer(name), end_id=7)

    @given(TEXTS)
    @settings(deadline=None, database=None, max_examples=200)
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [ids[start:end].tolist() for start, end in pairwise(offsets)]
        assert actual == [token_ids(text, 7, name) for text in texts]

    assert_matches_reference()


def test_encoder_is_correct_after_word_cache_eviction(tokenizer_json, monkeypatch):
    monkeypatch.setattr(tokens, "WORDS_REMEMBERED", 50)
    encoder = tokens.Encoder(tokenizer_json, end_id=1)
    for text in (generate_text(40, seed, "bb").title() for seed in range(6)):
        assert encoder.encode(pa.array([text]))[0].tolist() == token_ids(text, 1)
