"""Test PPM code lengths against a reference coder, and language identification on held-out text."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hertzline.llm import ppm
from hertzline.llm.language import (
    fit_language_model,
    identify_languages,
    keep_identified,
)
from hertzline.llm.queries import predicted_languages
from tests.llm.corpus import SYLLABLES, make_document, documents, generate_text
from tests.support import rows, values

NGRAM_ORDER = 3
TRAINING_DOCS = [
    make_document(n, generate_text(60, n, lang), lang)
    for n in range(10)
    for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_docs = [make_document(90, None), make_document(91, "zzzz zzzz", None)]
    return fit_language_model(
        documents(spark, TRAINING_DOCS + invalid_docs), NGRAM_ORDER
    )


def contexts(text):
    padded = b" " * NGRAM_ORDER + text.encode()
    for i in range(NGRAM_ORDER, len(padded)):
        yield [padded[i - length : i] for length in range(NGRAM_ORDER, -1, -1)], padded[
            i
        ]


def reference_bits(training_texts, text):
    context_counts = defaultdict(Counter)
    for example in training_texts:
        for backoff_contexts, byte in contexts(example):
            for context in backoff_contexts:
                context_counts[context][byte] += 1
    bits = 0
    for backoff_contexts, byte in contexts(text):
        excluded = set()
        for context in backoff_contexts:
            candidates = {
                b: count
                for b, count in context_counts[context].items()
                if b not in excluded
            }
            if candidates:
                total_weight = sum(candidates.values()) + len(candidates)
                bits += math.log2(total_weight / candidates.get(byte, len(candidates)))
            if byte in candidates:
                break
            excluded |= set(candidates)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("window", [16, ppm.WINDOW_BYTES])
def test_code_lengths_match_reference(model, monkeypatch, window):
    monkeypatch.setattr(ppm, "WINDOW_BYTES", window)
    texts = [
        "",
        "k",
        generate_text(30, 99),
        generate_text(30, 99, "bb"),
        "kati 漢\x00 schö?",
    ]
    training_sets = [
        [row["text"] for row in TRAINING_DOCS if row["lang"] == lang]
        for lang in SYLLABLES
    ]
    expected = [
        [reference_bits(examples, text) for examples in training_sets] for text in texts
    ]
    actual = ppm.code_lengths(list(model.trees.values()), pa.array(texts), NGRAM_ORDER)
    assert actual == pytest.approx(np.array(expected))


def test_pruned_tree_probabilities_sum_to_one(spark, model):
    pruned = fit_language_model(
        documents(spark, TRAINING_DOCS), NGRAM_ORDER, max_grams=450
    )
    for context in (b"   ", b"kat", b"?ka", b"xyz"):
        ngrams = int.from_bytes(context, "little") + (np.arange(256) << 8 * NGRAM_ORDER)
        full_bits, pruned_bits = (
            fitted.trees["aa"].bits(ngrams) for fitted in (model, pruned)
        )
        assert (
            np.exp2(-full_bits).sum() == pytest.approx(1) == np.exp2(-pruned_bits).sum()
        )
    ngrams = np.array([int.from_bytes(b"kati", "little")])
    assert pruned.trees["aa"].bits(ngrams) != model.trees["aa"].bits(ngrams)


def test_rare_labels_do_not_waste_ngram_budget(spark, model):
    labelled_docs = TRAINING_DOCS + [
        make_document(100 + n, "x", f"stray{n}") for n in range(40)
    ]
    distinct_ngrams = {
        (row["lang"], context, byte)
        for row in labelled_docs
        for backoff_contexts, byte in contexts(row["text"])
        for context in backoff_contexts
    }
    capped_model = fit_language_model(
        documents(spark, labelled_docs), NGRAM_ORDER, max_grams=len(distinct_ngrams)
    )
    texts = pa.array([generate_text(30, 99, lang) for lang in SYLLABLES])
    expected, actual = (
        ppm.code_lengths([fitted.trees[lang] for lang in SYLLABLES], texts, NGRAM_ORDER)
        for fitted in (model, capped_model)
    )
    assert actual == pytest.approx(expected)


def test_pruning_does_not_inflate_remaining_ngram_probabilities(spark):
    docs = documents(
        spark, ["abcd"] * 50 + [f"abc{rare_char}" for rare_char in "efghijklmn"]
    )
    pruned = fit_language_model(docs, NGRAM_ORDER, max_grams=16).trees["aa"]
    bits = pruned.bits(
        int.from_bytes(b"abc", "little") + (np.arange(256) << 8 * NGRAM_ORDER)
    )
    assert bits[ord("d")] == pytest.approx(math.log2((60 + 11) / 50))
    assert bits[ord("e")] == bits[ord("z")] and np.exp2(-bits).sum() == pytest.approx(1)


def test_prediction_uses_full_text_and_ignores_label(spark, model):
    texts = [
        generate_text(300, 1) + " " + generate_text(2000, 2, "cc"),
        None,
        "",
        "12 + 3",
        generate_text(5, 77, "bb"),
    ]
    predictions = identify_languages(documents(spark, texts), model)
    assert values(predictions, "doc_id", "lang_pred", "score") == [
        (0, "cc", 1.0),
        *((doc_id, "und", 0.0) for doc_id in (1, 2, 3)),
        (4, "bb", pytest.approx(1.0)),
    ]


def test_tied_predictions_use_first_language_and_are_filtered_out(spark):
    docs = documents(
        spark,
        [make_document(1, "same words", "yy"), make_document(2, "same words", "xx")],
    )
    tied_model = fit_language_model(docs)
    assert (
        values(identify_languages(docs, tied_model), "lang_pred", "score")
        == [("xx", 0.5)] * 2
    )
    assert rows(keep_identified(docs, tied_model)) == []


def test_keeps_only_texts_in_known_languages(spark, model):
    docs = documents(
        spark, [generate_text(40, 50, "cc"), "это другой язык " * 9, None, "1234"]
    )
    assert values(keep_identified(docs, model), "doc_id") == [0]
    assert values(
        keep_identified(docs, fit_language_model(docs.limit(0))), "doc_id"
    ) == [0, 1]


def test_held_out_accuracy_on_stored_corpus(spark, data_dir, stored_documents):
    predictions = rows(predicted_languages(spark, data_dir))
    held_out = [row for row in predictions if row["held_out"]]
    num_correct = sum(
        row["lang_pred"] == stored_documents[row["doc_id"]]["lang"] for row in held_out
    )
    assert len(predictions) == len(stored_documents) and len(held_out) > 200
    assert num_correct >= 0.99 * len(held_out)
