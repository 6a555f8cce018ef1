"""Test chaining and alignment against quadratic references, and passage-level deduplication."""

import random
from itertools import pairwise, permutations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hertzline.llm.chaining import (
    Aligner,
    Alignment,
    PassageSettings,
    find_collinear_chains,
)
from hertzline.llm.passages import (
    _edited_matches,
    _find_candidate_endpoints,
    remove_repeated_passages,
)
from hertzline.llm.queries import repeated_passages
from hertzline.session import materialize
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import rows

MATCH_SPANS = st.tuples(st.integers(0, 200), st.integers(0, 200), st.integers(1, 30))
MATCHES = MATCH_SPANS.map(
    lambda span: Alignment(span[0], span[0] + span[2], span[1], span[1] + span[2])
)
SHORT_WORD_LISTS = st.lists(st.integers(0, 3), max_size=12)


def deduplicate_texts(spark, texts):
    result = rows(remove_repeated_passages(documents(spark, texts)))
    return sorted(result, key=lambda row: row["doc_id"])


def gap_penalty(earlier, later):
    return 0.25 * (later.start - earlier.end + later.source_start - earlier.source_end)


def follows(earlier, later):
    return earlier.end <= later.start and earlier.source_end <= later.source_start


@given(st.lists(MATCHES, min_size=1, max_size=25))
@settings(deadline=None, database=None)
def test_first_chain_has_highest_score(matches):
    scores = {}
    for match in sorted(matches):
        prev_scores = (
            scores[prev] - gap_penalty(prev, match)
            for prev in scores
            if follows(prev, match)
        )
        scores[match] = match.end - match.start + max([0, *prev_scores])
    chains = list(find_collinear_chains(matches, gap_cost=0.25))
    matched_words = sum(match.end - match.start for match in chains[0])
    assert matched_words - sum(
        gap_penalty(*pair) for pair in pairwise(chains[0])
    ) == max(scores.values())
    assert all(follows(*pair) for chain in chains for pair in pairwise(chain))
    assert sorted(sum(chains, [])) == sorted(matches)


@given(SHORT_WORD_LISTS, SHORT_WORD_LISTS)
@settings(deadline=None, database=None)
def test_gap_edits_equal_levenshtein_distance(words, source_words):
    row = list(range(len(source_words) + 1))
    for word in words:
        prev_row, row = row, [row[0] + 1]
        for i, source_word in enumerate(source_words):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (word != source_word),
                )
            )
    aligner = Aligner([0, *words, 1], [0, *source_words, 1], PassageSettings())
    later = Alignment(
        len(words) + 1, len(words) + 2, len(source_words) + 1, len(source_words) + 2
    )
    assert aligner.edits_between(Alignment(0, 1, 0, 1), later) == row[-1]


def test_keeps_passage_only_in_first_document(spark, many_tasks):
    passage = generate_text(50, 1, "cc")
    short_passage = generate_text(49, 2)
    texts = [
        f"{generate_text(300, 3)} {passage} {generate_text(9, 4)} {short_passage}",
        f"😀 déjà\n{passage.replace('e', 'E')}\n\nthe end",
        f"only {short_passage} here",
        generate_text(500, 5),
        f"{passage} between {passage}",
    ]
    first, second, short_match, no_match, double_match = deduplicate_texts(spark, texts)
    assert (second["text"], second["removed_words"]) == ("😀 déjà\nthe end", 50)
    assert second["passages"] == [
        dict(
            start=7,
            end=7 + len(passage),
            words=50,
            edits=0,
            source_id=0,
            source_word=300,
        )
    ]
    assert (double_match["text"], double_match["removed_words"]) == ("between ", 100)
    for row in (first, short_match, no_match):
        assert (row["text"], row["removed_words"], row["passages"]) == (
            texts[row["doc_id"]],
            0,
            [],
        )


def test_matches_across_small_edits_but_keeps_new_text(spark):
    words = generate_text(400, 1).split()
    new_text = generate_text(40, 2, "bb")
    edited_words = [
        *words[:30],
        "changed",
        *words[31:60],
        "put",
        "in",
        *words[60:90],
        *words[93:120],
    ]
    texts = [
        words,
        ["head", *edited_words, "tail"],
        [*words[:200], new_text, *words[200:]],
    ]
    _, with_edits, with_new_text = deduplicate_texts(
        spark, [" ".join(text) for text in texts]
    )
    assert with_edits["text"] == "head tail" and [
        p["edits"] for p in with_edits["passages"]
    ] == [6]
    assert (
        with_new_text["text"] == f"{new_text} " and len(with_new_text["passages"]) == 2
    )


def test_detects_passage_with_every_eleventh_word_changed(spark):
    words = generate_text(65, 1).split()
    # The edits are synthetic test data.
    edited_words = ["changed" if i % 11 == 10 else word for i, word in enumerate(words)]
    _, duplicate = deduplicate_texts(
        spark, [" ".join(words), " ".join(["head", *edited_words, "tail"])]
    )
    assert duplicate["text"] == "head tail" and [
        p["edits"] for p in duplicate["passages"]
    ] == [5]


def test_deduplicates_frequent_passage_and_single_repeated_word_text(spark):
    passage = generate_text(60, 0)
    texts = [f"a{n} {passage} z{n}" for n in range(300)] + ["la " * 20_000] * 2
    *passage_docs, original, duplicate = deduplicate_texts(spark, texts)
    assert [row["text"] for row in passage_docs[1:]] == [
        f"a{n} z{n}" for n in range(1, 300)
    ]
    assert original["removed_words"] == 0 and duplicate["removed_words"] > 19_950


def test_long_duplicate_text_is_removed_as_single_passage(spark):
    _, duplicate = deduplicate_texts(spark, [generate_text(300_000, 1)] * 2)
    assert duplicate["text"] == "" and [
        passage["words"] for passage in duplicate["passages"]
    ] == [300_000]


def test_detects_passage_despite_earlier_partial_matches(spark):
    words = generate_text(70, 1).split()
    excerpts = [f"q{i} {' '.join(words[i : i + 40])} q{i}" for i in range(0, 40, 10)]
    texts = [*excerpts, f"a {' '.join(words)} b", f"c {' '.join(words)} d"]
    assert [row["text"] for row in deduplicate_texts(spark, texts)] == [
        *texts[:-1],
        "c d",
    ]


def test_detects_edited_passage_despite_earlier_partial_matches(spark):
    # Synthetic edits: replace a word, delete it, or replace it with three words.
    earlier_texts, duplicates = [], []
    for n, edit in enumerate([["changed"], [], ["three", "new", "words"]], start=1):
        words = generate_text(70, n).split()
        earlier_texts += [
            f"q{i} {' '.join(words[i : i + 40])} q{i}" for i in range(0, 40, 10)
        ]
        earlier_texts.append(f"a {' '.join(words)} b")
        duplicates.append(" ".join(["c", *words[:35], *edit, *words[36:], "d"]))
    result = deduplicate_texts(spark, earlier_texts + duplicates)
    assert [row["text"] for row in result] == earlier_texts + ["c d"] * 3


def test_detects_edited_boilerplate_despite_earlier_texts_with_same_endpoints(
    spark, many_tasks
):
    lines = [generate_text(14, n) for n in range(8)]
    line_pairs = [f"{first} {second}" for first in lines for second in lines]
    line_orders = [(0, 5, 6, 3, 4), (0, 1, 7, 5, 4), (6, 1, 5, 7, 4), (0, 1, 2, 3, 4)]
    earlier_texts = line_pairs + [
        " ".join(lines[n] for n in order) for order in line_orders
    ]
    words = earlier_texts[-1].split()
    # The edit is synthetic test data.
    words[35] = "changed"
    *_, source, duplicate = deduplicate_texts(spark, [*earlier_texts, " ".join(words)])
    assert source["passages"] == [] and duplicate["text"] == ""
    assert [(p["source_id"], p["edits"]) for p in duplicate["passages"]] == [
        (source["doc_id"], 1)
    ]


def test_avoids_all_pairs_alignment_of_near_duplicates(spark, monkeypatch):
    row_counts = []

    def materialize_and_count(df, name):
        materialized_df = materialize(df, name)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("hertzline.llm.passages.materialize", materialize_and_count)
    words = generate_text(70, 1).split()
    earlier_texts = [
        f"q{i} {' '.join(words[i : i + 40])} q{i}" for i in range(0, 40, 10)
    ]
    earlier_texts.append(" ".join(words))
    # The edits are synthetic test data.
    duplicates = [" ".join([*words[:35], f"edit{n}", *words[36:]]) for n in range(200)]
    assert [
        row["text"] for row in deduplicate_texts(spark, earlier_texts + duplicates)
    ] == earlier_texts + [""] * 200
    assert max(row_counts) < 30 * len(duplicates)


def test_finds_source_among_many_candidates_despite_closer_false_positive(
    spark, many_tasks
):
    lines = [generate_text(10, n) for n in range(11)]
    line_pairs = [f"{first} {second}" for first in lines for second in lines]
    middles = [*permutations(range(5, 11), 3), (4, 3, 2), (2, 3, 4)]
    *distractors, passage = (
        " ".join(lines[n] for n in (0, *middle, 1)) for middle in middles
    )
    words = passage.split()
    # The edits are synthetic test data.
    words[24:26] = "two", "changes"
    *_, source, duplicate = deduplicate_texts(
        spark, [*line_pairs, *distractors, " ".join(words), passage]
    )
    assert duplicate["text"] == ""
    assert [(p["source_id"], p["edits"]) for p in duplicate["passages"]] == [
        (source["doc_id"], 2)
    ]


@pytest.mark.parametrize("texts", [3, 12])
def test_repeated_words_do_not_emit_row_per_position_and_length(
    spark, monkeypatch, texts
):
    match_locations = []

    def spy_edited_matches(*args):
        matches = _edited_matches(*args)
        match_locations.extend(
            matches.select("doc_id", "source_id", "source_position").collect()
        )
        return matches

    monkeypatch.setattr("hertzline.llm.passages._edited_matches", spy_edited_matches)
    # The repeated words and the edit are synthetic test data.
    middles = [f"w{n} " * 16 for n in range(texts)]
    earlier_texts = [
        *middles,
        "la " * 30,
        *("la " * 25 + middle + "la " * 25 for middle in middles),
    ]
    duplicate = "la " * 25 + "w1 " * 8 + "changed " + "w1 " * 7 + "la " * 25
    assert [
        row["text"] for row in deduplicate_texts(spark, [*earlier_texts, duplicate])
    ] == [*earlier_texts, ""]
    assert 0 < len(match_locations) < 2 * len(set(match_locations))


def test_merged_candidate_endpoints_match_brute_force(spark, many_tasks):
    rng = random.Random(1)
    sketch_schema = "low_bits long, high_bits long"
    passage_settings = PassageSettings(min_words=200)

    def generate_sketch():
        return rng.getrandbits(64) - 2**63, rng.getrandbits(64) - 2**63

    source_variants = [
        (rng.randrange(12), position, *generate_sketch()) for position in range(1100)
    ]
    spans = [
        (
            n % 12,
            rng.randrange(150),
            *sorted(rng.choices(range(160, 241), k=2)),
            generate_sketch(),
        )
        for n in range(40)
    ]
    expected = set()
    for span, (source_id, source_position, *source_sketch) in product(
        spans, source_variants
    ):
        doc_id, position, min_length, max_length, doc_sketch = span
        directions = zip(doc_sketch, source_sketch), zip(source_sketch, doc_sketch)
        min_edits = max(
            sum(((a & ~b) % 2**64).bit_count() for a, b in direction)
            for direction in directions
        )
        if source_id < doc_id and min_edits <= passage_settings.max_drift:
            endpoints = [
                (position, 0),
                *(
                    (position + length - 5, 195)
                    for length in range(min_length, max_length + 1)
                ),
            ]
            expected.update(
                (doc_id, *endpoint, source_id, source_position)
                for endpoint in endpoints
            )

    def make_input_df(data, schema):
        return spark.createDataFrame(data, schema).selectExpr(
            "*", "7L ends", "1100L wordings"
        )

    endpoints_df = _find_candidate_endpoints(
        make_input_df(
            spans,
            f"doc_id long,position int,shortest int,longest int,sketch struct<{sketch_schema}>",
        ),
        make_input_df(
            source_variants, f"source_id long, source_position int, {sketch_schema}"
        ),
        passage_settings,
    )
    actual = [
        (doc_id, position + offset, *rest)
        for doc_id, position, *rest, bitmask in endpoints_df.collect()
        for offset in range(64)
        if bitmask >> offset & 1
    ]
    assert set(actual) == expected and len(actual) == len(expected) > 0


def test_returns_all_edge_case_rows(spark):
    result = rows(remove_repeated_passages(documents(spark, edge_case_rows())))
    changed = [(row["doc_id"], row["text"]) for row in result if row["passages"]]
    assert len(result) == len(edge_case_rows()) and changed == [(1, ""), (1, "")]
    assert {row["text"] for row in result} == {row["text"] for row in edge_case_rows()}


def assert_no_exact_duplicates_remain(texts, result):
    """Assert that removed passages cover every 50-word n-gram seen in an earlier document."""
    first_doc_by_hash = {}
    for row in sorted(result, key=lambda row: row["doc_id"]):
        text = texts[row["doc_id"]]
        removed_positions = set()
        for passage in row["passages"]:
            start_word = len(text[: passage["start"]].split())
            removed_positions.update(range(start_word, start_word + passage["words"]))
            assert passage["source_id"] < row["doc_id"] and passage["words"] >= 50
        words = text.encode().lower().split()
        assert (
            len(removed_positions)
            == row["removed_words"]
            == len(words) - len(row["text"].split())
        )
        for i in range(len(words) - 49):
            ngram_hash = hash(tuple(words[i : i + 50]))
            if first_doc_by_hash.setdefault(ngram_hash, row["doc_id"]) < row["doc_id"]:
                assert removed_positions.issuperset(range(i, i + 50))


@pytest.mark.parametrize("seed", [1, 2])
def test_no_exact_duplicates_remain_in_shuffled_boilerplate(spark, seed):
    rng = random.Random(seed)
    lines = [generate_text(rng.randint(3, 30), n) for n in range(6)]
    texts = [" ".join(rng.choices(lines, k=rng.randint(2, 12))) for _ in range(120)]
    assert_no_exact_duplicates_remain(texts, deduplicate_texts(spark, texts))


def test_no_exact_duplicates_remain_in_stored_corpus(spark, data_dir, stored_documents):
    result = rows(repeated_passages(spark, data_dir))
    assert_no_exact_duplicates_remain(
        {doc_id: row["text"] for doc_id, row in stored_documents.items()}, result
    )
    assert (
        50 < sum(row["n_passages"] > 0 for row in result) < 0.3 * len(stored_documents)
    )
