"""Test apportionment against its definition, and source mixing against target word counts."""

import re
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hertzline.llm import mixing
from hertzline.llm.queries import source_mix
from tests.llm.corpus import (
    make_document,
    documents,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import rows, values

WEIGHTS = {"big": 1, "mid": 2, "tiny": 3}
SETTINGS = mixing.MixSettings(shards=4)


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["big"] * 300 + ["mid"] * 180 + ["tiny"] * 10 + ["unwanted"] * 10
    rows = [
        make_document(n, generate_text(11 + 2 * (n % 10), n), source=name)
        for n, name in enumerate(sources)
    ]
    return documents(spark, rows)


def assert_near_targets(plan_rows):
    sampled_words = Counter()
    for row in plan_rows:
        sampled_words[row["source"], row["target"]] += row["taken"]
        assert 0 <= row["taken"] <= 3 * row["size"]
    assert all(
        abs(count - target) <= max(1, target / 400)
        for (_, target), count in sampled_words.items()
    )


@given(
    st.integers(0, 150),
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 60)), max_size=7),
)
@settings(deadline=None, database=None, max_examples=300)
def test_sainte_lague_allocates_seats_to_highest_quotients(seats, parties):
    quotients = sorted(
        (-Fraction(votes, 2 * seats_won + 1), party)
        for party, (votes, cap) in enumerate(parties)
        for seats_won in range(cap if votes else 0)
    )
    expected = Counter(party for _, party in quotients[:seats])
    votes = [Fraction(votes) for votes, _ in parties]
    caps = [cap for _, cap in parties]
    assert mixing.sainte_lague(seats, votes, caps) == [
        expected[n] for n in range(len(parties))
    ]


def test_capped_targets_redistributes_all_excess():
    assert mixing.capped_targets(Fraction(100), [1, 1, 2, 0], [300, 30, 10, 9]) == [
        60,
        30,
        10,
        0,
    ]


def test_sources_reach_their_targets(corpus):
    plan_rows = rows(mixing.plan_mix(corpus, WEIGHTS, SETTINGS))
    targets = {row["source"]: row["target"] for row in plan_rows}
    assert targets == pytest.approx(
        {"big": 9400 / 3, "mid": 18800 / 3, "tiny": 600, "unwanted": 0}
    )
    assert_near_targets(plan_rows)
    copy_counts = Counter(
        values(mixing.mix_documents(corpus, WEIGHTS, SETTINGS), "doc_id")
    )
    assert copy_counts == Counter({row["doc_id"]: row["copies"] for row in plan_rows})
    assert sum(row["taken"] != row["copies"] * row["size"] for row in plan_rows) <= len(
        WEIGHTS
    )


def test_blocks_have_equal_size_and_fill_shard_quotas(corpus, many_tasks):
    sizes = {"big": 6000, "mid": 3600, "tiny": 200, "unwanted": 200}
    weights = WEIGHTS | {"tiny": 0}
    quotas = mixing.source_quotas(sizes, weights, SETTINGS).to_pylist()
    block_sizes, sampled_words = Counter(), Counter()
    for segment in rows(mixing.mix_blocks(corpus, weights, SETTINGS).orderBy("offset")):
        assert (
            segment["offset"]
            == block_sizes[segment["source"], segment["shard"], segment["block"]]
        )
        block_sizes[segment["source"], segment["shard"], segment["block"]] += segment[
            "words"
        ]
        sampled_words[segment["doc_id"]] += segment["words"]
    assert set(block_sizes.values()) == {quotas[0]["block_words"]} == {6}
    for quota in quotas:
        shards = [
            shard for source, shard, _ in block_sizes if source == quota["source"]
        ]
        assert [sum(shard_id <= n for shard_id in shards) for n in range(4)] == quota[
            "blocks_to_shard_end"
        ]
    plan_df = mixing.plan_mix(corpus, weights, SETTINGS)
    assert sampled_words == Counter(dict(values(plan_df, "doc_id", "taken")))


def test_sampling_depends_on_seed_but_not_partitioning(corpus, configure):
    def get_sampled_word_counts(docs, seed):
        plan_df = mixing.plan_mix(docs, WEIGHTS, mixing.MixSettings(seed=seed))
        return values(plan_df, "doc_id", "taken")

    baseline = get_sampled_word_counts(corpus, 1)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        get_sampled_word_counts(corpus.repartition(5), 1)
        == baseline
        != get_sampled_word_counts(corpus, 2)
    )


def test_mix_plan_includes_all_edge_case_rows(spark):
    docs = documents(
        spark, [*edge_case_rows(), make_document(8, None, source="wordless")]
    )
    weights = mixing.cyclic_weights(docs, (1, 2, 3))
    assert weights == {"": 1, "books": 2, "web": 3, "wordless": 1, None: 2}
    plan_rows = rows(mixing.plan_mix(docs, weights))
    assert len(plan_rows) == len(edge_case_rows()) + 1
    assert all(row["size"] == len(split_words(row["text"])) for row in plan_rows)
    assert_near_targets(plan_rows)


def test_unused_text_column_is_pruned_before_shuffle(spark, data_dir, capsys):
    source_mix(spark, data_dir).explain()
    [shuffle_input] = re.findall(
        r"Exchange hashpartitioning.*chunk.*\n(.*)", capsys.readouterr().out
    )
    assert "doc_id" in shuffle_input and not re.search("row#|text", shuffle_input)


def test_exceeding_max_sources_raises_instead_of_dropping_sources(corpus):
    with pytest.raises(ValueError, match="max_sources"):
        mixing.plan_mix(corpus, WEIGHTS, mixing.MixSettings(max_sources=3))


def test_stored_corpus_mix_reaches_targets(spark, data_dir, stored_documents):
    plan_rows = rows(source_mix(spark, data_dir))
    assert_near_targets(stored_documents[row["doc_id"]] | row for row in plan_rows)
