"""Test minimum bin slack against brute force, and packed sequences against source documents."""

import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hertzline.llm import packing
from hertzline.llm.queries import packed_pieces
from tests.llm.corpus import documents, edge_case_rows, generate_text, token_ids
from tests.support import rows, values

COUNTS = st.dictionaries(st.integers(1, 40), st.integers(0, 6), max_size=4)


@given(COUNTS, st.integers(0, 80))
@settings(deadline=None, database=None)
def test_subset_sum_minimizes_slack(counts, capacity):
    subsets = product(*(range(count + 1) for count in counts.values()))
    sums = (sum(length * n for length, n in zip(counts, subset)) for subset in subsets)
    selected = packing.solve_subset_sum(counts, capacity)
    assert selected <= Counter(counts)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


@given(st.dictionaries(st.integers(1, 40), st.integers(0, 10**12)))
@settings(deadline=None, database=None)
def test_plan_uses_each_piece_exactly_once(counts):
    used_counts = Counter()
    for pieces, repeats in packing.plan_sequences(counts, 40):
        assert sum(Counter(pieces).elements()) <= 40 and repeats > 0
        used_counts.update(
            {length: count * repeats for length, count in pieces.items()}
        )
    assert used_counts == Counter(counts)


def test_plan_packs_tighter_than_first_fit_decreasing():
    assert packing.plan_sequences({5: 2, 4: 2, 3: 2}, 12) == [({5: 1, 4: 1, 3: 1}, 2)]


def test_sequences_contain_each_edge_case_token_exactly_once(
    spark, many_tasks, tokenizer_json
):
    pieces = packing.tokenize_and_split(
        documents(spark, edge_case_rows()), tokenizer_json, 1, 512
    )
    actual = Counter()
    sequences = rows(
        packing.assemble_sequences(packing.pack_pieces(pieces, 512), 512, pad_id=9)
    )
    for sequence in sequences:
        ids = np.frombuffer(sequence["ids"], "<u4").tolist()
        assert ids[sequence["tokens"] :] == [9] * (512 - sequence["tokens"])
        for piece in sequence["pieces"]:
            piece_tokens = ids[piece["offset"] : piece["offset"] + piece["length"]]
            actual[piece["doc_id"], piece["start"], tuple(piece_tokens)] += 1
    encoded = [(row["doc_id"], token_ids(row["text"], 1)) for row in edge_case_rows()]
    assert actual == Counter(
        (doc_id, start, tuple(ids[start : start + 512]))
        for doc_id, ids in encoded
        for start in range(0, len(ids), 512)
    )
    assert sorted(sequence["sequence_id"] for sequence in sequences) == list(
        range(len(sequences))
    )


def test_layout_is_independent_of_partitioning(spark, configure, tokenizer_json):
    docs = documents(spark, [generate_text(n % 9, n) for n in range(150)])
    pieces = packing.tokenize_and_split(docs, tokenizer_json, 1, 32)
    columns = "doc_id", "start", "sequence_id", "offset"
    baseline = values(packing.pack_pieces(pieces, 32), *columns)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert values(packing.pack_pieces(pieces.repartition(2), 32), *columns) == baseline


def test_rejects_oversized_pieces(spark, tokenizer_json):
    pieces = packing.tokenize_and_split(
        documents(spark, [generate_text(50, 1)]), tokenizer_json, 1, 64
    )
    with pytest.raises(ValueError, match="from 1 to 32"):
        packing.pack_pieces(pieces, 32)


def test_stored_corpus_packs_with_under_one_percent_padding(
    spark, data_dir, stored_documents
):
    tokens_by_doc = {
        doc_id: token_ids(row["text"], 1) for doc_id, row in stored_documents.items()
    }
    seq_lengths = defaultdict(int)
    for piece in sorted(
        rows(packed_pieces(spark, data_dir)), key=lambda piece: piece["offset"]
    ):
        piece_tokens = tokens_by_doc[piece["doc_id"]][
            piece["start"] : piece["start"] + piece["length"]
        ]
        assert piece["ids_crc32"] == zlib.crc32(np.array(piece_tokens, "<u4").tobytes())
        assert piece["offset"] == seq_lengths[piece["sequence_id"]]
        seq_lengths[piece["sequence_id"]] += piece["length"]
    assert max(seq_lengths.values()) == 2048
    assert (
        sum(seq_lengths.values())
        == sum(map(len, tokens_by_doc.values()))
        > 0.99 * 2048 * len(seq_lengths)
    )
