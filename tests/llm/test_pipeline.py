"""Test the pipeline end to end, checking that the packed sequences reflect every stage."""

from collections import Counter

import numpy as np

import corpus_pipeline
from hertzline.session import materialize
from tests.llm.corpus import (
    make_document,
    documents,
    replace_words,
    edge_case_rows,
    generate_text,
    token_ids,
)
from tests.support import rows


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_docs = [
        make_document(n, generate_text(100, n), source="ab"[n % 2]) for n in range(30)
    ]
    # The password is a dummy test value.
    doc_with_secret = make_document(
        30, f'{generate_text(97, 30)} pwd = "hunter22"', source="b"
    )
    docs_to_drop = [
        make_document(31, "12345 67890", source="b"),
        make_document(32, clean_docs[1]["text"], source="b"),
        make_document(33, replace_words(clean_docs[1]["text"], 1, seed=0), source="b"),
    ]
    documents(spark, [*clean_docs, doc_with_secret, *docs_to_drop]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    pieces = rows(corpus_pipeline.run(spark, str(tmp_path)))

    expected_texts = {row["doc_id"]: row["text"] for row in clean_docs}
    expected_texts[30] = doc_with_secret["text"].replace("hunter22", "[REDACTED]")
    for piece in pieces:
        assert np.frombuffer(piece["ids"], "<u4").tolist() == token_ids(
            expected_texts[piece["doc_id"]], 1
        )
    copy_counts = Counter(piece["doc_id"] for piece in pieces)
    assert (
        sum(copy_counts[n] for n in range(0, 30, 2)) == 10 and copy_counts.total() == 31
    )
    assert all(copy_counts[n] in (1, 2) for n in [*range(1, 30, 2), 30])


def test_stages_preserve_schema_for_edge_case_rows(spark):
    docs = documents(spark, edge_case_rows())
    *upstream_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in upstream_stages:
        result = materialize(stage(spark, docs, "unused"), name)
        assert result.dtypes == docs.dtypes
        docs = result
    num_packed_tokens = sum(
        piece["length"] for piece in rows(pack(spark, docs, "unused"))
    )
    assert (
        num_packed_tokens
        == sum(len(token_ids(row["text"], 1)) for row in rows(docs))
        > 0
    )
