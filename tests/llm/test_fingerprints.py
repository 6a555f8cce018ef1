"""Test document fingerprints against the definition of closed syncmers."""

import random

import pytest
from pyspark.sql import functions as F

from hertzline.llm.fingerprints import (
    ANY_WORD,
    CHARACTERS,
    WORDS,
    anchors,
    anchor_similarity,
    find_matching_spans,
    with_fingerprints,
)
from tests.llm.corpus import documents, edge_case_rows, generate_text
from tests.support import rows, values


def compute_ngram_hashes(spark, units, n):
    ngrams = [" ".join(units[i : i + n]) for i in range(len(units) - n + 1)]
    hash_col = F.xxhash64(
        F.transform(F.split("text", " "), lambda unit: F.xxhash64(unit))
    )
    hash_rows = values(
        documents(spark, ngrams).withColumn("hash", hash_col), "doc_id", "hash"
    )
    return [value for _, value in hash_rows]


@pytest.mark.parametrize(
    "k, s, by_character", [(10, 2, False), (4, 3, False), (15, 5, True)]
)
def test_anchors_are_kmers_with_min_smer_at_either_end(spark, k, s, by_character):
    text = generate_text(200, 5, "bb") + " la" * 30
    text = text.replace(" ", "_") if by_character else text
    units, options = (
        (list(text), {"unit": CHARACTERS}) if by_character else (text.split(), {})
    )
    smer_hashes = compute_ngram_hashes(spark, units, s)
    expected = [
        {"position": i, "hash": kmer_hash}
        for i, kmer_hash in enumerate(compute_ngram_hashes(spark, units, k))
        if min(smer_hashes[i : i + k - s + 1])
        in (smer_hashes[i], smer_hashes[i + k - s])
    ]
    [row] = rows(with_fingerprints(documents(spark, [text]), k, s, **options))
    assert row["anchors"] == expected
    assert row["fingerprint"].split()[0] == "{position}:{:X}".format(
        expected[0]["hash"] % 2**64, **expected[0]
    )


def test_word_regex_fast_path_matches_general_pattern(spark):
    fragments = [
        "a",
        "ö",
        "word",
        "x" * 31,
        "\u0dff",
        "\u0e00",
        "漢",
        "😀",
        "한",
        "\x00",
        "\n",
        *"   ",
    ]
    docs = documents(
        spark, ["".join(random.Random(n).choices(fragments, k=60)) for n in range(300)]
    )
    optimized, general = (
        F.regexp_extract_all("text", F.lit(pattern), 0) for pattern in (WORDS, ANY_WORD)
    )
    assert docs.filter(optimized == general).count() == 300


def test_locates_shared_passage_regardless_of_surrounding_text(spark):
    passage = generate_text(60, 1)
    texts = [
        f"{generate_text(10, 2)} {passage} {generate_text(40, 3)}",
        f"{generate_text(135, 4)} {passage}",
        generate_text(99, 5),
    ]
    id_pairs = [(0, 1), (0, 1), (0, 2), (0, 9), (None, 1)]
    pairs_df = spark.createDataFrame(id_pairs, "doc_id long, other_id long")
    [span] = rows(find_matching_spans(documents(spark, texts), pairs_df))
    assert (span["doc_id"], span["other_id"], span["shift"]) == (0, 1, 125)
    assert 10 <= span["start"] < 18 and 62 < span["end"] <= 70


def test_anchor_similarity_reflects_text_overlap(spark):
    first = generate_text(2000, 1)
    second = generate_text(2000, 2)
    texts = [
        f"{first} {second}",
        f"{first} {generate_text(2000, 3)}",
        generate_text(4000, 4),
        None,
    ]
    similarity = anchor_similarity(anchors(F.col("text")), anchors(F.lit(texts[0])))
    actual = values(
        documents(spark, texts).withColumn("near", similarity), "doc_id", "near"
    )
    assert [similarity for _, similarity in actual] == [
        1,
        pytest.approx(1 / 3, abs=0.03),
        0,
        0,
    ]


def test_fingerprints_distinguish_edge_case_texts(spark):
    result = rows(
        with_fingerprints(
            documents(spark, edge_case_rows() + ["one", "two", "漢字" * 9])
        )
    )
    pairs = {((row["text"] or "").strip(), row["fingerprint"]) for row in result}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, data_dir, capsys):
    with_fingerprints(spark.read.parquet(f"{data_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("regexp_extract_all") == 1
