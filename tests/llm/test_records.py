"""Test record files: binary format, round trips, shuffled reads and corruption detection."""

import io
import shutil
import zlib
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PythonException

from hertzline.llm import records
from hertzline.llm.queries import token_records
from tests.llm.corpus import documents, edge_case_rows, generate_text, token_ids
from tests.support import rows, values


def decode_records(record_rows):
    return [
        (row["doc_id"], tuple(np.frombuffer(row["ids"], "<u4").tolist()))
        for row in record_rows
    ]


@pytest.fixture
def written(spark, tokenizer_json, tmp_path):
    docs = documents(spark, [generate_text(20, n) for n in range(60)])
    records.write_records(docs, str(tmp_path), tokenizer_json, end_id=2)
    return tmp_path


def test_serialized_record_byte_layout():
    def compute_masked_crc(data):
        bits = f"{zlib.crc32(data):032b}"
        return ((int(bits[-15:] + bits[:-15], 2) + 0xA282EAD8) % 2**32).to_bytes(
            4, "little"
        )

    length = bytes.fromhex("0e00000000000000")
    payload = bytes.fromhex("02 01 0500000000000000 0201 0200")
    serialized = records.serialize_record(records.TokenRecord(5, np.array([258, 2])))
    assert serialized == length + compute_masked_crc(
        length
    ) + payload + compute_masked_crc(payload)


def test_detects_corruption_or_truncation_at_every_byte():
    serialized = records.serialize_record(
        records.TokenRecord(None, np.array([70_000, 2]))
    )
    doc_id, ids = records.read_record(io.BytesIO(serialized))
    assert doc_id is None and ids.tolist() == [70_000, 2]
    # Simulate corruption by truncating or flipping a bit at each byte offset.
    for i in range(len(serialized)):
        for corrupted in (
            serialized[:i],
            serialized[:i] + bytes([serialized[i] ^ 1]) + serialized[i + 1 :],
        ):
            with pytest.raises(records.DamagedRecords):
                records.read_record(io.BytesIO(corrupted))


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, many_tasks, tokenizer_json, tmp_path
):
    path = str(tmp_path / "with blank")
    records.write_records(
        documents(spark, edge_case_rows()), path, tokenizer_json, end_id=2
    )
    result = sorted(
        rows(records.read_records(spark, path)), key=lambda row: row["start"]
    )
    lengths = [len(ids) for _, ids in decode_records(result)]
    assert [row["doc_id"] for row in result] == [
        None,
        None,
        -5,
        1,
        1,
        1,
        2,
        3,
        4,
        7,
        2**62,
    ]
    assert [row["start"] for row in result] == [0, *np.cumsum(lengths[:-1])]
    assert Counter(decode_records(result)) == Counter(
        (row["doc_id"], tuple(token_ids(row["text"], 2))) for row in edge_case_rows()
    )
    assert len(set(values(records.read_index(spark, path), "file"))) > 1


def test_seed_determines_shuffled_read_order(spark, written):
    baseline, same_seed, other_seed = (
        decode_records(rows(records.read_shuffled(spark, str(written), seed)))
        for seed in (1, 1, 2)
    )
    sorted_records = sorted(
        decode_records(rows(records.read_records(spark, str(written))))
    )
    assert (
        baseline == same_seed != other_seed
        and baseline != sorted(baseline) == sorted(other_seed) == sorted_records
    )


def test_read_ignores_orphan_files_and_raises_on_truncated_files(spark, written):
    [file] = (written / "data").iterdir()
    shutil.copy(file, file.with_name("part-00000000-lost.records"))
    assert records.read_records(spark, str(written)).count() == 60
    last_offset = max(values(records.read_index(spark, str(written)), "offset"))
    file.write_bytes(file.read_bytes()[:last_offset])
    with pytest.raises(PythonException, match="DamagedRecords"):
        records.read_records(spark, str(written)).collect()


@pytest.mark.parametrize(
    "named, opened", [("s3a", "s3"), ("s3", "s3"), ("hdfs", "hdfs")]
)
def test_normalizes_uri_scheme_for_pyarrow(monkeypatch, named, opened):
    monkeypatch.setattr(records, "FileSystem", SimpleNamespace(from_uri=str))
    # The URI is a dummy test value.
    assert (
        records._resolve_filesystem(f"{named}://example:1/data")
        == f"{opened}://example:1/data"
    )


def test_write_raises_if_dataset_exists(spark, written, tokenizer_json):
    with pytest.raises(FileExistsError):
        records.write_records(
            documents(spark, ["new"]), str(written), tokenizer_json, end_id=2
        )


def test_stored_corpus_round_trips(spark, data_dir, stored_documents):
    expected, start = [], 0
    for doc_id, row in sorted(stored_documents.items()):
        ids = np.array(token_ids(row["text"], 2), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    result = token_records(spark, data_dir)
    assert values(result, *result.columns) == expected
