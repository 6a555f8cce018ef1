"""Token ids as length-delimited binary records, with an offset index for shuffled reads.

Record layout (little-endian)::

    uint64  payload length
    uint32  masked CRC-32 of the length field
    payload: uint8 bytes per id (2 or 4), uint8 doc_id presence flag, int64 doc_id, token ids
    uint32  masked CRC-32 of the payload

A dataset is a folder with the record files in ``data`` and two Parquet tables. ``index`` stores the
``file``, ``offset`` and ``length`` of every record. ``manifest`` lists the files and is written
last. Each task attempt writes to a unique file name, and Spark commits index rows only for
successful attempts, so orphaned files from a lost executor are never listed or read.
"""

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, pairwise
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hertzline.llm.batches import (
    binary_array,
    offsets_from_counts,
    slice_by_size,
    split_text_batches,
)
from hertzline.llm.frames import select_id_and_text
from hertzline.llm.tokens import ID_TYPE, TEXT_BYTES_AT_ONCE, Encoder
from hertzline.sources.folders import Folder

BATCH_BYTES = 1 << 22

_LENGTH, _CHECKSUM, _HEAD = "<Q", "<I", "<B?q"
_MASK_DELTA = 0xA282EAD8

# Maps Hadoop filesystem schemes to their pyarrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_INDEX = "doc_id long, file string, offset long, length long, n_tokens long"
_MANIFEST = "file string, records long, tokens long, tokens_before long"


class DamagedRecords(ValueError):
    """Raised when a record file is corrupt or truncated."""


class TokenRecord(NamedTuple):
    """The token ids of one document."""

    doc_id: int | None
    ids: np.ndarray


def write_records(docs: DataFrame, path: str, tokenizer_json: str, end_id: int) -> None:
    """Tokenize each full text, append ``end_id``, and write a new dataset sorted by ``doc_id``.

    Each row becomes one record; a null or empty text yields only the end id. Null ids sort first,
    and duplicate ids are ordered by text hash. One file is written per range partition, so the
    session's shuffle partition count controls file size. pyarrow must be able to open the path.
    """
    root = Folder(docs.sparkSession, path)
    if root.children():
        raise FileExistsError(f"{path} is not empty")
    folder = (root / "data").create().uri
    write = partial(
        _write_file, folder=folder, tokenizer_json=tokenizer_json, end_id=end_id
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_docs.mapInArrow(write, _INDEX).write.parquet((root / "index").path)

    by_file = read_index(root.spark, path).groupBy("file")
    totals = by_file.agg(
        F.count("*").alias("records"), F.sum("n_tokens").alias("tokens")
    )
    tokens_before = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    totals.withColumn("tokens_before", tokens_before).write.parquet(
        (root / "manifest").path
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the record index: ``doc_id``, ``file``, ``offset``, ``length`` and ``n_tokens``."""
    return spark.read.schema(_INDEX).parquet(f"{path}/index")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Scan all files for each record's ``doc_id``, ``ids`` and global token offset (``start``).

    A checksum mismatch or a truncated or missing record fails the job with ``DamagedRecords``.
    """
    manifest = spark.read.schema(_MANIFEST).parquet(f"{path}/manifest")
    scan = partial(_scan_files, folder=Folder(spark, f"{path}/data").uri)
    files = manifest.repartition(max(manifest.count(), 1))
    return files.mapInArrow(scan, "doc_id long, ids binary, start long")


def fetch_records(entries: DataFrame, path: str) -> DataFrame:
    """Fetch ``doc_id`` and ``ids`` for the given index entries, in order, with one seek each."""
    fetch = partial(
        _fetch_batches, folder=Folder(entries.sparkSession, f"{path}/data").uri
    )
    return entries.select("file", "offset", "length").mapInArrow(
        fetch, "doc_id long, ids binary"
    )


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Read all records in a seeded pseudorandom order. Only the index is shuffled."""
    sort_key = F.xxhash64(F.lit(seed), "file", "offset")
    return fetch_records(read_index(spark, path).orderBy(sort_key), path)


def serialize_record(record: TokenRecord) -> bytes:
    """Serialize a record using the narrowest supported integer type that fits its ids."""
    id_width = 2 if record.ids.max(initial=0) < 1 << 16 else 4
    header = struct.pack(_HEAD, id_width, record.doc_id is not None, record.doc_id or 0)
    payload = header + record.ids.astype(f"<u{id_width}").tobytes()
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def read_record(stream: BinaryIO) -> TokenRecord:
    """Read the next record from a stream, verifying the length field before using it."""
    [length] = struct.unpack(_LENGTH, _read_checked(stream, struct.calcsize(_LENGTH)))
    payload = _read_checked(stream, length)
    id_width, has_doc_id, doc_id = struct.unpack_from(_HEAD, payload)
    ids = np.frombuffer(payload, f"<u{id_width}", offset=struct.calcsize(_HEAD))
    return TokenRecord(doc_id if has_doc_id else None, ids)


def _masked_checksum(data: bytes) -> bytes:
    """Return a rotated and offset CRC-32, since a plain CRC is weak on data with embedded CRCs."""
    crc = zlib.crc32(data)
    return struct.pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def _read_checked(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size or stream.read(struct.calcsize(_CHECKSUM)) != _masked_checksum(
        data
    ):
        raise DamagedRecords("a record is cut short or does not match its checksum")
    return data


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a pyarrow filesystem and path for use inside a task."""
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, tokenizer_json: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    batches = split_text_batches(batches, TEXT_BYTES_AT_ONCE)
    if (first_batch := next(batches, None)) is None:
        return
    encoder = Encoder(tokenizer_json, end_id)
    fs, root = _resolve_filesystem(folder)
    file_name = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.records"
    with fs.open_output_stream(f"{root}/{file_name}") as file:
        for batch in chain([first_batch], batches):
            ids, token_offsets = encoder.encode(batch["text"])
            serialized = [
                serialize_record(TokenRecord(doc_id, ids[start:end]))
                for doc_id, (start, end) in zip(
                    batch["doc_id"].to_pylist(), pairwise(token_offsets)
                )
            ]
            byte_offsets = file.tell() + offsets_from_counts(
                [len(record) for record in serialized]
            )
            file.write(b"".join(serialized))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "file": pa.repeat(file_name, len(batch)),
                    "offset": byte_offsets[:-1],
                    "length": np.diff(byte_offsets),
                    "n_tokens": np.diff(token_offsets),
                }
            )


def _scan_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = entry["tokens_before"]
        with fs.open_input_stream(
            f"{root}/{entry['file']}", buffer_size=BATCH_BYTES
        ) as file:
            for records in _batch_records(
                read_record(file) for _ in range(entry["records"])
            ):
                starts = start + offsets_from_counts(
                    [len(record.ids) for record in records]
                )
                yield _to_record_batch(records).append_column(
                    "start", pa.array(starts[:-1])
                )
                start = starts[-1]


def _batch_records(records: Iterable[TokenRecord]) -> Iterator[list[TokenRecord]]:
    batch, size_bytes = [], 0
    for record in records:
        batch.append(record)
        size_bytes += struct.calcsize(_HEAD) + record.ids.nbytes
        if size_bytes >= BATCH_BYTES:
            yield batch
            batch, size_bytes = [], 0
    if batch:
        yield batch


def _fetch_batches(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    for batch in batches:
        for row_slice in slice_by_size(batch["length"].to_numpy(), BATCH_BYTES):
            records = {}
            for file_name, entries in batch[row_slice].to_pandas().groupby("file"):
                with fs.open_input_file(f"{root}/{file_name}") as file:
                    for row_idx, _, offset, length in entries.itertuples():
                        records[row_idx] = read_record(
                            pa.BufferReader(file.read_at(length, offset))
                        )
            yield _to_record_batch([records[row_idx] for row_idx in sorted(records)])


def _to_record_batch(records: list[TokenRecord]) -> pa.RecordBatch:
    doc_ids, ids = zip(*records)
    packed_ids = binary_array(
        np.concatenate(ids, dtype=ID_TYPE), offsets_from_counts(list(map(len, ids)))
    )
    return pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()), "ids": packed_ids})
