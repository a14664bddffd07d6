"""A compact store of token ids.

Ids are kept in blocks of fixed size. A block is transposed into byte planes (all
lowest bytes, then all second bytes, ...) or bit planes, and each plane is
compressed with zstandard: high planes hold few distinct values and nearly
vanish. Planes that are zero throughout are left out.

A store is a folder of Parquet files, written and committed by Spark, so it may lie
in any file system that Spark can write. A row is a chunk of whole documents:
the index columns (``part``, ``chunk``, ``first_id``, ``n_ids``, ``doc_ids``,
``doc_tokens``) can be read without the data column ``planes``, to find the chunks of
some documents or id positions. Documents lie in ascending doc_id order (nulls
first), by part, chunk and place; rows of equal doc_id are ordered by a hash of
their text. Null or empty text is stored as its end id alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordino.llm.common import read_documents
from ordino.llm.tokens import encoder, read_vocabulary
from ordino.session import scratch_path

BLOCK_IDS = 16_384
CHUNK_IDS = 262_144
END_ID = 2

CHUNKS = ("part int, chunk int, first_id long, n_ids long, doc_ids array<long>, doc_tokens array<long>, "
          "bits boolean, planes array<array<binary>>")
_CHUNKS = pa.schema([
    ("part", pa.int32()), ("chunk", pa.int32()), ("first_id", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64())),
    ("bits", pa.bool_()), ("planes", pa.list_(pa.list_(pa.binary()))),
])
DOCUMENTS = "doc_id long, part int, start_in_part long, n_tokens long, ids binary"
_DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("start_in_part", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids", pa.binary())])


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """Compressed planes of one block, lowest first, up to the last that isn't zero."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if bits:
        planes = np.packbits(np.unpackbits(planes[:, :, None], axis=2, bitorder="little").transpose(0, 2, 1), axis=2).reshape(32, -1)
    used = int(np.flatnonzero(planes.any(axis=1)).max(initial=0)) + 1
    compress = zstandard.ZstdCompressor(level=3).compress
    return [compress(plane.tobytes()) for plane in planes[:used]]


def from_planes(planes: list[bytes], n: int, bits: bool = False) -> np.ndarray:
    """The ``n`` ids of a block."""
    expand = zstandard.ZstdDecompressor().decompress
    rows = np.zeros((32 if bits else 4, -(-n // 8) if bits else n), np.uint8)
    for row, plane in zip(rows, planes):
        row[:] = np.frombuffer(expand(plane), np.uint8)
    if bits:
        rows = np.packbits(np.unpackbits(rows, axis=1)[:, :n].reshape(4, 8, n), axis=1, bitorder="little").reshape(4, n)
    return np.ascontiguousarray(rows.T).view("<u4").ravel()


def _write_chunks(batches: Iterator[pa.RecordBatch], vocabulary: str, bits: bool) -> Iterator[pa.RecordBatch]:
    encode, end = encoder(vocabulary).encode, np.array([END_ID], "<u4").tobytes()
    part, chunk, first = TaskContext.get().partitionId(), 0, 0
    docs: list[int | None] = []
    data: list[bytes] = []

    def chunk_row() -> pa.RecordBatch:
        nonlocal chunk, first
        ids = np.frombuffer(b"".join(data), "<u4")
        planes = [to_planes(ids[at : at + BLOCK_IDS], bits) for at in range(0, len(ids), BLOCK_IDS)]
        row = (part, chunk, first, len(ids), docs[:], [len(d) // 4 for d in data], bits, planes)
        chunk, first = chunk + 1, first + len(ids)
        docs.clear()
        data.clear()
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _CHUNKS)], schema=_CHUNKS)

    size = 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            docs.append(doc_id.as_py())
            data.append(encode(text.as_py()) + end)
            size += len(data[-1]) // 4
            if size >= CHUNK_IDS:
                yield chunk_row()
                size = 0
    if docs:
        yield chunk_row()


def write_tokens(docs: DataFrame, path: str, tokenizer_folder: str | None = None, bits: bool = False) -> None:
    """Encode all texts and write them in ascending doc_id order to a new store."""
    vocabulary = read_vocabulary(tokenizer_folder)
    text = F.col("text").cast("string")
    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("tie"))
    ordered = columns.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    chunks = ordered.mapInArrow(lambda batches: _write_chunks(batches, vocabulary, bits), CHUNKS)
    chunks.write.option("compression", "none").parquet(path)


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            part, _, first, n_ids, doc_ids, doc_tokens, bits, planes = (c[row].as_py() for c in batch.columns)
            sizes = [min(BLOCK_IDS, n_ids - at) for at in range(0, n_ids, BLOCK_IDS)]
            ids = np.concatenate([from_planes(p, n, bits) for p, n in zip(planes, sizes)]).tobytes()
            ends = np.cumsum(doc_tokens).tolist()
            starts = [0, *ends[:-1]]
            n = len(doc_ids)
            yield pa.RecordBatch.from_arrays([
                pa.array(doc_ids, pa.int64()), pa.array([part] * n, pa.int32()), pa.array([first + s for s in starts], pa.int64()),
                pa.array(doc_tokens, pa.int64()), pa.array([ids[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
            ], schema=_DOCUMENTS)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit, with the end id)."""
    chunks = spark.read.schema(CHUNKS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each part file
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ids_before"))
    docs = chunks.mapInArrow(_read_chunks, DOCUMENTS)
    return docs.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("ids_before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids")


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in a newly written token store."""
    path = scratch_path(spark, "tokens")
    write_tokens(read_documents(spark, folder, "doc_id", "text"), path)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
