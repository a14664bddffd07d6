"""Packing of documents into training sequences of balanced cost.

The cost of a sequence is estimated as the sum over its pieces of
``length + length ** 2 / QUADRATIC``: attention looks only within a document, so
it grows with the square of each piece. Pieces are placed in descending length,
each into the cheapest sequence that still has room for it. A piece that fits
nowhere is cut to fill the roomiest sequence, so only the last sequence of a
group of about ``GROUP_TOKENS`` tokens can need padding.

Each task packs its own documents group by group and holds one group at a time;
nothing is shuffled. Null or empty text is a document of one token, the end token.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordino.llm.common import read_documents
from ordino.llm.tokens import encoder, read_vocabulary

SEQUENCE_TOKENS = 2048
QUADRATIC = 1024
GROUP_TOKENS = 4_000_000
END_TOKEN = 1

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_PIECES = pa.schema([
    *[(c, pa.int64()) for c in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")],
    ("ids", pa.binary()),
])


def place(lengths: list[int], room: int = SEQUENCE_TOKENS, quadratic: float = QUADRATIC) -> list[tuple[int, int, int, int, int]]:
    """(item, start in item, length, sequence, offset) for items of the given lengths,
    in as few sequences of ``room`` tokens as can hold them all."""
    n = -(-sum(lengths) // room)
    cost, left = np.zeros(n), np.full(n, room)
    placed = []

    def put(item: int, start: int, length: int, to: int) -> None:
        placed.append((item, start, length, to, int(room - left[to])))
        left[to] -= length
        cost[to] += length + length**2 / quadratic

    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        start, rest = 0, lengths[item]
        while rest:
            cheapest = int(np.argmin(np.where(left >= rest, cost, np.inf)))
            if left[cheapest] < rest:
                cheapest = int(np.argmax(left))
            length = min(rest, int(left[cheapest]))
            put(item, start, length, cheapest)
            start, rest = start + length, rest - length
    return placed


def _pack(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    encode = encoder(vocabulary).encode
    end = np.array([END_TOKEN], "<u4").tobytes()
    sequence = TaskContext.get().partitionId() << 32
    held: list[tuple[int | None, int, int, bytes]] = []  # doc_id, start, tokens of the document, ids
    tokens = 0

    def rows(out: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _PIECES)], schema=_PIECES)

    def pack_held() -> Iterator[pa.RecordBatch]:
        nonlocal sequence, tokens
        out = []
        for item, start, length, to, offset in place([len(h[3]) // 4 for h in held]):
            doc_id, first, total, ids = held[item]
            out.append((doc_id, first + start, length, total, sequence + to, offset, ids[4 * start : 4 * (start + length)]))
        sequence += -(-tokens // SEQUENCE_TOKENS)
        held.clear()
        tokens = 0
        for at in range(0, len(out), 2000):
            yield rows(out[at : at + 2000])

    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            doc_id, ids = doc_id.as_py(), encode(text.as_py()) + end
            total = len(ids) // 4
            whole = total - total % SEQUENCE_TOKENS
            out = []
            for start in range(0, whole, SEQUENCE_TOKENS):  # fills a sequence alone
                out.append((doc_id, start, SEQUENCE_TOKENS, total, sequence, 0, ids[4 * start : 4 * (start + SEQUENCE_TOKENS)]))
                sequence += 1
            for at in range(0, len(out), 2000):
                yield rows(out[at : at + 2000])
            if whole < total:
                held.append((doc_id, whole, total, ids[4 * whole :]))
                tokens += total - whole
            if tokens >= GROUP_TOKENS:
                yield from pack_held()
    if held:
        yield from pack_held()


def pack(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """One row for each piece of a document: where it begins in its document, the
    sequence it lies in and the place there, and its ids as little-endian
    unsigned 32-bit integers. ``docs`` needs ``doc_id`` and ``text``."""
    vocabulary = read_vocabulary(tokenizer_folder)
    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(lambda batches: _pack(batches, vocabulary), PIECES)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return pack(read_documents(spark, folder, "doc_id", "text")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
