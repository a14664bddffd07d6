"""Removal of passages that occur earlier in the corpus.

A string of MATCH bytes is a repeat if it also starts at an earlier place: in a
document of smaller id, or earlier in the same one. Every byte that a repeat covers
is removed. Matches never cross documents, and all are judged on the input texts.

Sorting all suffixes would place equal strings side by side, but takes many times
the size of the text. Here few strings stand for the rest:

1. Each start is assigned to the gram of GRAM bytes with the smallest hash in its
   string. Starts side by side share one, so a document falls into runs of about 40
   starts, each within one string of at most 176 bytes. Equal strings have the same
   smallest gram at the same distance.
2. Runs are sorted by gram, string and place. A run equal to the one before it is a
   repeat as a whole. A gram met in a single string has no other repeats.
3. Where one gram has several strings, as at the edges of copied passages, these
   strings' starts are sorted one by one.

Runs and starts are sorted by Spark, which spills to disk, and hold hashes only. Text
is shuffled once, to be read beside its runs. Strings are compared by two 64-bit
hashes. Null or empty text has no bytes. Document ids must be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordino.llm.common import read_documents, save

MATCH = 100
GRAM = 24
STARTS = MATCH - GRAM + 1  # the most starts that can share a gram
PIECE = 1 << 21  # starts of a long text hashed at a time

_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
_SHIFT = np.uint64(32)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _SHIFT)) * _A
    x = (x ^ (x >> _SHIFT)) * _B
    return x ^ (x >> _SHIFT)


def gram_hashes(data: bytes) -> np.ndarray:
    """A hash of the GRAM bytes from each place."""
    words = np.ndarray((len(data) - 7,), "<u8", data, 0, (1,))
    return _mix(words[:-16] * _A + words[8:-8] * _B + words[16:] * _C)


def string_hashes(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the MATCH bytes from each of ``starts``."""
    total = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, MATCH - GRAM, GRAM), MATCH - GRAM):
        total = _mix(total + grams[starts + offset])
    return total


def sliding(values: np.ndarray, extreme: np.ufunc) -> np.ndarray:
    """The smallest or largest (``extreme``) of each STARTS neighbours."""
    width = 1
    while 2 * width <= STARTS:
        values = extreme(values[:-width], values[width:])
        width *= 2
    rest = STARTS - width
    return extreme(values[:-rest], values[rest:]) if rest else values


def in_periodic_text(grams: np.ndarray, low: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether a run of starts may hold equal strings: some smallest gram then occurs
    twice within the run's string, with no other smallest gram between."""
    edge = np.zeros(STARTS - 1, np.uint64)
    place = np.flatnonzero(sliding(np.concatenate([edge, low, edge]), np.maximum) == grams)
    twice = np.concatenate([[0], np.cumsum(grams[place[1:]] == grams[place[:-1]])])
    inside = np.searchsorted(place, first), np.searchsorted(place, last + STARTS) - 1
    return twice[np.maximum(inside[1], inside[0])] > twice[inside[0]]


def runs(data: bytes) -> tuple[np.ndarray, ...]:
    """(gram, string, start, starts, own) for the runs of one text. ``own`` marks runs
    that repeat an earlier one of the same text, neighbours joined."""
    found = []
    for at in range(0, max(0, len(data) - MATCH + 1), PIECE):
        grams = gram_hashes(data[at : at + PIECE + MATCH - 1])
        low = sliding(grams, np.minimum)
        first = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
        size = np.diff(first, append=len(low))
        periodic = in_periodic_text(grams, low, first, first + size - 1)
        if periodic.any():
            one_each = np.flatnonzero(np.repeat(periodic, size))
            first = np.concatenate([first[~periodic], one_each])
            size = np.concatenate([size[~periodic], np.ones(len(one_each), np.int64)])
            order = np.argsort(first, kind="stable")
            first, size = first[order], size[order]
        ends = string_hashes(grams, first), string_hashes(grams, first + size - 1)
        found.append((low[first], _mix(ends[0] * _A + ends[1] * _B + size.astype(np.uint64)), first + at, size))
    if not found:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    gram, string, start, size = (np.concatenate(c) for c in zip(*found))
    own = np.ones(len(start), bool)
    own[np.unique(string, return_index=True)[1]] = False
    if own.any():
        joined = own.copy()
        joined[1:] &= own[:-1]  # goes on from a repeat before it
        joined[0] = False
        total = np.add.reduceat(size, np.flatnonzero(~joined))
        gram, string, start, own, size = gram[~joined], string[~joined], start[~joined], own[~joined], total
    return gram.view(np.int64), string.view(np.int64), start, size, own


RUNS = "gram long, string long, doc_id long, start long, size long, own boolean"
_RUNS = pa.schema([(c, pa.int64()) for c in ("gram", "string", "doc_id", "start", "size")] + [("own", pa.bool_())])


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held, rows = [], 0
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            gram, string, start, size, own = runs((text.as_py() or "").encode())
            held.append((gram, string, np.full(len(gram), doc_id.as_py(), np.int64), start, size, own))
            rows += len(gram)
            if rows > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*held)], schema=_RUNS)
                held, rows = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(f.type.to_pandas_dtype())) for c, f in zip(zip(*held), _RUNS)], schema=_RUNS)


STRINGS = "gram long, doc_id long, start long, strings array<long>"
_STRINGS = pa.schema([*[(c, pa.int64()) for c in ("gram", "doc_id", "start")], ("strings", pa.list_(pa.int64()))])


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the strings from all starts of the given runs, in a row for each stretch of one gram."""
    for batch in batches:
        for doc_id, text, listed in zip(*batch.columns):
            data = text.as_py().encode()
            gram, first, size = (listed.values.field(i).to_numpy() for i in range(3))
            order = np.argsort(first)
            gram, first, size = gram[order], first[order], size[order]
            start = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
            gram, piece = np.repeat(gram, size), start // PIECE
            for n in np.unique(piece):
                inside, at = piece == n, int(n) * PIECE
                grams = gram_hashes(data[at : at + PIECE + MATCH - 1])
                own, place = gram[inside], start[inside]
                stretch = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (place[1:] != place[:-1] + 1)]))
                strings = pa.ListArray.from_arrays(
                    pa.array(np.append(stretch, len(own)), pa.int32()), pa.array(string_hashes(grams, place - at).view(np.int64)))
                columns = own[stretch], np.full(len(stretch), doc_id.as_py(), np.int64), place[stretch]
                yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in columns), strings.cast(_STRINGS[3].type)], schema=_STRINGS)


def repeated_starts(docs: DataFrame) -> DataFrame:
    """(doc_id, repeats): for each document with repeats, ranges of starts (start, size)."""
    found = docs.where("doc_id is not null").mapInArrow(_find_runs, RUNS)
    by_gram = Window.partitionBy("gram")
    same = F.coalesce(F.lag("string").over(by_gram.orderBy("string", "doc_id", "start")) == F.col("string"), F.lit(False))
    several = F.min("string").over(by_gram) != F.max("string").over(by_gram)
    # a text's own repeats are settled; their gram is replaced so that they count nowhere
    found = found.withColumn("gram", F.when(F.col("own"), F.xxhash64("doc_id", "start")).otherwise(F.col("gram")))
    judged = found.select("*", (F.col("own") | same).alias("repeat"), several.alias("several"))
    judged = save(judged.where("repeat or several").select("gram", "doc_id", "start", "size", "repeat"), "runs")

    open_runs = judged.where("not repeat").groupBy("doc_id").agg(F.collect_list(F.struct("gram", "start", "size")).alias("runs"))
    strings = docs.join(open_runs, "doc_id").select("doc_id", "text", "runs").mapInArrow(_single_strings, STRINGS)
    single = strings.repartition("gram").select("gram", "doc_id", "start", F.posexplode("strings").alias("offset", "string"))
    single = single.select("gram", "doc_id", (F.col("start") + F.col("offset")).alias("start"), "string")
    place = F.row_number().over(Window.partitionBy("gram", "string").orderBy("doc_id", "start"))
    single = single.withColumn("place", place).where("place > 1").select("doc_id", "start", F.lit(1).cast("long").alias("size"))
    return judged.where("repeat").select("doc_id", "start", "size").unionByName(single).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "size")).alias("repeats"))


_CUT = pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])


def _cut(text: pa.Array, repeats: pa.Array) -> pa.Array:
    rows = []
    for x, ranges in zip(text, repeats):
        data = (x.as_py() or "").encode()
        if not ranges.is_valid:
            rows.append((data, 0, 0))
            continue
        start, size = (ranges.values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        edges = np.zeros(len(data) + 1, np.int32)
        np.add.at(edges, start, 1)
        np.add.at(edges, start + size + MATCH - 1, -1)
        covered = np.cumsum(edges[:-1]) > 0
        spans = int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum())
        rows.append((np.frombuffer(data, np.uint8)[~covered].tobytes(), int(covered.sum()), spans))
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 3, _CUT)], fields=list(_CUT))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, kept, n_removed, n_spans) for all ``docs``: the remaining UTF-8 bytes, and
    how many were removed in how many stretches."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    cut = F.arrow_udf(_cut, "struct<kept:binary,n_removed:long,n_spans:long>")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.join(repeated_starts(docs), "doc_id", "left").select("doc_id", size.alias("n_bytes"), cut("text", "repeats").alias("c")).select("doc_id", "n_bytes", "c.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the passages that occur earlier."""
    return remove_repeats(read_documents(spark, folder, "doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
