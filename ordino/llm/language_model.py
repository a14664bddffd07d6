"""An interpolated modified Kneser-Ney language model of word pairs.

Tokens are the words of a text, with A to Z lower-cased, and one end. Training counts
words, then pairs of neighbouring words, in tasks over all documents; partial counts are
packed, dealt out by key range and added up. Ranges hold about the same number of tokens
each, and the followers of one frequent word are spread over many of them. Counts lie in
sorted hash arrays that scoring tasks map into memory, so the model may exceed their memory.

A word's own probability follows from the number of different words before it. Words that
never occurred share one place in the vocabulary. Null texts count as empty; a text is
held in memory as words while it is read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordino.llm.common import read_documents, save
from ordino.llm.hash_arrays import HashArrays, pack, total_by_key, unpack, write_array
from ordino.session import scratch_path

END = b""  # no word is empty
#: Distinct words, and pairs, that a task counts before it hands them on.
HELD_WORDS, HELD_PAIRS = 500_000, 4_000_000
#: Words looked up together, and words kept with their place by each process.
BLOCK_WORDS, CACHED_WORDS = 500_000, 1_500_000
#: Tokens behind one part of the pairs, words in one part of their statistics.
PART_TOKENS, PART_WORDS = 5_000_000, 4_000_000
#: Column of each statistic: different words before a word, and followers seen once, twice or more.
BEFORE, ONCE, TWICE, OFTEN = range(4)

PARTS = "bucket int, n long, first_key long, total long, tally array<long>, files array<string>, column int, keys binary, counts binary"
_PARTS = pa.schema([("bucket", pa.int32()), ("n", pa.int64()), ("first_key", pa.int64()), ("total", pa.int64()), ("tally", pa.list_(pa.int64())),
                    ("files", pa.list_(pa.string())), ("column", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])


def _row(**values) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([values.get(f.name)], f.type) for f in _PARTS], schema=_PARTS)


def _chunks(buckets: np.ndarray, keys: np.ndarray, counts: np.ndarray, column: int = 0) -> Iterator[pa.RecordBatch]:
    """Ascending keys and their counts, packed for each bucket."""
    cuts = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(keys)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield _row(bucket=buckets[a], column=column, keys=pack(np.diff(keys[a:b], prepend=0)), counts=pack(counts[a:b].astype(np.int64)))


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row in batch.select(["bucket", "column", "keys", "counts"]).to_pylist():
            yield row["bucket"], row["column"], np.cumsum(unpack(row["keys"], "i8")), unpack(row["counts"], "i8")


def _tally(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4, and how many are 3 or more."""
    return [*(int((counts == k).sum()) for k in (1, 2, 3, 4)), int((counts >= 3).sum())]


def _texts(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[list[bytes]]:
    for batch in batches:
        for text in batch.column(column).cast(pa.binary()):
            yield [*(text.as_py() or b"").lower().split(), END]


def _hashes(words) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64).view(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()

    def flush() -> Iterator[pa.RecordBatch]:
        keys, totals = total_by_key(_hashes(counts), np.fromiter(counts.values(), np.int64))
        counts.clear()
        return _chunks(((keys >> 32) + (1 << 31)) * parts >> 32, keys, totals)

    for words in _texts(batches):
        counts.update(words)
        if len(counts) > HELD_WORDS:
            yield from flush()
    if counts:
        yield from flush()


def _merge(batches: Iterator[pa.RecordBatch]) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, distinct keys and counts of the one bucket in this task."""
    chunks = list(_read_chunks(batches))
    if not chunks:
        return 0, np.empty(0, np.int64), np.empty(0, np.int64)
    return chunks[0][0], *total_by_key(np.concatenate([c[2] for c in chunks]), np.concatenate([c[3] for c in chunks]))


def _write_words(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    bucket, keys, counts = _merge(batches)
    if len(keys):
        before = np.cumsum(counts) - counts
        yield _row(bucket=bucket, n=len(keys), first_key=keys[0], total=counts.sum(), files=[write_array(folder, c) for c in (keys, counts, before)])


class Vocabulary:
    """Places of words in the sorted array; frequent words come from a bounded cache."""

    def __init__(self, words: HashArrays):
        self.words, self.cache = words, {}

    def places(self, words: list[bytes]) -> np.ndarray:
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        new = list(set(words).difference(self.cache))
        hashes = _hashes(new)
        order = np.argsort(hashes)
        found = np.empty(len(new), np.int64)
        found[order] = self.words.find(hashes[order])
        self.cache.update(zip(new, found.tolist()))
        return np.fromiter(map(self.cache.__getitem__, words), np.int64, len(words))


def _blocks(texts: Iterator[list[bytes]], vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Places of many texts' tokens, of the tokens before them (a text's first follows the
    place after all words), and where each text starts."""
    words: list[bytes] = []
    starts: list[int] = []

    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        places = vocabulary.places(words)
        before = np.roll(places, 1)
        before[starts] = len(vocabulary.words)
        result = places, before, np.array(starts)
        words.clear()
        starts.clear()
        return result

    for text in texts:
        starts.append(len(words))
        words += text
        if len(words) > BLOCK_WORDS:
            yield block()
    if words:
        yield block()


def _count_pairs(batches: Iterator[pa.RecordBatch], words: HashArrays, texts: int, tokens: int) -> Iterator[pa.RecordBatch]:
    held: list[np.ndarray] = []

    def flush() -> Iterator[pa.RecordBatch]:
        keys, counts = total_by_key(np.concatenate(held))
        held.clear()
        first, inverse = np.unique(keys >> 32, return_inverse=True)
        known = first[first < len(words)]
        before, size = np.full(len(first), float(tokens)), np.full(len(first), float(texts))
        before[: len(known)], size[: len(known)] = words.take("before", known), words.take("count", known)
        at = before[inverse] + size[inverse] * ((keys & 0xFFFFFFFF) / (len(words) + 1))
        return _chunks((at / PART_TOKENS).astype(np.int64), keys, counts)

    for places, before, _ in _blocks(_texts(batches), Vocabulary(words)):
        held.append(before << 32 | places)
        if sum(map(len, held)) > HELD_PAIRS:
            yield from flush()
    if held:
        yield from flush()


def _write_pairs(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    bucket, keys, counts = _merge(batches)
    if not len(keys):
        return
    files = [write_array(folder, keys), write_array(folder, counts.astype("f4"))]
    yield _row(bucket=bucket, n=len(keys), first_key=keys[0], total=counts.sum(), tally=_tally(counts), files=files)
    seen = {BEFORE: keys & 0xFFFFFFFF, ONCE: keys[counts == 1] >> 32, TWICE: keys[counts == 2] >> 32, OFTEN: keys[counts >= 3] >> 32}
    for column, places in seen.items():
        places, n = total_by_key(places)
        yield from _chunks(places // PART_WORDS, places, n, column)


def _write_statistics(batches: Iterator[pa.RecordBatch], folder: str, places: int) -> Iterator[pa.RecordBatch]:
    totals = None
    for bucket, column, keys, counts in _read_chunks(batches):
        start = bucket * PART_WORDS
        if totals is None:
            totals = np.zeros((4, min(PART_WORDS, places - start)), np.int64)
        totals[column, keys - start] += counts
    if totals is not None:
        yield _row(bucket=bucket, n=totals.shape[1], first_key=start, tally=_tally(totals[BEFORE]), files=[write_array(folder, t.astype("f4")) for t in totals])


def _discounts(tally: list[int]) -> np.ndarray:
    """What counts of 0, 1, 2 and 3 or more give up, estimated from how many counts are 1 to 4.
    Too few counts for that get fixed discounts."""
    once, twice, thrice, four = tally[:4]
    if min(once, twice, thrice) > 0:
        y = once / (once + 2 * twice)
        found = np.array([0, 1 - 2 * y * twice / once, 2 - 3 * y * thrice / twice, 3 - 4 * y * four / thrice])
        if (found[1:] > 0).all():
            return found
    return np.array([0, 0.5, 1.0, 1.5])


@dataclass
class LanguageModel:
    """Counts of a corpus; only the lists of parts are held here."""

    words: HashArrays
    pairs: HashArrays
    statistics: HashArrays
    texts: int
    tokens: int
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    #: Share of the words' probability that is spread evenly.
    even_share: float

    def log_probabilities(self, places: np.ndarray, before: np.ndarray) -> np.ndarray:
        """log10 of each token's probability after the one before it; unknown words have place -1."""
        unique, inverse = np.unique(np.concatenate([places, before]), return_inverse=True)
        known = unique >= 0
        statistics = np.zeros((4, len(unique)))
        if len(self.statistics):
            for column in range(4):
                statistics[column, known] = self.statistics.take(str(column), unique[known])
        total = np.zeros(len(unique))
        words = known & (unique < len(self.words))
        total[words] = self.words.take("count", unique[words])
        total[unique == len(self.words)] = self.texts
        different = statistics[BEFORE]
        alone = self.even_share / (len(self.words) + 1) + self._less(different, self.word_discounts) / max(len(self.pairs), 1)
        passed_on = np.where(total > 0, self.pair_discounts[1:] @ statistics[ONCE:] / np.maximum(total, 1), 1)
        of_word, of_before = inverse[: len(places)], inverse[len(places) :]

        pairs, of_pair = np.unique(np.where((places >= 0) & (before >= 0), before << 32 | places, -1), return_inverse=True)
        at = self.pairs.find(pairs)
        counts = np.zeros(len(pairs))
        counts[at >= 0] = self.pairs.take("count", at[at >= 0])
        direct = self._less(counts, self.pair_discounts)[of_pair] / np.maximum(total[of_before], 1)
        return np.log10(direct + passed_on[of_before] * alone[of_word])

    @staticmethod
    def _less(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
        return counts - discounts[np.minimum(counts, 3).astype(int)]


def _parts(df: DataFrame, columns: dict[str, str], based: str | None = None) -> tuple[HashArrays, list]:
    """The store that the part rows of ``df`` describe. Values of column ``based`` count on from part to part."""
    rows = df.where("files is not null").drop("keys", "counts").orderBy("bucket").collect()  # one row for each file of millions of keys
    parts, total = [], 0
    for row in rows:
        parts.append({"n": row.n, "first_key": row.first_key, "base": {based: total}, **dict(zip(columns, row.files))})
        total += row.total or 0
    return HashArrays(parts, columns), rows


def fit(docs: DataFrame) -> LanguageModel:
    """Count all texts in ``docs``."""
    spark = docs.sparkSession
    folder = scratch_path(spark, "language-model")
    texts = docs.select(F.col("text").cast("string"))
    n = 4 * max(1, texts.rdd.getNumPartitions())
    counted = texts.mapInArrow(lambda b: _count_words(b, n), PARTS).repartitionById(n, "bucket").mapInArrow(lambda b: _write_words(b, folder), PARTS)
    words, rows = _parts(save(counted, "word-parts"), {"key": "i8", "count": "i8", "before": "i8"}, "before")
    if len(words) >= 1 << 31:
        raise ValueError("A pair's key has room for 2^31 different words")
    tokens = sum(row.total for row in rows)
    end = words.find(_hashes([END]))
    n_texts = int(words.take("count", end)[0]) if len(words) else 0

    n = (tokens + n_texts) // PART_TOKENS + 1
    counted = texts.mapInArrow(lambda b: _count_pairs(b, words, n_texts, tokens), PARTS).repartitionById(n, "bucket")
    counted = save(counted.mapInArrow(lambda b: _write_pairs(b, folder), PARTS), "pair-parts")
    pairs, rows = _parts(counted, {"key": "i8", "count": "f4"})
    places = len(words) + 1
    chunks = counted.where("files is null").repartitionById(places // PART_WORDS + 1, "bucket")
    statistics, word_rows = _parts(save(chunks.mapInArrow(lambda b: _write_statistics(b, folder, places), PARTS), "word-statistics"), {str(c): "f4" for c in range(4)})

    tally, word_tally = ([sum(t) for t in zip(*(row.tally for row in found))] or [0] * 5 for found in (rows, word_rows))
    word_discounts = _discounts(word_tally)
    given_up = word_discounts[1:] @ np.array([word_tally[0], word_tally[1], word_tally[4]])
    return LanguageModel(words, pairs, statistics, n_texts, tokens, _discounts(tally), word_discounts, given_up / len(pairs) if len(pairs) else 1.0)


SCORES = "n_tokens long, n_known long, base_score double, score double"
_SCORES = [("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())]


def _score(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(model.words)
    seen: list[pa.RecordBatch] = []

    def texts() -> Iterator[list[bytes]]:
        for batch in batches:
            ids = batch.select([0])
            for i, words in enumerate(_texts([batch], 1)):
                seen.append(ids.slice(i, 1))
                yield words

    for places, before, starts in _blocks(texts(), vocabulary):
        ids = pa.Table.from_batches(seen).combine_chunks().to_batches()[0].column(0)
        seen.clear()
        unique, inverse = np.unique(places, return_inverse=True)
        counts = np.zeros(len(unique))
        counts[unique >= 0] = model.words.take("count", unique[unique >= 0])
        base = np.log10((counts + 0.5) / (model.tokens + 0.5 * (len(model.words) + 1)))[inverse]
        values = [np.diff(starts, append=len(places)), np.add.reduceat((places >= 0).astype(np.int64), starts),
                  np.add.reduceat(base, starts), np.add.reduceat(model.log_probabilities(places, before), starts)]
        yield pa.RecordBatch.from_arrays([ids, *map(pa.array, values)], ["doc_id", *(name for name, _ in _SCORES)])


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Tokens, known tokens, and log10 probabilities of every text: ``base_score`` of its words alone
    with 0.5 added to each count, ``score`` by the model; ``perplexity`` is the model's for a token."""
    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scored = columns.mapInArrow(lambda batches: _score(batches, model), f"doc_id long, {SCORES}")
    return scored.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model of four fifths of them; the others are held out."""
    docs = read_documents(spark, folder, "doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    model = fit(docs.where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                                     "base_score", "score", "perplexity")
