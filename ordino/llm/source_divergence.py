"""How the sources of a corpus differ in the terms that their documents use.

A term is a run of letters, where every character beyond ASCII is a letter; only A to Z
are lower-cased. A language keeps the terms that stand in enough of its documents.
They are found by refining prefixes: documents are counted for the first bytes of
terms, prefixes with too few documents are dropped with every term that begins so, and
the others are extended to twice their length, until only complete terms remain. Rare
terms, most of a vocabulary, are never counted in full.

Which prefixes go on is told to the tasks by a bitmap of fixed size. A false positive
in it costs a little work and is removed by the exact count of its next level.

Null texts, languages and sources count as empty text; each row is a document.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ordino.llm.common import read_documents, save

MIN_DOCUMENTS = 30
#: Bytes of the first prefixes; every level doubles them.
FIRST_PREFIX = 6
BITMAP_BITS = 1 << 26
#: Distinct items a task counts before it hands them on.
HELD_ITEMS = 400_000
#: Parts of one, and the weight of a term before any occurrence.
UNITS, PRIOR = 1_000_000_000, 5
TOP_TERMS = 50

#: Letters become lower-case, other ASCII characters blanks; bytes of non-ASCII characters stay.
TO_TERMS = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b > 127 else 32 for b in range(256))
#: Marks a prefix; no term contains it.
OPEN = b"*"
COUNTS = "lang string, source string, item binary, n long"
_COUNTS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("item", pa.binary()), ("n", pa.int64())])


def _item_key(lang: Column, item: Column) -> Column:
    """Bit of an item in the bitmap; as ``Items`` computes it."""
    return F.pmod(F.crc32(F.concat(F.encode(lang, "UTF-8"), F.lit(b"\0"), item)), F.lit(BITMAP_BITS))


def _bitmap(items: DataFrame) -> np.ndarray:
    """Bits of all ``items``, at most BITMAP_BITS / 8 bytes. The words are made on Spark."""
    words = items.select(_item_key(F.col("lang"), F.col("item")).alias("at")).select(
        F.floor(F.col("at") / 64).alias("word"), F.expr("shiftleft(1L, cast(at % 64 as int))").alias("bits"))
    found = words.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bitmap.view(np.uint8)


class Items(dict):
    """Maps the terms of one language to the item to count at this level: the term itself
    if it is complete, else its prefix, or None if it was dropped before."""

    def __init__(self, lang: str, bitmap: np.ndarray | None, low: int, high: int | None):
        self.bitmap, self.low, self.high = bitmap, low, high
        self.seed = zlib.crc32(lang.encode() + b"\0")

    def _kept(self, item: bytes) -> bool:
        at = zlib.crc32(item, self.seed) % (8 * len(self.bitmap))
        return bool(self.bitmap[at >> 3] >> (at & 7) & 1)

    def __missing__(self, term: bytes) -> bytes | None:
        if self.high is None:
            item = term if self._kept(term) else None
        elif not self._kept(term[: self.low] + OPEN):
            item = None
        else:
            item = term if len(term) <= self.high else term[: self.high] + OPEN
        if len(self) < HELD_ITEMS:  # frequent terms come early
            self[term] = item
        return item


def _count_items(batches: Iterator[pa.RecordBatch], bitmap, low: int, high: int | None) -> Iterator[pa.RecordBatch]:
    """Documents of every item at one level; without ``high``, occurrences of kept terms by source."""
    bits = None if bitmap is None else bitmap.value
    items: dict[str, Items] = {}
    counts: dict[tuple[str, str], Counter] = {}

    def flush() -> pa.RecordBatch:
        group = pa.array(np.repeat(np.arange(len(counts)), [len(c) for c in counts.values()]))
        langs, sources = (pa.array([key[i] for key in counts], pa.string()).take(group) for i in (0, 1))
        items, n = (pa.array([v for c in counts.values() for v in part(c)], kind) for part, kind in ((Counter.keys, pa.binary()), (Counter.values, pa.int64())))
        batch = pa.RecordBatch.from_arrays([langs, sources, items, n], schema=_COUNTS)
        counts.clear()
        return batch

    for batch in batches:
        texts = batch.column(2).cast(pa.binary())
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts):
            terms = text.as_py().translate(TO_TERMS).split()
            item_of = items.get(lang)
            if item_of is None:
                item_of = items[lang] = Items(lang, bits, low, high)
            key = (lang, source if high is None else "")
            found = counts.get(key)
            if found is None:
                found = counts[key] = Counter()
            if high is None:
                found.update(map(item_of.__getitem__, terms))
            elif not low:
                found.update({t if len(t) <= high else t[:high] + OPEN for t in set(terms)})
            else:
                found.update(set(map(item_of.__getitem__, [t for t in set(terms) if len(t) > low])))
            found.pop(None, None)
            if sum(map(len, counts.values())) > HELD_ITEMS:
                yield flush()
    if counts:
        yield flush()


def _columns(docs: DataFrame) -> DataFrame:
    return docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))


def frequent_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``lang`` and ``item`` (UTF-8 bytes) of the terms in at least ``min_documents`` documents of a language."""
    docs, context = _columns(docs), docs.sparkSession.sparkContext
    kept, bitmap, low, high = None, None, 0, FIRST_PREFIX
    while True:
        level = docs.mapInArrow(lambda batches, b=bitmap, l=low, h=high: _count_items(batches, b, l, h), COUNTS)
        level = save(level.groupBy("lang", "item").agg(F.sum("n").alias("documents")).where(F.col("documents") >= min_documents), "frequent-items")
        is_open = F.substring("item", -1, 1) == F.lit(OPEN)
        complete, prefixes = level.where(~is_open).select("lang", "item"), level.where(is_open)
        kept = complete if kept is None else kept.unionByName(complete)
        if prefixes.isEmpty():
            return kept
        bitmap, low, high = context.broadcast(_bitmap(prefixes)), high, 2 * high


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each of ``terms`` by ``lang`` and ``source``."""
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(terms))
    counts = _columns(docs).mapInArrow(lambda batches: _count_items(batches, bitmap, 0, None), COUNTS)
    return counts.groupBy("lang", "source", "item").agg(F.sum("n").alias("n")).join(terms, ["lang", "item"], "left_semi")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNITS * (count + PRIOR) / (total + PRIOR * terms)), exact for any count."""
    wide = lambda c: c.cast("decimal(20,0)")
    return (1 + F.call_function("div", wide(count + PRIOR) * F.lit(UNITS).cast("decimal(10,0)"), wide(total + PRIOR * terms))).cast("long")


def _distances(batches: Iterator[pa.RecordBatch], sources: dict[str, tuple[list[str], list[int]]]) -> Iterator[pa.RecordBatch]:
    """Sum of absolute differences over the terms of these batches, for all pairs of a language's sources."""
    sums = {lang: np.zeros((len(names), len(names)), np.int64) for lang, (names, _) in sources.items()}
    place = {lang: {name: i for i, name in enumerate(names)} for lang, (names, _) in sources.items()}
    for batch in batches:
        for lang, entries in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            shares = np.array(sources[lang][1], np.int64)
            shares[[place[lang][e["source"]] for e in entries]] = [e["p"] for e in entries]
            sums[lang] += np.abs(shares[:, None] - shares)
    for lang, found in sums.items():
        names, n = sources[lang][0], len(found)
        if found.any():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * n * n), pa.array(np.repeat(np.array(names, object), n), pa.string()),
                                              pa.array(names * n, pa.string()), pa.array(found.ravel())], ["lang", "source", "item", "value"])


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source.

    ``part`` is ``pair`` (``item`` is another source of the language, ``value`` the summed difference of
    all terms' shares) or ``term`` (``item`` is a term used more than in the language as a whole). Every
    source of a language is compared with every other one, so sources must be few enough for that result.
    """
    terms = frequent_terms(docs, min_documents)
    counts = save(term_counts(docs, terms), "term-counts")
    groups = _columns(docs).select("lang", "source").distinct()
    totals = groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").fillna(0, ["total"])
    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    totals = save(totals.join(kept, "lang", "left").fillna(0, ["terms"]), "source-totals")
    language = totals.groupBy("lang").agg(F.sum("total").alias("lang_total"))

    absent = totals.select("lang", "source", F.when(F.col("terms") > 0, _share(F.lit(0).cast("long"), F.col("total"), F.col("terms"))).otherwise(0).alias("p"))
    sources: dict[str, tuple[list[str], list[int]]] = {}
    for row in absent.collect():  # the result holds a row for each pair of these
        names, shares = sources.setdefault(row.lang, ([], []))
        names.append(row.source)
        shares.append(row.p)

    shares = counts.join(totals, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("total"), F.col("terms")))
    by_term = shares.groupBy("lang", "item").agg(F.collect_list(F.struct("source", "p")).alias("entries")).select("lang", "entries")
    sums = by_term.mapInArrow(lambda batches: _distances(batches, sources), "lang string, source string, item string, value long")
    pairs = absent.select("lang", "source").join(absent.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    pairs = pairs.join(sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), ["lang", "source", "item"], "left").fillna(0, ["value"])

    overall = counts.groupBy("lang", "item").agg(F.sum("n").alias("lang_n")).join(language, "lang").join(kept, "lang").select(
        "lang", "item", _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"))
    marks = shares.join(overall, ["lang", "item"]).where("p > q").select("lang", "source", F.decode("item", "UTF-8").alias("item"), (F.col("p") - F.col("q")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(marks, "term").where(F.col("rank") <= top_terms))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of all documents' sources."""
    return divergence(read_documents(spark, folder, "lang", "source", "text"))
