"""Documents that contain benchmark items, exactly or with small edits.

Texts are compared by their words alone: letters and digits in lower case, with one
space for whatever stands between them, so that typographic quotes and dashes match
plain ones. An item may differ from its copy in a document by a number of edits that
grows with its length and is 0 for short items (``allowed_edits``), whose words must
stand in the document unchanged, in order and whole. An item is split into one piece
more than that number; whatever the edits, one piece is then
found unchanged. All pieces of a block of items are searched in one pass over each
document. The same argument holds for each half, quarter and so on of an item, so
a hit is checked on growing parts around the piece, by Myers' bit-parallel edit
distance, and most false hits end at the first.

An item without an id is known by a negative hash of its text. The benchmark is sent to
the tasks in blocks of at most BLOCK_BYTES, with one pass over the documents for each.
Null or empty documents and items match nothing.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordino.llm.common import free_name, read_documents

BLOCK_BYTES = 4_000_000
WORD = re.compile(r"[^\W_]+")


def spaced_words(text: str | None) -> str:
    """The words of ``text`` with a space before and after each; a space if there is none."""
    return " ".join(["", *WORD.findall((text or "").lower()), ""])


def allowed_edits(length: int) -> int:
    """One edit in ten characters; fewer below 50, where items look more alike, and none below 30."""
    return min(length, max(0, 2 * length - 50)) // 10


class Part:
    """A part of an item, with the most edits at which it is still worth looking on."""

    def __init__(self, text: str, start: int, edits: int):
        self.start, self.edits, self.size = start, edits, len(text)
        self.places: dict[str, int] = {}
        for i, c in enumerate(text):
            self.places[c] = self.places.get(c, 0) | 1 << i

    def distance(self, text: str) -> int:
        """Least edit distance between this part and any substring of ``text``."""
        full, last = (1 << self.size) - 1, 1 << self.size - 1
        up, down, score, best = full, 0, self.size, self.size
        for c in text:
            equal = self.places.get(c, 0)
            across = (((equal & up) + up) ^ up) | equal
            vertical = equal | down
            more, less = down | (full & ~(across | up)), up & across
            if more & last:
                score += 1
            elif less & last:
                score -= 1
                best = min(best, score)
            more, less = more << 1 & full, less << 1 & full
            up, down = less | (full & ~(vertical | more)), more & vertical
        return best


class Search:
    """All items of one block, given by their spaced words."""

    def __init__(self, items: list[tuple[int, str]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        pieces: dict[str, list[tuple[int, int, list[Part]]]] = {}
        for item_id, text in items:
            n = allowed_edits(len(text)) + 1
            cuts = [i * len(text) // n for i in range(n + 1)]

            def split(low: int, high: int, around: list[Part]) -> None:
                around = [Part(text[cuts[low] : cuts[high]], cuts[low], high - low - 1), *around]
                if high - low == 1:
                    pieces.setdefault(text[cuts[low] : cuts[high]], []).append((item_id, cuts[low], around[1:] or around))
                else:
                    split(low, (low + high) // 2, around)
                    split((low + high) // 2, high, around)

            split(0, n, [])
        for piece, found in pieces.items():
            self.automaton.add_word(piece, (len(piece), found))
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> dict[int, int]:
        """Least edit distance of each item that ``text`` contains."""
        plain, best = spaced_words(text), {}
        if not len(self.automaton):
            return best
        for end, (size, found) in self.automaton.iter(plain):
            for item_id, offset, around in found:
                if best.get(item_id) == 0:
                    continue
                origin = end + 1 - size - offset
                for part in around:
                    low = origin + part.start - part.edits
                    distance = part.distance(plain[max(0, low) : max(0, low + part.size + 2 * part.edits)])
                    if distance > part.edits:
                        break
                else:
                    best[item_id] = min(distance, best.get(item_id, distance))
        return best


_searches: dict[str, Search] = {}
FOUND = "array<struct<item_id:long,distance:int>>"
_FOUND = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        plain = spaced_words(text)
        if plain.strip():
            if item_id is None:
                item_id = -1 - (xxhash.xxh64(plain.encode()).intdigest() >> 1)
            if block and size + len(plain) > BLOCK_BYTES:
                yield block
                block, size = [], 0
            block.append((item_id, plain))
            size += len(plain)
    if block:
        yield block


def mark_items(docs: DataFrame, items: list[tuple[int, str]], name: str) -> DataFrame:
    """``docs`` with a column ``name`` of the items found in ``text`` and their distances."""
    sent, key = docs.sparkSession.sparkContext.broadcast(items), uuid.uuid4().hex

    def find(text: pa.Array) -> pa.Array:
        if key not in _searches:  # once for each Python process
            _searches.clear()
            _searches[key] = Search(sent.value)
        search = _searches[key]
        return pa.array([[{"item_id": i, "distance": d} for i, d in sorted(search.find(x.as_py()).items())] for x in text], _FOUND)

    return docs.withColumn(name, F.arrow_udf(find, FOUND)(F.col("text").cast("string")))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, distance) for every item that a document contains."""
    docs, found = docs.select("doc_id", "text"), None
    for items in _blocks(benchmark):
        rows = mark_items(docs, items, "found").select("doc_id", F.inline("found"))
        found = rows if found is None else found.unionByName(rows)
    return docs.select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0).alias("distance")).limit(0) if found is None else found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, unchanged."""
    name, columns = free_name(docs, "found"), [F.col(f"`{c}`") for c in docs.columns]
    for items in _blocks(benchmark):
        docs = mark_items(docs, items, name).where(F.size(name) == 0).select(*columns)
    return docs


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items, and with how many edits."""
    benchmark = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    return find_benchmark_items(read_documents(spark, folder, "doc_id", "text"), benchmark)
