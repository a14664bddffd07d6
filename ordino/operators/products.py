"""Products of vectors with a large sparse matrix, for many vectors at once.

Ids are numbered and dealt over parts, which cuts the matrix into tiles. The entries of a tile are
packed once and stay with one task, and vectors are packed by part. A product sends each part of the
vectors to the tiles that need it, and adds up what these give. So a round moves a number for each vertex
and part, not a row for each entry, and a task holds one tile and one part of the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordino.operators.iterate import RoundStore
from ordino.operators.ordering import add_position

#: Entries of a tile, and bytes that one part of all vectors may take.
TILE_ENTRIES, PART_BYTES = 4_000_000, 64 << 20
#: Vectors of a block.
BLOCK = 256
#: A tile is multiplied as a full table when it has at most this many places for each entry.
FULL = 32

#: The vectors of a block in one part, one after the other; their numbers count ``factor`` times.
VECTORS = "block int, part int, factor double, numbers binary"


def number_ids(ids: DataFrame, store: RoundStore, name: str = "numbers") -> DataFrame:
    """``id, no``: the distinct ``id`` of a table, numbered from 0."""
    return store.save_table(name, add_position(ids, ["id"], "no").select("id", (F.col("no") - 1).cast("int").alias("no")))


def _vector_rows(block: list[int], part: list[int], numbers: list[np.ndarray]) -> pa.Table:
    return pa.table({
        "block": pa.array(block, pa.int32()), "part": pa.array(part, pa.int32()), "factor": pa.array([1.0] * len(block), pa.float64()),
        "numbers": pa.array([np.ascontiguousarray(x).data.cast("B") for x in numbers], pa.binary()),
    })


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries that follow each other in one tile as one row."""
    for batch in batches:
        tile, *columns = (c.to_numpy() for c in batch.columns)
        cuts = [*np.flatnonzero(np.diff(tile, prepend=-1)), len(tile)]
        spans = list(zip(cuts, cuts[1:]))
        packed = [pa.array([c[a:b].tobytes() for a, b in spans], pa.binary()) for c in columns]
        yield pa.RecordBatch.from_arrays([pa.array([tile[a] for a, _ in spans], pa.int32()), *packed], ["tile", "src", "dst", "p"])


@dataclass
class Tiles:
    """A square matrix over ``n`` numbered ids, for products with up to ``vectors`` vectors."""

    tiles: DataFrame
    n: int
    parts: int
    vectors: int

    @property
    def width(self) -> int:
        """Vectors of each block; the last block is filled up with zeros."""
        return max(math.ceil(self.vectors / max(math.ceil(self.vectors / BLOCK), 1)), 1)

    @property
    def sizes(self) -> list[int]:
        """Ids of each part."""
        return [len(range(part, self.n, self.parts)) for part in range(self.parts)]

    def pack(self, values: DataFrame) -> DataFrame:
        """Vectors from ``vector, no, value``, with vectors and ids numbered from 0 and zeros left out."""
        width, sizes = self.width, self.sizes

        def fill(key: tuple, rows: pa.Table) -> pa.Table:
            block, part = (k.as_py() for k in key)
            at, place, value = (rows[c].to_numpy() for c in ("at", "place", "value"))
            numbers = np.bincount(at.astype(np.int64) * sizes[part] + place, value, width * sizes[part])
            return _vector_rows([block], [part], [numbers])

        placed = values.select(
            F.expr(f"int(vector div {width})").alias("block"), (F.col("no") % self.parts).cast("int").alias("part"),
            (F.col("vector") % width).cast("int").alias("at"), F.expr(f"int(no div {self.parts})").alias("place"), F.col("value").cast("double").alias("value"),
        )
        return placed.groupBy("block", "part").applyInArrow(fill, VECTORS)

    def unpack(self, vectors: DataFrame) -> DataFrame:
        """``vector, no, value`` of all numbers but zeros."""
        width, sizes, parts = self.width, self.sizes, self.parts

        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, part, factor, numbers in zip(*(c.to_pylist() for c in batch.columns)):
                    table = np.frombuffer(numbers).reshape(width, sizes[part]) * factor
                    for begin in range(0, width, 16):
                        at, place = np.nonzero(table[begin : begin + 16])
                        value = table[begin + at, place]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array((block * width + begin + at).astype(np.int32)), pa.array((place * parts + part).astype(np.int32)), pa.array(value)],
                            ["vector", "no", "value"],
                        )

        return vectors.mapInArrow(rows, "vector int, no int, value double")

    def multiply(self, vectors: DataFrame, plus: DataFrame | None = None) -> DataFrame:
        """``vectors`` times the matrix: ``value(v) = sum over entries u, v of value(u) * p(u, v)``, and ``plus`` added."""
        parts, sizes = self.parts, self.sizes

        def times(key: tuple, entries: pa.Table, sent: pa.Table) -> pa.Table:
            start, end = divmod(key[0].as_py(), parts)
            rows, columns = sizes[start], sizes[end]
            src, dst = (np.frombuffer(b"".join(entries[c].to_pylist()), np.int32) for c in ("src", "dst"))
            p = np.frombuffer(b"".join(entries["p"].to_pylist()))
            if not len(src) or not sent.num_rows:
                return _vector_rows([], [], [])
            full = None
            if rows * columns <= FULL * len(src):
                full = np.bincount(src.astype(np.int64) * columns + dst, p, rows * columns).reshape(rows, columns)
            products = []
            for factor, numbers in zip(sent["factor"].to_pylist(), sent["numbers"]):
                x = np.frombuffer(numbers.as_buffer()).reshape(-1, rows) * factor
                products.append(x @ full if full is not None else np.stack([np.bincount(dst, p * v[src], columns) for v in x]))
            return _vector_rows(sent["block"].to_pylist(), [end] * len(products), products)

        def add(rows: pa.Table) -> pa.Table:
            total = 0.0
            for factor, numbers in zip(rows["factor"].to_pylist(), rows["numbers"]):
                total = total + np.frombuffer(numbers.as_buffer()) * factor
            return _vector_rows([rows["block"][0].as_py()], [rows["part"][0].as_py()], [total])

        ends = F.explode(F.sequence(F.col("part") * parts, F.col("part") * parts + parts - 1)).alias("tile")
        sent = vectors.select(ends, "block", "factor", "numbers")
        given = self.tiles.groupBy("tile").cogroup(sent.groupBy("tile")).applyInArrow(times, VECTORS)
        if plus is not None:
            given = given.unionByName(plus)
        return given.groupBy("block", "part").applyInArrow(add, VECTORS)

    def unpersist(self) -> None:
        self.tiles.unpersist()


def measure(vectors: DataFrame, how: Callable[..., float], before: DataFrame | None = None) -> list[float]:
    """``how`` of the numbers of each block and part, and of those that it had ``before``, if given."""
    both = vectors.select("factor", "numbers")
    if before is not None:
        old = before.select("block", "part", F.col("factor").alias("old_factor"), F.col("numbers").alias("old_numbers"))
        both = vectors.join(old, ["block", "part"], "left").select("factor", "numbers", "old_factor", "old_numbers")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for factor, numbers, *old in zip(*batch.columns):
                new = np.frombuffer(numbers.as_buffer()) * factor.as_py()
                if old:
                    old = [np.frombuffer(old[1].as_buffer()) * old[0].as_py() if old[1].is_valid else np.zeros_like(new)]
                found.append(float(how(new, *old)))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.float64())], ["found"])

    return [row.found for row in both.mapInArrow(each, "found double").collect()]


def tile_matrix(entries: DataFrame, numbers: DataFrame, store: RoundStore, vectors: int = 1) -> Tiles:
    """The matrix of ``entries`` (``src, dst, p``) over the ids of ``numbers`` (``id, no``), kept in memory or on disk until released."""
    spark = store.spark
    numbered = entries.join(numbers.toDF("src", "a"), "src").join(numbers.toDF("dst", "b"), "dst")
    numbered = store.save_table("entries", numbered.select("a", "b", F.col("p").cast("double").alias("p")))
    n = numbers.count()
    parts = max(math.ceil(math.sqrt(numbered.count() / TILE_ENTRIES)), math.ceil(n * vectors * 8 / PART_BYTES), 1)
    tile = (F.col("a") % parts * parts + F.col("b") % parts).cast("int").alias("tile")
    placed = numbered.select(tile, F.expr(f"int(a div {parts})").alias("src"), F.expr(f"int(b div {parts})").alias("dst"), "p")
    packed = placed.repartition("tile", F.col("src") % 8).sortWithinPartitions("tile").mapInArrow(_pack, "tile int, src binary, dst binary, p binary")
    packed = store.save_table("tiles", packed)
    # An adaptive plan doesn't tell how its cached rows are partitioned, and every product would shuffle them again.
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        kept = packed.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "tile").sortWithinPartitions("tile").persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    return Tiles(kept, n, parts, vectors)
