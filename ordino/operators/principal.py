"""Principal components of large sparse tables.

The covariance matrix is never built. Spark multiplies a block of vectors by it, which is
two joins of the table's entries with values by column and by row, and the results span a space
that soon holds the leading directions (a restarted block Krylov method). Vectors are stored as
rows by column id; only products between vectors, a few dozen numbers squared, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordino.operators.iterate import RoundStore

#: Vectors multiplied together, and multiplications before the best directions start anew.
BLOCK, DEPTH = 12, 4


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(vectors: DataFrame, changes: Sequence[np.ndarray] = ()) -> np.ndarray:
    """Products of all pairs of vectors after ``changes``."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                values = reduce(np.matmul, changes, _matrix(batch.column(0)))
                total = total + values.T @ values
        if not isinstance(total, int):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["part"])

    parts = [np.array(row.part) for row in vectors.select("q").mapInArrow(partial, "part array<double>").collect()]
    size = int(len(parts[0]) ** 0.5)
    return sum(parts).reshape(size, size)


def _changed(vectors: DataFrame, changes: Sequence[np.ndarray]) -> DataFrame:
    """The vectors multiplied by one matrix after the other."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = reduce(np.matmul, changes, _matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(values), pa.list_(pa.float64()))], ["col", "q"])

    return vectors.select("col", "q").mapInArrow(each, vectors.select("col", "q").schema)


def _multiplied(entries: DataFrame, vectors: DataFrame, first: int, last: int) -> DataFrame:
    """``vectors`` followed by the table's transpose times the table times the vectors ``first`` to ``last``."""
    names = [f"v{i}" for i in range(last - first)]
    totals = [F.sum(F.col("value") * F.col(name)).alias(name) for name in names]
    by_column = vectors.select("col", *(F.col("q")[first + i].alias(name) for i, name in enumerate(names)))
    by_row = entries.join(by_column, "col").groupBy("row").agg(*totals)
    product = entries.join(by_row, "row").groupBy("col").agg(*totals).select("col", F.array(*names).alias("w"))
    return vectors.join(product, "col").select("col", F.concat("q", "w").alias("q"))


def _new_directions(vectors: DataFrame, products: np.ndarray, n_old: int, centre: np.ndarray) -> list[np.ndarray]:
    """Changes, after ``centre``, that keep ``n_old`` vectors and make what is new in the others orthonormal.
    Little may be new, and then rounding shows: each change works on the rounded vectors before it."""
    change = np.eye(len(products))
    change[1:n_old, n_old:] = -products[1:n_old, n_old:]
    changes = [centre @ change]
    shortest = 1e-13 * products.diagonal()[n_old:].max() ** 0.5
    for least in (1e-10, 0.1):
        left = _products(vectors, changes)
        old = np.eye(len(left))[:, :n_old]
        onto_old = left[1:n_old, n_old:]
        inner = left[n_old:, n_old:] - onto_old.T @ onto_old
        lengths = np.sqrt(np.maximum(inner.diagonal(), 0))
        real = lengths > shortest
        if not real.any():
            return [*changes, old]
        new = np.eye(len(left))[:, n_old:]
        new[1:n_old] = -onto_old
        values, turn = np.linalg.eigh(inner[np.ix_(real, real)] / np.outer(lengths[real], lengths[real]))
        kept = values > least
        changes.append(np.hstack([old, new[:, real] / lengths[real] @ (turn[:, kept] / np.sqrt(values[kept]))]))
        shortest = 0.1
    return changes


def principal_components(entries: DataFrame, k: int = 5, tolerance: float = 1e-8, store: RoundStore | None = None) -> DataFrame:
    """``component, col, weight, share`` for a table given as ``row, col, value``, zeros left out.

    Each column's mean over all rows with an entry is subtracted. Components come in order of
    ``share``, their part of the total variance; the weight largest in size is positive. Directions without variance are left out.
    """
    spark = entries.sparkSession
    store = store or RoundStore(spark, name="principal-components")
    entries = store.save_table("entries", entries.select("row", "col", F.col("value").cast("double").alias("value")))
    n = entries.select("row").distinct().count()
    empty = entries.select(F.lit(0).alias("component"), "col", F.lit(0.0).alias("weight"), F.lit(0.0).alias("share")).limit(0)
    if not n:
        return empty
    # The first vector always holds the column means; the others start at random, but reproducibly.
    start = [F.xxhash64("col", F.lit(i)) / 2.0**63 for i in range(BLOCK)]
    vectors = entries.groupBy("col").agg((F.sum("value") / n).alias("mean")).select("col", F.array("mean", *start).alias("q"))
    vectors = store.save_table("start", vectors)
    products = _products(vectors)
    variance = entries.agg(F.sum(F.col("value") ** 2)).first()[0] - n * products[0, 0]
    vectors = store.save_table("directions-0", _changed(vectors, _new_directions(vectors, products, 1, np.eye(len(products)))))
    tried = 0
    while True:
        tried += 1
        size = len(vectors.first().q)
        first, width, blocks = 1, size - 1, []
        for depth in range(DEPTH):
            vectors = store.save_table(f"product-{tried}-{depth}", _multiplied(entries, vectors, first, size))
            products = _products(vectors)
            # Take off what the means add: n * mean * (mean . vector).
            centre = np.eye(len(products))
            centre[0, size:] = -n * products[0, first:size]
            products = centre.T @ products @ centre
            blocks.append(products[1:size, size:])
            if depth == DEPTH - 1:
                break
            changes = _new_directions(vectors, products, size, centre)
            if changes[-1].shape[1] == size:
                break
            vectors = store.save_table(f"directions-{tried}-{depth}", _changed(vectors, changes))
            first, size = size, changes[-1].shape[1]
        inner = np.zeros((size - 1, size - 1))
        at = 0
        for block in blocks:
            inner[: len(block), at : at + block.shape[1]] = block
            inner[at : at + block.shape[1], : len(block)] = block.T
            at += block.shape[1]
        values, turn = np.linalg.eigh(inner)
        values, turn = values[::-1], turn[:, ::-1]
        best = turn[:, :width]
        same = np.abs(inner.diagonal()[:, None] - values[:k]) <= 1e-9 * values[0]
        same[width:] = False
        moved = np.sqrt((np.where(same, 0, best[:, :k]) ** 2).sum(axis=0))
        change = np.zeros((len(products), width + 1))
        change[0, 0] = 1
        change[1:size, 1:] = best
        vectors = store.save_table(f"directions-{tried}", _changed(vectors, [change]))
        real = values[:k] > 1e-12 * max(variance, values[0])
        if not (moved[real[: len(moved)]] > tolerance).any():
            break
    kept = int(real.sum())
    if not kept:
        return empty
    weights = vectors.select("col", F.posexplode(F.slice("q", 2, kept)).alias("component", "weight"))
    largest = weights.groupBy("component").agg(F.max_by("weight", F.struct(F.round(F.abs("weight"), 12), F.col("weight") > 0)).alias("largest"))
    shares = spark.createDataFrame([(i, float(v / variance)) for i, v in enumerate(values[:kept])], "component int, share double")
    return weights.join(largest, "component").join(F.broadcast(shares), "component").select(
        (F.col("component") + 1).alias("component"), "col", (F.col("weight") * F.signum("largest")).alias("weight"), "share")
