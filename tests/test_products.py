"""Products with packed tiles against dense ones."""

from __future__ import annotations

import numpy as np
import pytest

from ordino.operators import graph as g
from ordino.operators import products
from ordino.operators.iterate import RoundStore


@pytest.mark.parametrize("tile_entries, full", [(4_000_000, 32), (60, 32), (60, 0)])
def test_product_matches_a_dense_one(spark, monkeypatch, tile_entries, full):
    monkeypatch.setattr(products, "TILE_ENTRIES", tile_entries)
    monkeypatch.setattr(products, "FULL", full)
    monkeypatch.setattr(products, "BLOCK", 4)
    rng = np.random.default_rng(2)
    matrix = rng.random((30, 30)) * (rng.random((30, 30)) < 0.4)
    start = rng.random((10, 30)) * (rng.random((10, 30)) < 0.3)
    ids = spark.createDataFrame([(f"v{i:02d}",) for i in range(30)], "id string")
    store = RoundStore(spark)
    entries = spark.createDataFrame([(f"v{i:02d}", f"v{j:02d}", float(matrix[i, j])) for i, j in np.argwhere(matrix)], "src string, dst string, p double")
    tiles = products.tile_matrix(entries, products.number_ids(ids, store), store, vectors=10)
    assert tiles.parts == (1 if tile_entries > 1000 else 3)
    vectors = tiles.pack(spark.createDataFrame([(int(v), int(i), float(start[v, i])) for v, i in np.argwhere(start)], "vector int, no int, value double"))
    found = np.zeros((10, 30))
    for row in tiles.unpack(tiles.multiply(vectors, vectors)).collect():
        found[row.vector, row.no] = row.value
    tiles.unpersist()
    assert found == pytest.approx(start @ matrix + start)


def test_steps_between_close_states_are_not_joined_walk_by_walk(spark, monkeypatch):
    rng = np.random.default_rng(3)
    q = rng.random((40, 40)) * (rng.random((40, 40)) < 0.6)
    q[7] = 0  # no way on from here
    q /= np.maximum(q.sum(axis=1, keepdims=True), 1e-9)
    rows = spark.createDataFrame([(int(i), int(j), float(q[i, j])) for i, j in np.argwhere(q)], "src long, dst long, p double")
    monkeypatch.setattr(g, "BATCH_BYTES", 40 * 8 * 15)  # 15 sources at once
    steps = g.k_step_probabilities(rows, 3)
    assert "values" not in steps.columns and "MapInArrow" in steps._jdf.queryExecution().toString()
    found = np.zeros((40, 40))
    for row in steps.collect():
        found[row.src, row.dst] = row.p
    assert found == pytest.approx(np.linalg.matrix_power(q, 3))


def test_stopped_pagerank_goes_on_from_its_last_round(spark, out_dir):
    edges = spark.createDataFrame([(1, 2, 1), (2, 3, 1), (3, 1, 2), (3, 4, 1), (5, 1, 1)], "src bigint, dst bigint, weight bigint")
    with pytest.raises(RuntimeError):
        g.pagerank_converged(edges, g.vertex_set(edges), tol=0.05, max_iter=5, store=RoundStore(spark, out_dir))
    assert RoundStore(spark, out_dir).last_complete() == 5
    resumed = {tuple(r) for r in g.pagerank_converged(edges, g.vertex_set(edges), tol=0.05, store=RoundStore(spark, out_dir)).collect()}
    assert resumed == {tuple(r) for r in g.pagerank_converged(edges, g.vertex_set(edges), tol=0.05).collect()}
