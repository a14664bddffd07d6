"""Principal components and spread labels against dense solutions."""

import random

import numpy as np
import pytest

from ordino.operators.labels import spread_labels
from ordino.operators.principal import principal_components


def dense_components(table, k):
    centred = table - table.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred)
    return values[::-1][:k] / values.sum(), vectors[:, ::-1][:, :k]


@pytest.mark.parametrize("rows, cols, k", [(120, 60, 5), (30, 7, 5)])
def test_components_equal_a_dense_solution(spark, rows, cols, k):
    rnd = np.random.default_rng(cols)
    table = (rnd.random((rows, cols)) < np.outer(rnd.random(rows), rnd.random(cols)) + 0.1) * rnd.integers(1, 4, (rows, cols))
    table[:, 0] = 1  # a column without variance
    entries = [(int(r), f"c{c:02}", float(table[r, c])) for r, c in zip(*np.nonzero(table))]
    found = principal_components(spark.createDataFrame(entries, "row long, col string, value double"), k).toPandas()
    shares, vectors = dense_components(table.astype(float), k)
    assert len(found) == k * cols
    for i in range(k):
        part = found[found.component == i + 1].sort_values("col")
        weights = part.weight.to_numpy()
        assert weights[np.abs(weights).argmax()] > 0 and part.share.to_numpy() == pytest.approx(shares[i], abs=1e-10)
        assert np.abs(weights * np.sign(weights @ vectors[:, i]) - vectors[:, i]).max() < 1e-8


def test_tables_with_few_directions(spark):
    schema = "row long, col string, value double"
    one = principal_components(spark.createDataFrame([(1, "a", 1.0), (2, "a", 1.0), (2, "b", 1.0), (3, "a", 1.0)], schema)).collect()
    assert sorted((r.component, r.col, round(r.weight, 9), round(r.share, 9)) for r in one) == [(1, "a", 0, 1), (1, "b", 1, 1)]
    assert principal_components(spark.createDataFrame([(1, "a", 1.0), (2, "a", 1.0)], schema)).count() == 0
    assert principal_components(spark.createDataFrame([], schema)).count() == 0


def test_labels_equal_a_dense_solution(spark):
    rnd = random.Random(8)
    n = 60
    labels = {i: None if i % 3 == 0 or i > 56 else "xyz"[i % 7 % 3] for i in range(n)}
    edges = [(rnd.randrange(57), rnd.randrange(57), rnd.randrange(1, 5)) for _ in range(110)] + [(57, 58, 1)]  # 57 to 59: no way to a label
    weights = np.zeros((n, n))
    for s, d, w in edges:
        if s != d:
            weights[s, d] += w
            weights[d, s] += w
    weights /= np.maximum(weights.sum(axis=1, keepdims=True), 1)
    shares = np.array([[labels[i] == name for name in "xyz"] for i in range(n)], float)
    hidden = [i for i in range(n) if labels[i] is None]
    for _ in range(5000):
        shares[hidden] = (weights @ shares)[hidden]
    found = spread_labels(spark.createDataFrame(edges, "src long, dst long, weight long"), spark.createDataFrame(list(labels.items()), "id long, label string"))
    rows = {r.id: r for r in found.collect()}
    assert rows.keys() == set(hidden)
    for i in hidden:
        most = shares[i].max()
        assert rows[i].label == (None if most == 0 else "xyz"[int((shares[i] > most - 1e-6).argmax())])
        assert rows[i].share == pytest.approx(most, abs=1e-6)
