"""Tree fitting against a plain-Python greedy tree on a small data set.

The data has a categorical column with a NULL category, NULL feature values
and a constant region, so that stops on zero gain and NULL routing are used.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ordino.operators import trees as t

FEATURES = ["x0", "x1"]


def make_rows(seed: int = 5, n: int = 160):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        x0 = round(rng.uniform(0, 10), 2) if i % 17 else None
        x1 = float(rng.randrange(0, 6))
        seg = rng.choice(["a", "b", "c", None])
        y = (3.0 if (x0 or 0) > 6 else 0.0) + {"a": 0.0, "b": 2.0, "c": -1.0, None: 5.0}[seg] + x1 * 0.5
        y += rng.gauss(0, 0.3)
        rows.append((i, x0, x1, seg, round(y, 4)))
    return rows


def candidates(rows, feat):
    xs = [r[feat] for r in rows if r[feat] is not None]
    if not xs:
        return []
    a, b = min(xs), max(xs)
    return [a + i * (b - a) / 10 for i in range(1, 11)]


def sse(ys):
    if not ys:
        return 0.0
    m = sum(ys) / len(ys)
    return sum((y - m) ** 2 for y in ys)


def best_split(rows):
    ys = [r["y"] for r in rows]
    best = None
    for f in FEATURES:
        for thr in candidates(rows, f):
            left = [r["y"] for r in rows if r[f] is not None and r[f] <= thr]
            right = [r["y"] for r in rows if not (r[f] is not None and r[f] <= thr)]
            gain = sse(ys) - sse(left) - sse(right) if left and right else 0.0
            key = (-float(f"{gain:.9g}"), f, thr)
            if best is None or key < best[0]:
                best = (key, gain, ("num", f, thr))
    cats = {}
    for r in rows:
        cats.setdefault(r["seg"] or "NULL", []).append(r["y"])
    order = sorted(cats, key=lambda c: (sum(cats[c]) / len(cats[c]), c))
    for k in range(1, len(order)):
        left_set = set(order[:k])
        left = [r["y"] for r in rows if (r["seg"] or "NULL") in left_set]
        right = [r["y"] for r in rows if (r["seg"] or "NULL") not in left_set]
        gain = sse(ys) - sse(left) - sse(right)
        key = (-float(f"{gain:.9g}"), "segment", float("-inf"))
        if key < best[0]:
            best = (key, gain, ("cat", "segment", left_set))
    return best[1], best[2]


def goes_left(r, split):
    kind, f, arg = split
    if kind == "num":
        return r[f] is not None and r[f] <= arg
    return (r["seg"] or "NULL") in arg


def grow(rows, depth, max_depth, out, nid=1):
    ys = [r["y"] for r in rows]
    out[nid] = (len(rows), sum(ys) / len(ys))
    if depth >= max_depth or len(rows) < 2:
        return
    gain, split = best_split(rows)
    if not gain > 0:
        return
    grow([r for r in rows if goes_left(r, split)], depth + 1, max_depth, out, 2 * nid)
    grow([r for r in rows if not goes_left(r, split)], depth + 1, max_depth, out, 2 * nid + 1)


@pytest.fixture(scope="module")
def data(spark):
    rows = make_rows()
    df = spark.createDataFrame(rows, "obs_id long, x0 double, x1 double, seg string, y double").withColumnRenamed(
        "seg", "segment"
    )
    dicts = [dict(zip(["obs_id", "x0", "x1", "seg", "y"], r)) for r in rows]
    return df, dicts


def test_depth_three_tree_matches_brute_force(data):
    df, rows = data
    want = {}
    grow(rows, 0, 3, want)
    nodes = t.fit_regression_tree(df, FEATURES, ["segment"], "y", max_depth=3)
    got = {nid: (nd.n, nd.value) for nid, nd in nodes.items()}
    assert sorted(got) == sorted(want)
    for nid in want:
        assert got[nid][0] == want[nid][0]
        assert got[nid][1] == pytest.approx(want[nid][1], rel=1e-9)


def test_child_totals_add_up_and_truncation(data):
    df, _ = data
    nodes = t.fit_regression_tree(df, FEATURES, ["segment"], "y", max_depth=4)
    for nid, nd in nodes.items():
        if nd.left_id in nodes:
            assert nodes[nd.left_id].n + nodes[nd.right_id].n == nd.n
    shallow = t.fit_regression_tree(df, FEATURES, ["segment"], "y", max_depth=2)
    cut = t.truncate(nodes, 2)
    assert {k: (v.n, v.feature if v.left_id in cut else None) for k, v in cut.items()} == {
        k: (v.n, v.feature if v.left_id in shallow else None) for k, v in shallow.items()
    }


def test_best_first_reaches_five_leaves_and_lowers_error(data):
    df, _ = data
    nodes = t.fit_tree_best_first(df, FEATURES, ["segment"], "y", max_leaves=5)
    leaves = [nd for nd in nodes.values() if nd.left_id not in nodes]
    assert len(nodes) == 9 and len(leaves) == 5
    _, pred = t.predictions(nodes, 1)
    mse5 = df.agg(t.mean_squared_error(df, pred, "y")).first()[0]
    stump = t.fit_tree_best_first(df, FEATURES, ["segment"], "y", max_leaves=2)
    _, pred2 = t.predictions(stump, 1)
    assert mse5 < df.agg(t.mean_squared_error(df, pred2, "y")).first()[0]


def test_predictions_route_nulls_right(spark, data):
    df, _ = data
    nodes = t.fit_regression_tree(df, FEATURES, ["segment"], "y", max_depth=3)
    leaf, _ = t.predictions(nodes, 1)
    null_rows = df.where(F.col("x0").isNull()).select(leaf.alias("leaf"), "x1", "segment").collect()
    for r in null_rows:
        nid = 1
        while nodes[nid].left_id in nodes:
            nd = nodes[nid]
            if nd.left_set is not None:
                left = (r["segment"] or "NULL") in nd.left_set
            else:
                v = None if nd.feature == "x0" else r[nd.feature]
                left = v is not None and v <= nd.threshold
            nid = nd.left_id if left else nd.right_id
        assert r["leaf"] == nid


def test_cross_check_with_mllib(spark, data_root):
    from ordino.plans.regression import labelled, tree_cross_check

    folder = str(data_root / "sf0.01")
    got = {r["model"]: r for r in tree_cross_check(spark, folder).collect()}
    variance = labelled(spark, folder).agg(F.var_pop("y")).first()[0]
    assert got["greedy"]["depth"] == 5 and got["greedy"]["train_mse"] < variance
    assert abs(got["greedy"]["train_mse"] - got["mllib"]["train_mse"]) <= 0.1 * got["mllib"]["train_mse"]
