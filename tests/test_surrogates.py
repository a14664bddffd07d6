"""Surrogate splits against a plain search over all thresholds."""

import math
import random

from ordino.operators.surrogates import predict_with_surrogates
from ordino.operators.trees import TreeNode

FEATURES = ("a", "b", "c")
NODES = {
    1: TreeNode(1, 0, 0, 0.0, "a", 4.0, None, 2, 3),
    2: TreeNode(2, 1, 0, 1.0, "b", 3.0, None, 4, 5, 1),
    3: TreeNode(3, 1, 0, 2.0, "c", 5.0, None, 6, 7, 1),
    **{i: TreeNode(i, 2, 0, float(i), parent_id=i // 2) for i in (4, 5, 6, 7)},
}


def side_by_search(rows, nd):
    """A function that says whether a row goes left at the node ``nd``, which all ``rows`` reach."""
    own = FEATURES.index(nd.feature)
    known = [r for r in rows if r[own] is not None]
    left = {id(r): r[own] <= nd.threshold for r in known}
    surrogates = []
    for g in range(3):
        both = [r for r in known if g != own and r[g] is not None]
        rules = [
            (-sum(((r[g] <= s) != high) == left[id(r)] for r in both), s, high) for s in {r[g] for r in both} for high in (False, True)
        ]
        one_side = max(sum(left[id(r)] for r in both), sum(not left[id(r)] for r in both))
        if rules and -min(rules)[0] > one_side:
            wrong, s, high = min(rules)
            surrogates.append((wrong, g, s, high))
    majority = 2 * sum(left.values()) >= len(known)

    def goes_left(row):
        if row[own] is not None:
            return row[own] <= nd.threshold
        return next(((row[g] <= s) != high for _, g, s, high in sorted(surrogates) if row[g] is not None), majority)

    return goes_left


def by_search(rows, nid=1):
    nd = NODES[nid]
    if nd.left_id is None:
        return {r[3]: (nid, nd.value, 0) for r in rows}
    goes_left = side_by_search(rows, nd)
    found = by_search([r for r in rows if goes_left(r)], nd.left_id) | by_search([r for r in rows if not goes_left(r)], nd.right_id)
    own = FEATURES.index(nd.feature)
    return {r[3]: (*found[r[3]][:2], found[r[3]][2] + (r[own] is None)) for r in rows}


def test_missing_values_follow_the_best_surrogate(spark):
    for seed in (1, 2):
        rnd, rows = random.Random(seed), []
        for i in range(250):
            a = rnd.randrange(9)
            values = [a, (8 - a if seed == 1 else a) + rnd.randrange(-2, 3), rnd.randrange(10)]
            rows.append((*[None if rnd.random() < 0.25 else float(v) for v in values], i))
        given = [tuple(math.nan if v is None and r[3] % 2 else v for v in r) for r in rows]
        df = spark.createDataFrame(given, "a double, b double, c double, id long")
        found = predict_with_surrogates(df, NODES, 1, "id", FEATURES).collect()
        assert {r.id: (r.node_id, r.prediction, r.n_missing) for r in found} == by_search(rows)


def test_no_rows_and_rows_without_values(spark):
    df = spark.createDataFrame([(None, None, None, 1)], "a double, b double, c double, id long")
    assert [tuple(r) for r in predict_with_surrogates(df, NODES, 1, "id", FEATURES).collect()] == [(1, 4, 4.0, 2)]
    assert predict_with_surrogates(df.limit(0), NODES, 1, "id", FEATURES).count() == 0
