"""Graph, keyword and pruning operators against dense or exhaustive calculations."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from ordino.operators import graph as g
from ordino.operators import trees as t
from ordino.plans.keywords import rank_words
from ordino.sources.text import read_quoted, write_quoted

# Made-up links: a cycle with a way out to two closed ends, and a loop that nothing enters.
LINKS = [(1, 2), (2, 3), (3, 1), (3, 4), (2, 5), (5, 6), (6, 5), (7, 7), (7, 1)]


def transitions(spark):
    edges = spark.createDataFrame([(a, b, 1) for a, b in LINKS], "src bigint, dst bigint, weight bigint")
    return edges, g.transition_matrix(edges)


def dense():
    q = np.zeros((8, 8))
    for a, b in LINKS:
        q[a, b] = 1.0
    return q / np.maximum(q.sum(axis=1, keepdims=True), 1)


def test_topic_ranks_match_a_dense_solution(spark):
    _, q = transitions(spark)
    topic = {v: "odd" if v % 2 else "even" for v in range(1, 8)}
    topics = spark.createDataFrame([(name, v) for v, name in topic.items()], "topic string, id bigint")
    got = {(r["topic"], r["id"]): r["rank"] for r in g.pagerank_by_topic(q, topics).collect()}
    assert len(got) == 14
    for name in ("odd", "even"):
        jump = np.array([float(topic.get(v) == name) for v in range(8)])
        jump /= jump.sum()
        rank = jump
        for _ in range(300):
            ends = rank[dense().sum(axis=1) == 0].sum()
            rank = jump * (0.15 + 0.85 * ends) + 0.85 * rank @ dense()
        assert [got[name, v] for v in range(1, 8)] == pytest.approx(list(rank[1:]), rel=1e-4)


def test_walks_end_in_closed_classes(spark):
    _, q = transitions(spark)
    closed = {4: 4, 5: 5, 6: 5}
    classes = spark.createDataFrame([(v, closed.get(v, 1), v in closed) for v in range(1, 8)], "id bigint, class_id bigint, recurrent boolean")
    walks = np.append(0, np.full(7, 1 / 7)) @ np.linalg.matrix_power(dense() + np.diag([0, 0, 0, 0, 1, 0, 0, 0]), 600)
    got = {r["class_id"]: (r["n_states"], r["p"]) for r in g.absorption(q, classes).collect()}
    assert got == {4: (1, pytest.approx(walks[4], rel=1e-6)), 5: (2, pytest.approx(walks[5] + walks[6], rel=1e-6))}


def test_word_scores_solve_their_equation():
    words = np.array("a b a a c b a d".split())
    names, scores = rank_words(words)
    score = dict(zip(names, scores))
    # a meets b three times, c once and d once; b also meets c once.
    assert score["a"] == pytest.approx(0.15 + 0.85 * (score["b"] * 3 / 4 + score["c"] / 2 + score["d"]), rel=1e-5)
    assert rank_words(np.array(["x", "x"]))[1] == pytest.approx([0.15])


def test_pruned_trees_are_the_cheapest_of_all_subtrees():
    labels = {8: [1, 2], 9: [4], 10: [3, 9], 11: [8], 6: [20, 22], 7: [21]}
    parents = {2: 1, 3: 1, 4: 2, 5: 2, 6: 3, 7: 3, 8: 4, 9: 4, 10: 5, 11: 5}
    under = {nid: list(labels.get(nid, [])) for nid in range(1, 12)}
    for nid in range(11, 1, -1):
        under[parents[nid]] += under[nid]
    nodes = {
        nid: t.TreeNode(nid, 0, len(ys), float(np.mean(ys)), parent_id=parents.get(nid),
                        left_id=None if nid in labels else 2 * nid, right_id=None if nid in labels else 2 * nid + 1)
        for nid, ys in under.items()
    }
    total = len(under[1])

    def subtrees(nid):
        yield 1, float(np.var(under[nid]) * len(under[nid])) / total
        if nid not in labels:
            for (a, x), (b, y) in product(subtrees(2 * nid), subtrees(2 * nid + 1)):
                yield a + b, x + y

    every = list(subtrees(1))
    sums = [(leaf, test, len(ys), sum(ys), sum(y * y for y in ys)) for leaf, ys in labels.items() for test in (False, True)]
    pruned = t.prune(nodes, sums)
    assert pruned[0].alpha == 0 and pruned[-1].leaves == 1
    for tree, following in zip(pruned, [*pruned[1:], None]):
        price = (tree.alpha + following.alpha) / 2 if following else tree.alpha + 1
        cost, leaves = min((round(mse + price * n, 9), n) for n, mse in every)
        assert (tree.leaves, tree.train_mse + price * leaves) == (leaves, pytest.approx(cost))
        assert tree.test_mse == pytest.approx(tree.train_mse)


def test_quoted_fields_come_back_as_written(spark, out_dir):
    words = ['a,b', '"', 'say "x"', "back\\slash", '\\"', "inner\rreturn", "null", "007", "é ", " x", "#c", "-"]
    write_quoted(spark.createDataFrame(list(enumerate(words)), "id bigint, word string"), out_dir)
    assert [r["word"] for r in read_quoted(spark, out_dir, "id bigint, word string").orderBy("id").collect()] == words


@pytest.mark.parametrize("record", ["1", "1,2,3", "x,2"])
def test_record_that_does_not_fit_fails_the_read(spark, out_dir, record):
    spark.createDataFrame([("1,2",), (record,)], "value string").write.text(out_dir)
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        read_quoted(spark, out_dir, "id bigint, word string").collect()
