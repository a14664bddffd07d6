"""Small worked examples with known answers: sorting and bucketing, key/value
and JSON records, PageRank and Markov chains, centrality and regression trees."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ordino.operators import boundaries as bnd
from ordino.operators import components as comp
from ordino.operators import graph as g
from ordino.operators import trees as t
from ordino.operators.buckets import hash_bucket, prefix_bucket, range_bucket
from ordino.operators.keys import desc
from ordino.operators.ordering import add_position, check_total_order, order_partitions
from ordino.sources.jsonkv import check_json_values, parse_json_kv, parse_word_records
from ordino.sources.text import parse_count_lines, split_key_value

WORDS = (
    "30 do, 28 dataset, 27 creating, 27 driver, 27 experiements, 26 def, 26 descent, 25 compute, "
    "24 code, 24 done, 23 descent, 22 corresponding, 19 consists, 19 evaluate, 17 drivers, "
    "15 computational, 15 computing, 15 document, 14 center, 13 efficient, 10 clustering, "
    "9 change, 9 during, 7 contour, 5 distributed, 4 develop, 3 different, 2 cluster, 1 cell, 0 current"
)


@pytest.fixture(scope="module")
def word_counts(spark):
    rows = [(int(c), w) for c, w in (p.strip().split(" ") for p in WORDS.split(","))]
    return spark.createDataFrame(rows, "cnt long, word string")


def sizes(df, col):
    return [r[1] for r in sorted(df.groupBy(col).count().collect())]


def test_range_buckets_right_and_left_closed(word_counts):
    right = word_counts.withColumn("b", range_bucket("cnt", [20, 10], closed="right"))
    left = word_counts.withColumn("b", range_bucket("cnt", [20, 10], closed="left"))
    assert sizes(right, "b") == [12, 8, 10]
    assert sizes(left, "b") == [12, 9, 9]
    assert right.where("word = 'current'").count() == 1


def test_restack_runs_by_first_key(spark):
    runs = spark.createDataFrame(
        [(0, 19), (0, 25), (1, 30), (1, 31), (2, 9), (2, 12)], "part int, key int"
    )
    order = {r["part"]: r["part_rank"] for r in order_partitions(runs, "part", "key").collect()}
    assert [p for p, _ in sorted(order.items(), key=lambda kv: kv[1])] == [2, 0, 1]


def test_uniform_boundaries(word_counts):
    lowers = [r["lower"] for r in bnd.uniform_boundaries(word_counts, "cnt", 3).orderBy("bucket").collect()]
    assert lowers == [0, 10, 20]


@pytest.mark.parametrize(
    "keys, expected",
    [
        (["name", "n"], "AIX,25 HPUX,100 Linux,20 Linux,25 Solaris,10 Unix,30"),
        ([desc("n"), "name"], "HPUX,100 Unix,30 AIX,25 Linux,25 Linux,20 Solaris,10"),
        (["name", desc("n")], "AIX,25 HPUX,100 Linux,25 Linux,20 Solaris,10 Unix,30"),
    ],
)
def test_multi_key_sort(spark, keys, expected):
    rows = [(a, int(b)) for a, b in (x.split(",") for x in "Unix,30 Solaris,10 Linux,25 Linux,20 HPUX,100 AIX,25".split())]
    df = spark.createDataFrame(rows, "name string, n long")
    got = add_position(df, keys, "pos").orderBy("pos").collect()
    assert " ".join(f"{r['name']},{r['n']}" for r in got) == expected
    assert [r["pos"] for r in got] == list(range(1, 7))


def test_hash_buckets(spark):
    df = spark.createDataFrame([("A",), ("B",), ("C",), ("computational",)], "key string")
    got = {r["key"]: (r["w"], r["f"]) for r in df.select(
        "key", hash_bucket("key", 3).alias("w"), hash_bucket("key", 3, wrap=False).alias("f")
    ).collect()}
    assert [got[k][0] for k in "ABC"] == [2, 0, 1]
    assert got["computational"] == (0, 1)


def test_split_key_fields(spark):
    df = spark.createDataFrame([("2.a.4",)], "value string")
    row = split_key_value(df, sep=".", key_fields=2).first()
    assert row["key"].split(".")[1] == "a"


def test_prefix_and_last_letter_order_check(spark, word_counts):
    df = spark.createDataFrame([(w,) for w in ["experiements", "def", "descent", "compute"]], "word string")
    assert [r["p"] for r in df.select(prefix_bucket("word").alias("p")).collect()] == ["e", "d", "d", "c"]
    words = word_counts.select("word").distinct()
    first = check_total_order(words, prefix_bucket("word"), "word")
    last = check_total_order(words, F.substring(F.col("word"), -1, 1), "word")
    assert all(r["ok"] for r in first.collect())
    assert not all(r["ok"] for r in last.collect())


def test_record_formats(spark):
    line = '1001\t{"value":10}'
    df = spark.createDataFrame([(1, line)], "line_id long, line string")
    kv = split_key_value(df, "line").first()
    assert (kv["key"], kv["value"]) == ("1001", '{"value":10}')
    js = parse_json_kv(df).first()
    assert js["valid"] and js["key_type"] == "number" and js["value_type"] == "object"
    assert not check_json_values(df).first()["ok"]


def test_json_edge_lines(spark):
    lines = [
        (1, "no tab here"),
        (2, '"k"\t[1, true, null, "abc"]'),
        (3, '"k"\t{"a": {"b": [1, 2]}, "word": "x", "count": 3}'),
        (4, '"k"\t{"word": "x", "count": 3} trailing'),
        (5, '"k"\t{"word": 7, "count": 3.5}'),
        (6, ' [1, 2] \t "caf\\u00e9"'),
    ]
    got = {r["line_id"]: r for r in parse_word_records(spark.createDataFrame(lines, "line_id long, line string")).collect()}
    assert not got[1]["valid"] and not got[4]["valid"]
    assert got[2]["value_type"] == "array"
    assert (got[3]["word"], got[3]["cnt"]) == ("x", 3)
    assert got[5]["valid"] and got[5]["word"] is None and got[5]["cnt"] is None
    assert got[6]["valid"] and got[6]["key_type"] == "array" and got[6]["value_type"] == "string"


def test_count_lines_keep_zero_and_reject_bad(spark):
    lines = [(1, "0\tcurrent"), (2, "12 \tword"), (3, "x\tword"), (4, "3\t"), (5, "3\ta\tb"), (6, "-1\tneg")]
    got = {r["line_id"]: r["valid"] for r in parse_count_lines(spark.createDataFrame(lines, "line_id long, line string")).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: False, 6: False}


STAR = [(1, 2), (1, 3), (1, 4), (2, 1), (3, 1), (4, 1)]


def test_star_pageranks(spark):
    edges = spark.createDataFrame([(a, b, 1) for a, b in STAR], "src long, dst long, weight long")
    verts = g.vertex_set(edges)
    ranks = {r["id"]: r["rank"] for r in g.pagerank_weighted(edges, verts, 10).collect()}
    assert ranks[1] == pytest.approx(1.7380073041193354, rel=1e-12)
    assert ranks[2] == pytest.approx(0.7539975652935547, rel=1e-12)
    links = spark.createDataFrame([(str(a), str(b)) for a, b in STAR], "src string, dst string")
    simple = {r["id"]: r["rank"] for r in g.pagerank_simple(links, 10).collect()}
    assert simple["1"] == pytest.approx(1.7380073041193354, rel=1e-12)
    assert simple["4"] == pytest.approx(0.7539975652935547, rel=1e-12)


WEIGHTED = "2>3:1 3>2:2 4>1:1 4>2:1 5>4:3 5>2:1 5>6:1 6>2:1 6>5:2 7>2:1 7>5:1 8>2:1 8>5:1 9>2:1 9>5:1 10>5:1 11>5:2"
NORMALIZED_20 = {
    1: 0.04255740809817991, 2: 0.3620640495978871, 3: 0.333992700474142, 4: 0.06030963508473455,
    5: 0.08506399429624555, 6: 0.03138662354831139, 7: 0.01692511778009981,
}
WEIGHTED_20 = {
    1: 0.377151996533874, 2: 3.2011948302912363, 3: 2.9679517015327415, 4: 0.5344752869428571,
    5: 0.7538731095706106, 6: 0.27815842898095233, 7: 0.15,
}


@pytest.fixture(scope="module")
def weighted_graph(spark):
    rows = []
    for e in WEIGHTED.split():
        a, rest = e.split(">")
        b, w = rest.split(":")
        rows.append((int(a), int(b), int(w)))
    edges = spark.createDataFrame(rows, "src long, dst long, weight long")
    verts = spark.createDataFrame([(i,) for i in range(1, 12)], "id long")
    return edges, verts


def test_weighted_graph_pageranks(weighted_graph):
    edges, verts = weighted_graph
    norm = {r["id"]: r["rank"] for r in g.pagerank_normalized(edges, verts, 20).collect()}
    wei = {r["id"]: r["rank"] for r in g.pagerank_weighted(edges, verts, 20).collect()}
    for i in range(1, 12):
        k = min(i, 7)
        assert norm[i] == pytest.approx(NORMALIZED_20[k], rel=1e-9)
        assert wei[i] == pytest.approx(WEIGHTED_20[k], rel=1e-9)
    assert sum(norm.values()) == pytest.approx(1.0)


def test_weighted_graph_classes(weighted_graph):
    edges, verts = weighted_graph
    classes = {r["id"]: (r["class_id"], r["recurrent"]) for r in comp.communicating_classes(edges, verts).collect()}
    assert classes[2] == classes[3] == (2, True)
    assert classes[5] == classes[6] == (5, False)
    assert classes[1] == (1, True)
    assert sum(1 for i in range(7, 12) if classes[i] == (i, False)) == 5
    assert classes[4] == (4, False)
    periods = {r["class_id"]: r["period"] for r in comp.chain_period(edges, comp.communicating_classes(edges, verts)).collect()}
    assert periods.get(1) is None


def chain(spark, targets):
    rows = [(s, d, 1.0 / len(ds)) for s, ds in targets.items() for d in ds]
    return spark.createDataFrame(rows, "src long, dst long, p double")


def test_four_state_chains(spark):
    start = spark.createDataFrame([(1, 1.0)], "id long, p double")
    primitive = chain(spark, {1: [2, 4], 2: [1, 3, 4], 3: [1], 4: [1, 3]})
    x = {r["id"]: r["p"] for r in g.power_iteration(start, primitive, 60).collect()}
    assert [x[i] for i in range(1, 5)] == pytest.approx([3 / 8, 3 / 16, 3 / 16, 1 / 4], rel=1e-9)
    dangling = chain(spark, {1: [2, 3, 4], 2: [1, 3, 4], 4: [1, 3]})
    verts = spark.createDataFrame([(i,) for i in range(1, 5)], "id long")
    ok = {r["id"]: r["ok"] for r in g.check_stochastic(dangling, verts).collect()}
    assert ok == {1: True, 2: True, 3: False, 4: True}
    assert sum(r["p"] for r in g.power_iteration(start, dangling, 50).collect()) < 1e-9
    periodic = chain(spark, {1: [2, 4], 2: [1, 3], 3: [2, 4], 4: [1, 3]})
    odd = {r["id"]: r["p"] for r in g.power_iteration(start, periodic, 7).collect()}
    even = {r["id"]: r["p"] for r in g.power_iteration(start, periodic, 8).collect()}
    assert odd == pytest.approx({2: 0.5, 4: 0.5}) and even == pytest.approx({1: 0.5, 3: 0.5})
    edges = periodic.withColumn("weight", F.lit(1))
    classes = comp.communicating_classes(edges, verts)
    assert [r["period"] for r in comp.chain_period(edges, classes).collect()] == [2]


def test_tree_split_on_tiny_data(spark):
    df = spark.createDataFrame([(1.0, 0.0), (2.0, 0.0), (4.0, 9.0), (8.0, 9.0)], "x double, y double")
    mids = sorted(r["threshold"] for r in t.midpoint_splits(df, ["x"]).collect())
    assert mids == [1.5, 3.0, 6.0]
    rows = df.withColumn("__node", F.lit(0).cast("bigint"))
    best = t.best_of(t.search_splits(rows, "__node", [0], ["x"], [], "y", 10))[0]
    assert best.gain == pytest.approx(81.0)
    assert (best.left.mean, best.right.mean) == (0.0, 9.0)
    assert best.threshold < 4.0 and best.threshold >= 2.0


def test_saved_tree_routing(spark):
    # A nine-node tree over three features (node, left, right, feature, threshold, value).
    rows = [
        (0, 1, 2, 1, 1.0, 0.0), (1, 3, 4, 2, 0.5, 0.0), (2, 5, 6, 0, 0.5, 0.0),
        (3, 7, 8, 0, 0.5, 0.0), (4, None, None, None, None, 158.284),
        (5, None, None, None, None, 60.947), (6, None, None, None, None, 1.0),
        (7, None, None, None, None, -66.895), (8, None, None, None, None, 2.0),
    ]
    table = spark.createDataFrame(rows, "node_id long, left_id long, right_id long, feature int, threshold double, value double")
    nodes = t.tree_from_table(table.collect())
    pts = spark.createDataFrame([(0.0, 0.0, 0.0), (0.0, 2.0, 0.0), (0.0, 0.0, 1.0)], "x0 double, x1 double, x2 double")
    _, value = t.predictions(nodes, 0)
    assert [r[0] for r in pts.select(value).collect()] == [-66.895, 60.947, 158.284]


def test_skewed_sample_boundaries(spark):
    df = spark.createDataFrame([(float(v),) for v in (1, 2, 4, 8, 16, 100)], "key double")
    q = [r["lower"] for r in bnd.quantile_boundaries(df, "key", 4).orderBy("bucket").collect()]
    s = [r["lower"] for r in bnd.stride_boundaries(df, "key", 4).orderBy("bucket").collect()]
    assert q == pytest.approx([1, 2.5, 6, 14])
    assert s == pytest.approx([1, 4, 16])
