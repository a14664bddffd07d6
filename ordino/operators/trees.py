"""Regression trees: split statistics, distributed split search, fitting and scoring.

The split search follows the PLANET scheme: rows stay distributed; each pass
routes every row to its current node with one generated expression built
from the tree so far, and aggregates additive statistics ``(n, sum y,
sum y^2)`` per (node, feature, bin) for numeric features and per (node,
category) for categorical ones. Those tables have one row per candidate, not
per data row, so only they reach the driver, where the best split of every
open node is chosen. A right child's totals are its parent's minus the left
child's.

Conventions: a row goes left when ``x <= threshold`` (numeric) or when its
category is in the left set; a NULL feature value goes right. A NULL
category is its own category, named ``'NULL'``.

The gain of a split is the fall in summed squared error,
``SSE(parent) - SSE(left) - SSE(right)``, computed as
``n_l * n_r / n * (mean_l - mean_r)^2``, which is equal and avoids
subtracting large sums of squares.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordino.session import scratch_path

NULL_CATEGORY = "NULL"


# --------------------------------------------------------------------------
# Features and candidate thresholds


def expand_features(df: DataFrame, array_col: str, names: Sequence[str]) -> DataFrame:
    """Array elements as named double columns (NULL when missing); the array is dropped."""
    cols = [F.get(F.col(array_col), i).cast("double").alias(n) for i, n in enumerate(names)]
    keep = [c for c in df.columns if c != array_col]
    return df.select(*keep, *cols)


def long_features(df: DataFrame, features: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """One row per (row, feature): ``*extra, feature, x``."""
    return df.unpivot(list(extra), list(features), "feature", "x")


def equal_width_splits(df: DataFrame, features: Sequence[str], bins: int = 10) -> DataFrame:
    """``feature, idx, threshold = a + idx*(b - a)/bins`` for ``idx = 1..bins``; NULLs ignored."""
    rng = long_features(df, features).where(F.col("x").isNotNull()).groupBy("feature").agg(
        F.min("x").alias("a"), F.max("x").alias("b")
    )
    idx = F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("idx")
    return rng.select("feature", "a", "b", idx).select(
        "feature",
        F.col("idx").cast("int"),
        (F.col("a") + F.col("idx") * (F.col("b") - F.col("a")) / F.lit(float(bins))).alias("threshold"),
    )


def midpoint_splits(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """``feature, threshold`` halfway between adjacent distinct values of each feature.

    Distinct values are numbered per feature by a distributed position (no
    per-feature window task) and paired with their successor by an equi-join.
    """
    from ordino.operators.ordering import add_position

    vals = long_features(df, features).where(F.col("x").isNotNull()).select("feature", "x").distinct()
    numbered = add_position(vals, ["feature", "x"], "pos")
    nxt = numbered.select("feature", (F.col("pos") - 1).alias("pos"), F.col("x").alias("upper"))
    return numbered.join(nxt, ["feature", "pos"]).select(
        "feature", ((F.col("x") + F.col("upper")) / 2.0).alias("threshold")
    )


# --------------------------------------------------------------------------
# Node statistics


def node_stats(df: DataFrame, node_col: str, label: str) -> DataFrame:
    """``node, n, sum_y, sum_y2, mean, mse`` (mse is the population variance)."""
    y = F.col(label)
    return df.where(y.isNotNull()).groupBy(F.col(node_col).alias("node")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(y).alias("sum_y"),
        F.sum(y * y).alias("sum_y2"),
        F.avg(y).alias("mean"),
        F.var_pop(y).alias("mse"),
    )


@dataclass
class Totals:
    n: int = 0
    s: float = 0.0
    ss: float = 0.0

    def add(self, n: int, s: float, ss: float) -> None:
        self.n += n
        self.s += s
        self.ss += ss

    def minus(self, other: "Totals") -> "Totals":
        return Totals(self.n - other.n, self.s - other.s, self.ss - other.ss)

    @property
    def mean(self) -> float | None:
        return self.s / self.n if self.n else None


def split_gain(left: Totals, right: Totals) -> float:
    n = left.n + right.n
    if left.n == 0 or right.n == 0 or n == 0:
        return 0.0
    d = left.s / left.n - right.s / right.n
    return left.n * right.n / n * d * d


# --------------------------------------------------------------------------
# Split search over open nodes


@dataclass
class Split:
    node: int
    feature: str
    threshold: float | None
    categories: tuple[str, ...] | None  # by mean label; shared by all splits of the node's feature
    gain: float
    left: Totals
    right: Totals
    n_left: int = 0

    @property
    def left_set(self) -> tuple[str, ...] | None:
        """The categories that go left: the first ``n_left``."""
        return None if self.categories is None else self.categories[: self.n_left]


@dataclass
class Candidates:
    """All scored candidates and the totals of each open node."""

    totals: dict[int, Totals] = field(default_factory=dict)
    numeric: list[Split] = field(default_factory=list)
    categorical: list[Split] = field(default_factory=list)


def category_label(col: str) -> Column:
    return F.coalesce(F.col(col).cast("string"), F.lit(NULL_CATEGORY))


def _sig(x: float, digits: int = 9) -> float:
    return float(f"{x:.{digits}g}")


def rank_key(s: Split):
    """Largest gain first (gains equal to 9 significant digits tie), then feature, then threshold."""
    thr = s.threshold if s.threshold is not None else -math.inf
    return (-_sig(s.gain), s.feature, thr, s.n_left)


def search_splits(
    rows: DataFrame,
    node_col: str,
    nodes: Sequence[int],
    numeric: Sequence[str],
    categorical: Sequence[str],
    label: str,
    bins: int = 10,
) -> Candidates:
    """Score every equal-width threshold and category prefix of the given nodes.

    Three aggregates over the data: value ranges per (node, feature), bin
    statistics per (node, feature, bin), and statistics per (node,
    category). Thresholds of a node come from its own rows.
    """
    spark = rows.sparkSession
    live = rows.where(F.col(node_col).isin(list(nodes)) & F.col(label).isNotNull())
    out = Candidates()
    # Totals and categories in one pass: per (node, category) for the first categorical
    # feature, or per node when there is none.
    cat_cols = list(categorical)
    group_cat = [category_label(c).alias(f"__cat_{c}") for c in cat_cols[:1]]
    y = F.col(label)
    base = live.groupBy(F.col(node_col).alias("node"), *group_cat).agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("s"), F.sum(y * y).alias("ss")
    ).collect()
    per_cat: dict[tuple[str, int], list[tuple[str, Totals]]] = {}
    for r in base:
        t = out.totals.setdefault(r["node"], Totals())
        t.add(r["n"], r["s"], r["ss"])
        if cat_cols:
            per_cat.setdefault((cat_cols[0], r["node"]), []).append(
                (r[f"__cat_{cat_cols[0]}"], Totals(r["n"], r["s"], r["ss"]))
            )
    for c in cat_cols[1:]:
        for r in live.groupBy(F.col(node_col).alias("node"), category_label(c).alias("cat")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(y).alias("s"), F.sum(y * y).alias("ss")
        ).collect():
            per_cat.setdefault((c, r["node"]), []).append((r["cat"], Totals(r["n"], r["s"], r["ss"])))
    for (c, node), cats in per_cat.items():
        parent = out.totals[node]
        ordered = sorted(cats, key=lambda kv: (kv[1].s / kv[1].n, kv[0]))
        names = tuple(name for name, _ in ordered)
        left = Totals()
        for k in range(1, len(ordered)):
            left = Totals(left.n + ordered[k - 1][1].n, left.s + ordered[k - 1][1].s, left.ss + ordered[k - 1][1].ss)
            right = parent.minus(left)
            out.categorical.append(Split(node, c, None, names, split_gain(left, right), left, right, k))
    if not numeric:
        return out
    longf = long_features(live.select(node_col, label, *numeric), numeric, [node_col, label]).where(
        F.col("x").isNotNull()
    )
    ranges = longf.groupBy(node_col, "feature").agg(F.min("x").alias("a"), F.max("x").alias("b")).collect()
    thresholds: dict[tuple[int, str], list[float]] = {}
    for r in ranges:
        a, b = float(r["a"]), float(r["b"])
        thresholds[(r[node_col], r["feature"])] = [a + i * (b - a) / bins for i in range(1, bins + 1)]
    if not thresholds:
        return out
    thr_df = spark.createDataFrame(
        [(node, feat, ts) for (node, feat), ts in thresholds.items()],
        f"{node_col} bigint, feature string, ts array<double>",
    )
    # Bin = number of thresholds strictly below x: x <= t_j exactly when j >= bin.
    binned = longf.join(F.broadcast(thr_df), [node_col, "feature"]).select(
        node_col, "feature", F.size(F.filter("ts", lambda t: t < F.col("x"))).alias("bin"), label
    )
    stats = binned.groupBy(node_col, "feature", "bin").agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("s"), F.sum(y * y).alias("ss")
    ).collect()
    per_bin: dict[tuple[int, str], dict[int, Totals]] = {}
    for r in stats:
        per_bin.setdefault((r[node_col], r["feature"]), {})[r["bin"]] = Totals(r["n"], r["s"], r["ss"])
    for (node, feat), ts in thresholds.items():
        parent = out.totals[node]
        bins_of = per_bin.get((node, feat), {})
        left = Totals()
        for j, t in enumerate(ts):
            b = bins_of.get(j)
            if b is not None:
                left = Totals(left.n + b.n, left.s + b.s, left.ss + b.ss)
            right = parent.minus(left)
            out.numeric.append(Split(node, feat, t, None, split_gain(left, right), left, right))
    return out


def best_of(cands: Candidates) -> dict[int, Split]:
    best: dict[int, Split] = {}
    for s in sorted(cands.numeric + cands.categorical, key=rank_key):
        best.setdefault(s.node, s)
    return best


# --------------------------------------------------------------------------
# Trees as node tables and routing expressions


@dataclass
class TreeNode:
    node_id: int
    depth: int
    n: int
    value: float | None
    feature: str | None = None
    threshold: float | None = None
    left_set: tuple[str, ...] | None = None
    left_id: int | None = None
    right_id: int | None = None
    parent_id: int | None = None


def goes_left(feature: str, threshold: float | None, left_set: Sequence[str] | None, features: dict) -> Column:
    """The routing test of one split node; NULL values go right."""
    if left_set is not None:
        return category_label(feature).isin(list(left_set))
    x = features[feature] if feature in features else F.col(feature)
    return x.isNotNull() & (x <= F.lit(threshold))


def route(nodes: dict[int, TreeNode], root: int, features: dict | None = None) -> Column:
    """Leaf id reached by a row, as one nested CASE expression over the tree."""
    features = features or {}

    def build(nid: int) -> Column:
        nd = nodes[nid]
        if nd.left_id is None or nd.left_id not in nodes:
            return F.lit(nid).cast("bigint")
        test = goes_left(nd.feature, nd.threshold, nd.left_set, features)
        return F.when(test, build(nd.left_id)).otherwise(build(nd.right_id))

    return build(root)


def path_of(nodes: dict[int, TreeNode], root: int) -> dict[int, list[int]]:
    """For every node, the node ids from the root down to it."""
    paths = {root: [root]}
    stack = [root]
    while stack:
        nid = stack.pop()
        nd = nodes[nid]
        for child in (nd.left_id, nd.right_id):
            if child is not None and child in nodes:
                paths[child] = paths[nid] + [child]
                stack.append(child)
    return paths


def node_table(spark: SparkSession, nodes: dict[int, TreeNode]) -> DataFrame:
    rows = [
        (
            nd.node_id, nd.depth, nd.feature, nd.threshold,
            ",".join(nd.left_set) if nd.left_set is not None else None, nd.n, nd.value,
        )
        for nd in sorted(nodes.values(), key=lambda x: x.node_id)
    ]
    return spark.createDataFrame(
        rows, "node_id bigint, depth int, feature string, threshold double, left_set string, n bigint, value double"
    )


def _training_rows(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str], label: str) -> DataFrame:
    """Labelled rows with only the columns the fit reads, written once and read back.

    Every level (or expansion) runs three aggregates over these rows, so they
    are read from this compact copy instead of being recomputed from the
    source each time.
    """
    rows = df.where(F.col(label).isNotNull()).select(*numeric, *categorical, label)
    path = scratch_path(df.sparkSession, "tree-rows")
    rows.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _split_node(nodes: dict[int, TreeNode], nid: int, s: Split) -> None:
    nd = nodes[nid]
    nd.feature, nd.threshold, nd.left_set = s.feature, s.threshold, s.left_set
    nd.left_id, nd.right_id = 2 * nid, 2 * nid + 1
    for cid, tot in ((2 * nid, s.left), (2 * nid + 1, s.right)):
        nodes[cid] = TreeNode(cid, nd.depth + 1, tot.n, tot.mean, parent_id=nid)


def fit_regression_tree(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    label: str,
    max_depth: int = 5,
    min_rows: int = 2,
    bins: int = 10,
) -> dict[int, TreeNode]:
    """Greedy squared-error tree grown level by level (root 1, children 2i and 2i+1).

    One split search per level covers all open nodes of that level. A node
    stays a leaf at ``max_depth``, with fewer than ``min_rows`` rows, or when
    its best gain is not positive.
    """
    rows = _training_rows(df, numeric, categorical, label)
    root = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("m")).first()
    nodes = {1: TreeNode(1, 0, root["n"], root["m"])}
    open_nodes = [1]
    for depth in range(max_depth):
        open_nodes = [n for n in open_nodes if nodes[n].n >= min_rows]
        if not open_nodes:
            break
        routed = rows.withColumn("__node", route(nodes, 1))
        best = best_of(search_splits(routed, "__node", open_nodes, numeric, categorical, label, bins))
        nxt = []
        for nid in open_nodes:
            s = best.get(nid)
            if s is None or not s.gain > 0:
                continue
            _split_node(nodes, nid, s)
            nxt.extend([2 * nid, 2 * nid + 1])
        open_nodes = nxt
    return nodes


def fit_tree_best_first(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    label: str,
    max_leaves: int = 5,
    min_rows: int = 2,
    bins: int = 10,
) -> dict[int, TreeNode]:
    """Tree grown by always splitting the leaf with the largest positive gain.

    Each expansion costs one split search, over the two new leaves only.
    """
    rows = _training_rows(df, numeric, categorical, label)
    root = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(label).alias("m")).first()
    nodes = {1: TreeNode(1, 0, root["n"], root["m"])}
    pending: dict[int, Split] = {}
    fresh = [1]
    leaves = 1
    while leaves < max_leaves:
        fresh = [n for n in fresh if nodes[n].n >= min_rows]
        if fresh:
            routed = rows.withColumn("__node", route(nodes, 1))
            pending.update(best_of(search_splits(routed, "__node", fresh, numeric, categorical, label, bins)))
        usable = [s for s in pending.values() if s.gain > 0]
        if not usable:
            break
        s = sorted(usable, key=lambda s: (-_sig(s.gain), s.node))[0]
        del pending[s.node]
        _split_node(nodes, s.node, s)
        leaves += 1
        fresh = [2 * s.node, 2 * s.node + 1]
    return nodes


def truncate(nodes: dict[int, TreeNode], depth: int) -> dict[int, TreeNode]:
    """The same tree cut at ``depth``: deeper nodes dropped, nodes at ``depth`` become leaves."""
    out = {}
    for nid, nd in nodes.items():
        if nd.depth > depth:
            continue
        copy = TreeNode(**{k: getattr(nd, k) for k in nd.__dataclass_fields__})
        if nd.depth == depth:
            copy.left_id = copy.right_id = None
        out[nid] = copy
    return out


@dataclass
class Subtree:
    nodes: dict[int, TreeNode]
    leaves: int
    alpha: float
    train_mse: float
    test_mse: float | None


def prune(nodes: dict[int, TreeNode], leaf_sums: Sequence[tuple]) -> list[Subtree]:
    """Subtrees that minimise ``train_mse + alpha * leaves`` for some ``alpha >= 0``, largest first.

    ``leaf_sums`` are ``(leaf, is_test, n, sum y, sum y squared)``. The inner nodes
    whose split saves least per leaf are closed first. The tree's size is bounded
    by its depth, whatever the number of rows.
    """
    error = {False: dict.fromkeys(nodes, 0.0), True: dict.fromkeys(nodes, 0.0)}
    rows = {False: 0, True: 0}
    for leaf, is_test, n, y, y2 in leaf_sums:
        rows[is_test] += n
        nid = leaf
        while nid is not None:
            mean = nodes[nid].value
            error[is_test][nid] += y2 - 2 * mean * y + n * mean * mean
            nid = nodes[nid].parent_id
    if not rows[False]:
        return []
    kept = {nid: TreeNode(**vars(nd)) for nid, nd in nodes.items()}
    result: list[Subtree] = []
    alpha = 0.0
    while True:
        below = {}  # leaves, training error and test error under each node
        for nid in sorted(kept, reverse=True):
            nd = kept[nid]
            if nd.left_id is None:
                below[nid] = (1, error[False][nid], error[True][nid])
            else:
                below[nid] = tuple(a + b for a, b in zip(below[nd.left_id], below[nd.right_id]))
        price = {
            nid: max(error[False][nid] - below[nid][1], 0.0) / rows[False] / (below[nid][0] - 1)
            for nid, nd in kept.items() if nd.left_id is not None
        }
        cheapest = min(price.values(), default=math.inf)
        if cheapest > alpha * (1 + 1e-9) + 1e-15:
            leaves, train, test = below[1]
            copy = {nid: TreeNode(**vars(nd)) for nid, nd in kept.items()}
            result.append(Subtree(copy, leaves, alpha, train / rows[False], test / rows[True] if rows[True] else None))
            if not price:
                return result
            alpha = cheapest
        for nid in [nid for nid, p in price.items() if p <= alpha * (1 + 1e-9) + 1e-15]:
            if nid in kept:
                kept[nid].left_id = kept[nid].right_id = None
        reachable = path_of(kept, 1)
        kept = {nid: nd for nid, nd in kept.items() if nid in reachable}


def predictions(nodes: dict[int, TreeNode], root: int, features: dict | None = None) -> tuple[Column, Column]:
    """(leaf id, leaf value) expressions for a tree."""
    leaf = route(nodes, root, features)
    values = {nid: nd.value for nid, nd in nodes.items() if nd.left_id is None or nd.left_id not in nodes}
    keys = sorted(values)
    value_map = F.create_map(*[x for k in keys for x in (F.lit(k).cast("bigint"), F.lit(values[k]).cast("double"))])
    return leaf, F.element_at(value_map, leaf)


def tree_from_table(rows: Sequence, feature_name=lambda f: f"x{f}") -> dict[int, TreeNode]:
    """Nodes of a saved tree (``node_id, left_id, right_id, feature, threshold, value, ...`` rows)."""
    nodes: dict[int, TreeNode] = {}
    for r in rows:
        nodes[r["node_id"]] = TreeNode(
            r["node_id"], 0, r.asDict().get("n_samples") or 0, r["value"],
            feature_name(r["feature"]) if r["feature"] is not None else None, r["threshold"], None,
            r["left_id"], r["right_id"],
        )
    for nid, nd in nodes.items():
        for c in (nd.left_id, nd.right_id):
            if c is not None and c in nodes:
                nodes[c].parent_id = nid
    roots = [nid for nid, nd in nodes.items() if nd.parent_id is None]
    for root in roots:
        for nid, path in path_of(nodes, root).items():
            nodes[nid].depth = len(path) - 1
    return nodes


def mean_squared_error(df: DataFrame, prediction: Column, label: str) -> Column:
    return F.avg((prediction - F.col(label)) * (prediction - F.col(label)))


def mean_gradient(df: DataFrame, features: Sequence[str], label: str, theta: Sequence[float], link: str = "identity") -> DataFrame:
    """``feature, gradient``: mean of ``(h(x) - y) * x_j`` with ``h = link(theta . [1, x])``."""
    lin = F.lit(theta[0])
    for w, f in zip(theta[1:], features):
        lin = lin + F.lit(w) * F.col(f)
    h = lin if link == "identity" else 1.0 / (1.0 + F.exp(-lin))
    resid = h - F.col(label)
    names = ["intercept", *features]
    aggs = [F.avg(resid).alias("intercept")] + [F.avg(resid * F.col(f)).alias(f) for f in features]
    row = df.agg(*aggs)
    stack = ", ".join(f"'{n}', `{n}`" for n in names)
    return row.selectExpr(f"stack({len(names)}, {stack}) as (feature, gradient)")
