"""Jobs over ``observations`` (and the saved tree in ``tree_nodes``).

Observations carry a feature array ``[x0, x1, x2]``, a ``segment`` category
and a label ``y`` (NULL for unlabelled rows). The jobs compute split
candidates and their statistics, fit regression trees by distributed split
search, and score, report on and compare trees.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordino.operators import surrogates
from ordino.operators import trees as t
from ordino.plans.common import materialize, output_dir
from ordino.session import scratch_path
from ordino.sources.tables import read_table

FEATURES = ("x0", "x1", "x2")
CATEGORIES = ("segment",)
LABEL = "y"
PRUNING_SCHEMA = "leaves int, alpha double, train_mse double, test_mse double, chosen boolean"
# Coefficients (intercept first) of the linear model whose gradient is reported.
GRADIENT_THETA = (0.5, 1.0, 0.2, 1.0)


def observations(spark: SparkSession, folder: str) -> DataFrame:
    """``obs_id, segment, x0, x1, x2, y`` with the feature array expanded."""
    obs = read_table(spark, folder, "observations").select("obs_id", "segment", "features", "y")
    return t.expand_features(obs, "features", FEATURES).select("obs_id", "segment", *FEATURES, "y")


def labelled(spark: SparkSession, folder: str) -> DataFrame:
    return observations(spark, folder).where(F.col(LABEL).isNotNull())


def saved_tree(spark: SparkSession, folder: str) -> dict[int, t.TreeNode]:
    """The saved tree's nodes (a handful of rows, collected)."""
    return t.tree_from_table(read_table(spark, folder, "tree_nodes").collect())


def expand_features(spark: SparkSession, folder: str) -> DataFrame:
    return observations(spark, folder)


def equal_width_splits(spark: SparkSession, folder: str) -> DataFrame:
    return t.equal_width_splits(labelled(spark, folder), FEATURES, 10)


def midpoint_splits(spark: SparkSession, folder: str) -> DataFrame:
    return t.midpoint_splits(labelled(spark, folder), FEATURES)


def _root_candidates(spark: SparkSession, folder: str, numeric, categorical) -> t.Candidates:
    rows = labelled(spark, folder).withColumn("__node", F.lit(0).cast("bigint"))
    return t.search_splits(rows, "__node", [0], numeric, categorical, LABEL, 10)


def _split_rows(spark: SparkSession, splits, with_values: bool) -> DataFrame:
    rows = []
    for s in splits:
        rows.append(
            (
                0, s.feature, s.threshold, ",".join(s.left_set) if s.left_set is not None else None,
                float(s.gain), s.left.mean, s.right.mean, s.left.n, s.right.n,
            )
        )
    return spark.createDataFrame(
        rows,
        "node bigint, feature string, threshold double, left_set string, gain double, "
        "left_value double, right_value double, n_left bigint, n_right bigint",
    )


def ordered_split_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Every equal-width threshold of every numeric feature, scored at the root."""
    cands = _root_candidates(spark, folder, FEATURES, [])
    return _split_rows(spark, cands.numeric, False).select("node", "feature", "threshold", "n_left", "n_right", "gain")


def categorical_split_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Segment prefixes (ordered by mean label) scored at the root."""
    cands = _root_candidates(spark, folder, [], CATEGORIES)
    return _split_rows(spark, cands.categorical, False).select(
        "node", "feature", "left_set", "n_left", "n_right", "gain"
    )


def best_split_root(spark: SparkSession, folder: str) -> DataFrame:
    """The highest-gain root split over numeric and category candidates."""
    cands = _root_candidates(spark, folder, FEATURES, CATEGORIES)
    best = t.best_of(cands)
    return _split_rows(spark, [best[0]] if 0 in best else [], True).select(
        "node", "feature", "threshold", "left_set", "gain", "left_value", "right_value", "n_left", "n_right"
    )


def _write_nodes(spark: SparkSession, nodes, name: str, out_dir: str | None) -> DataFrame:
    table = t.node_table(spark, nodes)
    path = output_dir(spark, name, out_dir)
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def fit_regression_tree(spark: SparkSession, folder: str, max_depth: int = 5, out_dir: str | None = None) -> DataFrame:
    """Greedy tree of depth five; the node table is written and returned."""
    nodes = t.fit_regression_tree(labelled(spark, folder), FEATURES, CATEGORIES, LABEL, max_depth=max_depth)
    return _write_nodes(spark, nodes, "regression-tree", out_dir)


def fit_tree_best_first(spark: SparkSession, folder: str, max_leaves: int = 5, out_dir: str | None = None) -> DataFrame:
    """Tree grown to five leaves by largest gain first; the node table is written and returned."""
    nodes = t.fit_tree_best_first(labelled(spark, folder), FEATURES, CATEGORIES, LABEL, max_leaves=max_leaves)
    return _write_nodes(spark, nodes, "best-first-tree", out_dir)


def predict_saved_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf and prediction of the saved tree for every observation."""
    nodes = saved_tree(spark, folder)
    leaf, value = t.predictions(nodes, 0)
    return observations(spark, folder).select("obs_id", leaf.alias("node_id"), value.alias("prediction"))


def predict_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf and prediction of the saved tree, with other features standing in for missing ones."""
    return surrogates.predict_with_surrogates(observations(spark, folder), saved_tree(spark, folder), 0, "obs_id", FEATURES)


def _routed_paths(spark: SparkSession, folder: str):
    nodes = saved_tree(spark, folder)
    paths = t.path_of(nodes, 0)
    leaf = t.route(nodes, 0)
    path_map = F.create_map(
        *[x for nid in sorted(paths) for x in (F.lit(nid).cast("bigint"), F.array(*[F.lit(p).cast("bigint") for p in paths[nid]]))]
    )
    rows = labelled(spark, folder).select(F.explode(F.element_at(path_map, leaf)).alias("node_id"), LABEL)
    return nodes, rows


def node_stats_saved_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Label totals of every saved-tree node over the labelled rows passing through it."""
    nodes, rows = _routed_paths(spark, folder)
    stats = t.node_stats(rows, "node_id", LABEL).withColumnRenamed("node", "node_id")
    all_nodes = spark.createDataFrame([(nid,) for nid in sorted(nodes)], "node_id bigint")
    return all_nodes.join(stats, "node_id", "left").select(
        "node_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("sum_y", F.lit(0.0)).alias("sum_y"),
        F.coalesce("sum_y2", F.lit(0.0)).alias("sum_y2"),
        "mean",
        "mse",
    )


def _rule_text(nodes, nid: int) -> str:
    parts = []
    cur = nodes[nid]
    while cur.parent_id is not None:
        parent = nodes[cur.parent_id]
        op = "<=" if parent.left_id == cur.node_id else ">"
        parts.append(f"{parent.feature} {op} {parent.threshold!r}")
        cur = parent
    return " and ".join(reversed(parts))


def tree_node_report(spark: SparkSession, folder: str) -> DataFrame:
    """Path rule, row count, mean and error of every saved-tree node."""
    nodes, rows = _routed_paths(spark, folder)
    stats = t.node_stats(rows, "node_id", LABEL).withColumnRenamed("node", "node_id")
    info = spark.createDataFrame(
        [(nid, nodes[nid].parent_id, _rule_text(nodes, nid)) for nid in sorted(nodes)],
        "node_id bigint, parent_id bigint, rule string",
    )
    return info.join(stats, "node_id", "left").select(
        "node_id", "parent_id", "rule", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.col("mean").alias("value"), "mse",
    )


def compare_tree_depths(spark: SparkSession, folder: str, depths=(2, 5)) -> DataFrame:
    """Training and test error by depth: the deepest tree is fitted once on the
    training rows and its truncations are scored together in one aggregate."""
    rows = labelled(spark, folder).withColumn("__test", F.pmod(F.col("obs_id"), F.lit(5)) == 0)
    deepest = t.fit_regression_tree(rows.where(~F.col("__test")), FEATURES, CATEGORIES, LABEL, max_depth=max(depths))
    aggs = []
    for d in depths:
        _, pred = t.predictions(t.truncate(deepest, d), 1)
        err = (pred - F.col(LABEL)) * (pred - F.col(LABEL))
        aggs.append(F.avg(F.when(~F.col("__test"), err)).alias(f"train_{d}"))
        aggs.append(F.avg(F.when(F.col("__test"), err)).alias(f"test_{d}"))
    r = rows.agg(*aggs).first()
    return spark.createDataFrame(
        [(d, r[f"train_{d}"], r[f"test_{d}"]) for d in depths], "depth int, train_mse double, test_mse double"
    )


def mean_gradient(spark: SparkSession, folder: str) -> DataFrame:
    """Mean squared-error gradient of a linear model at fixed coefficients."""
    rows = labelled(spark, folder).where(
        F.col("x0").isNotNull() & F.col("x1").isNotNull() & F.col("x2").isNotNull()
    )
    return t.mean_gradient(rows, FEATURES, LABEL, GRADIENT_THETA)


def _without_nulls(rows: DataFrame) -> DataFrame:
    """Rows as MLlib takes them: a NULL feature lies above all others, a NULL segment is its own."""
    tops = rows.agg(*[F.max(f).alias(f) for f in FEATURES]).first()
    return rows.select(
        "obs_id",
        *[F.coalesce(F.col(f), F.lit(float(tops[f] or 0.0) + 1.0)).alias(f) for f in FEATURES],
        t.category_label("segment").alias("segment"),
        LABEL,
    )


def _pipeline(regressor) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="segment", outputCol="segment_ix", handleInvalid="keep"),
            VectorAssembler(inputCols=[*FEATURES, "segment_ix"], outputCol="inputs"),
            regressor,
        ]
    )


def _is_test() -> Column:
    return F.pmod(F.col("obs_id"), F.lit(5)) == 0


def tree_ensemble_forecast(spark: SparkSession, folder: str, trees: int = 40) -> DataFrame:
    """Labels of the test rows by boosted trees that saw only the training rows."""
    rows = materialize(_without_nulls(labelled(spark, folder)), scratch_path(spark, "ensemble-rows"))
    boosted = GBTRegressor(featuresCol="inputs", labelCol=LABEL, maxDepth=4, maxIter=trees, maxBins=64, stepSize=0.15, seed=1)
    model = _pipeline(boosted).fit(rows.where(~_is_test()))
    return model.transform(rows.where(_is_test())).select("obs_id", LABEL, "prediction")


def prune_regression_tree(spark: SparkSession, folder: str, max_depth: int = 10, out_dir: str | None = None) -> DataFrame:
    """Cost-complexity pruning: every subtree that is best at some price of a leaf, and its errors.

    Training and test rows are summed per leaf of the large tree; pruning itself
    needs only those sums. The node table of the chosen subtree is written.
    """
    rows = materialize(labelled(spark, folder), scratch_path(spark, "pruning-rows"))
    nodes = t.fit_regression_tree(rows.where(~_is_test()), FEATURES, CATEGORIES, LABEL, max_depth=max_depth)
    y = F.col(LABEL)
    sums = rows.groupBy(t.route(nodes, 1).alias("leaf"), _is_test().alias("test")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("y"), F.sum(y * y).alias("y2")
    )
    subtrees = t.prune(nodes, [(r["leaf"], r["test"], r["n"], r["y"], r["y2"]) for r in sums.collect()])
    if not subtrees:
        return spark.createDataFrame([], PRUNING_SCHEMA)
    chosen = min(subtrees, key=lambda s: (math.inf if s.test_mse is None else s.test_mse, s.leaves))
    _write_nodes(spark, chosen.nodes, "pruned-tree", out_dir)
    return spark.createDataFrame(
        [(s.leaves, s.alpha, s.train_mse, s.test_mse, s is chosen) for s in subtrees], PRUNING_SCHEMA
    )


def tree_cross_check(spark: SparkSession, folder: str, max_depth: int = 5) -> DataFrame:
    """Training error of the greedy depth-five tree beside Spark MLlib's regression tree.

    Both fit the labelled rows with the same depth and minimum node size.
    MLlib cannot take NULL features, so a NULL becomes a value above every
    observed one, which goes right at every threshold exactly as in the
    greedy tree; the segment is indexed with NULL as its own category. The
    two trees choose thresholds differently (ten equal-width candidates per
    node against MLlib's 32 quantile bins), so their errors are close but not
    equal.
    """
    rows = labelled(spark, folder)
    ours = t.fit_regression_tree(rows, FEATURES, CATEGORIES, LABEL, max_depth=max_depth)
    leaf, pred = t.predictions(ours, 1)
    ours_row = rows.agg(t.mean_squared_error(rows, pred, LABEL).alias("mse")).first()

    filled = _without_nulls(rows)
    model = _pipeline(
        DecisionTreeRegressor(featuresCol="inputs", labelCol=LABEL, maxDepth=max_depth, minInstancesPerNode=1, maxBins=32)
    ).fit(filled)
    scored = model.transform(filled)
    theirs = scored.agg(F.avg((F.col("prediction") - F.col(LABEL)) ** 2).alias("mse")).first()
    tree = model.stages[-1]
    n_leaves = sum(1 for nd in ours.values() if nd.left_id not in ours)
    depth = max(nd.depth for nd in ours.values())
    return spark.createDataFrame(
        [
            ("greedy", depth, n_leaves, float(ours_row["mse"])),
            ("mllib", tree.depth, (tree.numNodes + 1) // 2, float(theirs["mse"])),
        ],
        "model string, depth int, leaves int, train_mse double",
    )
