"""Scoring rows with missing values: another feature decides where the asked one is missing.

A surrogate of a split is a threshold on another feature that sends most rows to the side
on which the split itself puts them. Surrogates are found level by level, since the rows that
reach a node depend on the surrogates above it. Rows are counted by node, feature and value,
and the counts are summed along the values within ranges first, then across them, so that no
task holds all values of a feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordino.operators.iterate import RoundStore
from ordino.operators.trees import TreeNode


def best_surrogates(sides: DataFrame, store: RoundStore, name: str) -> DataFrame:
    """``node, feature, agree, threshold, high_left`` from rows of ``node, goes_left, feature, x``.

    ``agree`` rows are on their own side if those with ``x <= threshold`` go left, or those above it
    with ``high_left``. Ties go to the smaller threshold, then to the former. A feature
    that does no better than sending all its rows to one side is left out.
    """
    group = ["node", "feature"]
    counts = sides.groupBy(*group, "x").agg(F.count_if("goes_left").alias("lefts"), F.count_if(~F.col("goes_left")).alias("rights"))
    counts = store.save_table(name, counts.repartitionByRange(*group, "x").withColumn("part", F.spark_partition_id()))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy(*group, "part").agg(F.sum("lefts").alias("l"), F.sum("rights").alias("r")).select(
        *group, "part",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("l", "r")],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in ("l", "r")],
    )
    upto = Window.partitionBy(*group, "part").orderBy("x")
    lefts, rights = F.sum("lefts").over(upto) + F.col("l_before"), F.sum("rights").over(upto) + F.col("r_before")
    low = counts.join(parts, [*group, "part"]).select(*group, "x", "l_all", "r_all", (lefts + F.col("r_all") - rights).alias("low"))
    high = F.col("l_all") + F.col("r_all") - F.col("low")
    order = F.struct((-F.greatest("low", high)).alias("wrong"), F.col("x").alias("threshold"), (high > F.col("low")).alias("high_left"))
    best = low.groupBy(*group).agg(F.min(order).alias("best"), F.max(F.greatest("l_all", "r_all")).alias("one_side"))
    return best.where(-F.col("best.wrong") > F.col("one_side")).select(*group, (-F.col("best.wrong")).alias("agree"), "best.threshold", "best.high_left")


def _tests(placed: DataFrame, inner: Sequence[TreeNode], features: Sequence[str], store: RoundStore) -> dict[int, Column]:
    """For each of the ``inner`` nodes of one level, whether a row goes left there; never NULL."""
    side, own = F.lit(None).cast("boolean"), F.lit(None).cast("string")
    for nd in inner:
        here = F.col("node") == nd.node_id
        side, own = F.when(here, F.col(nd.feature) <= nd.threshold).otherwise(side), F.when(here, F.lit(nd.feature)).otherwise(own)
    known = placed.select("node", side.alias("goes_left"), own.alias("own"), *features).where(F.col("goes_left").isNotNull())
    sides = known.unpivot(["node", "goes_left", "own"], list(features), "feature", "x").where("x IS NOT NULL AND feature != own")
    # At most one row for each node and feature.
    found = best_surrogates(sides, store, f"values-below-{inner[0].node_id}").collect()
    to_left = {r.node: r.left for r in known.groupBy("node").agg((2 * F.count_if("goes_left") >= F.count(F.lit(1))).alias("left")).collect()}
    tests = {}
    for nd in inner:
        choices = [F.col(nd.feature) <= nd.threshold]
        for r in sorted((r for r in found if r.node == nd.node_id), key=lambda r: (-r.agree, features.index(r.feature))):
            choices.append((F.col(r.feature) > r.threshold) if r.high_left else (F.col(r.feature) <= r.threshold))
        tests[nd.node_id] = F.coalesce(*choices, F.lit(to_left.get(nd.node_id, True)))
    return tests


def predict_with_surrogates(
    df: DataFrame, nodes: dict[int, TreeNode], root: int, key: str, features: Sequence[str], store: RoundStore | None = None
) -> DataFrame:
    """``key, node_id, prediction, n_missing``: each row's leaf, and at how many nodes on its way the asked value was missing.

    NULL and NaN are missing. Rows without any surrogate's feature follow most of the node's
    other rows, to the left if both sides are equal.
    """
    store = store or RoundStore(df.sparkSession, name="surrogates")
    rows = store.save_table("rows", df.select(key, *[F.when(~F.isnan(f), F.col(f)).alias(f) for f in features]))
    tests: dict[int, Column] = {}

    def walk(nid: int, missing: Column) -> Column:
        nd = nodes[nid]
        if nid not in tests:
            return F.struct(
                F.lit(nid).cast("bigint").alias("node_id"), F.lit(nd.value).cast("double").alias("prediction"), missing.alias("n_missing")
            )
        missing = missing + F.col(nd.feature).isNull().cast("int")
        return F.when(tests[nid], walk(nd.left_id, missing)).otherwise(walk(nd.right_id, missing))

    level = [nodes[root]]
    while inner := [nd for nd in level if nd.left_id in nodes]:
        placed = rows.withColumn("node", walk(root, F.lit(0))["node_id"])
        tests |= _tests(placed, inner, features, store)
        level = [nodes[child] for nd in inner for child in (nd.left_id, nd.right_id)]
    return rows.select(key, walk(root, F.lit(0)).alias("end")).select(key, "end.*")
