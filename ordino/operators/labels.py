"""Labels of unlabelled vertices, inferred together from their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordino.operators.graph import SplitEdges, cached_by_src, join_out_edges
from ordino.operators.iterate import RoundStore


def _passed_on(links: SplitEdges, shares: DataFrame) -> DataFrame:
    moved = join_out_edges(links, shares.select("id", "label", "value"))
    return moved.groupBy(F.col("dst").alias("id"), "label").agg(F.sum(F.col("value") * F.col("p")).alias("value"))


def spread_labels(edges: DataFrame, vertices: DataFrame, tolerance: float = 1e-7, store: RoundStore | None = None) -> DataFrame:
    """``id, label, share`` for each of ``vertices`` (``id, label``) whose label is NULL.

    A vertex has a share of every label: 1 of its own if it is known, else the mean of its neighbours'
    shares by the weight of the ``edges`` between them, whatever their direction. The result is the label with
    the largest share, the smallest of labels less than 1e-6 apart. Without a path to a known vertex it is NULL with share 0.

    Shares grow from 0, and those of a vertex that known labels reach add up to 1 in the end. What is
    missing from 1 therefore bounds the error, and the rounds stop when it is below ``tolerance`` everywhere.
    """
    store = store or RoundStore(edges.sparkSession, name="labels")
    vertices = store.save_table("vertices", vertices)
    apart = edges.where(F.col("src") != F.col("dst"))
    both = apart.select("src", "dst", "weight").unionByName(apart.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    both = store.save_table("links", both.groupBy("src", "dst").agg(F.sum("weight").alias("weight")))
    unknown = vertices.where("label IS NULL").select("id")
    # Shares flow from src to dst, as parts of all that dst is linked with.
    links = both.join(unknown.withColumnRenamed("id", "dst"), "dst").join(both.groupBy(F.col("src").alias("dst")).agg(F.sum("weight").alias("total")), "dst")
    links = cached_by_src(links.select("src", "dst", (F.col("weight") / F.col("total")).alias("p")))
    given = store.save_table("given", _passed_on(links, vertices.where("label IS NOT NULL").select("id", "label", F.lit(1.0).alias("value"))))
    shares, rounds, reached = given, 0, -1
    while True:
        sums = shares.groupBy("id").agg((1 - F.sum("value")).alias("missing"))
        n, missing = sums.agg(F.count(F.lit(1)), F.max("missing")).first()
        if n == reached and (missing or 0.0) < tolerance:
            break
        rounds, reached = rounds + 1, n
        parts = given.unionByName(_passed_on(links, shares))
        shares = store.save(rounds, parts.groupBy("id", "label").agg(F.sum("value").alias("value")))
    links.unpersist()
    most = shares.groupBy("id").agg(F.max("value").alias("most"))
    best = shares.join(most, "id").where(F.col("value") > F.col("most") - 1e-6).groupBy("id").agg(F.min(F.struct("label", "value")).alias("best"))
    return unknown.join(best, "id", "left").select("id", "best.label", F.coalesce("best.value", F.lit(0.0)).alias("share"))
