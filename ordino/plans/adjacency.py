"""Jobs over ``adjacency_lines``: ``node<TAB>{'neighbour': count, ...}`` per line.

Valid lines become weighted edges; lines that repeat a node are merged by
summing the weights of equal ``(src, dst)`` pairs. Vertices are every source
and every neighbour, so nodes with empty maps and neighbours without a line
of their own are kept. These edges feed the weighted and normalized
PageRanks and the Markov-chain analyses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordino.operators import components as comp
from ordino.operators import graph as g
from ordino.operators.iterate import RoundStore
from ordino.plans.common import materialize, output_dir, set_aside
from ordino.session import scratch_path
from ordino.sources.graphs import parse_adjacency as parse_lines
from ordino.sources.sinks import kv_line, write_lines
from ordino.sources.tables import read_table

# The start vertex of the power-iteration job.
START_VERTEX = 7


def entries(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, src, dst, weight`` of valid lines (NULL dst for an empty map)."""
    lines = read_table(spark, folder, "adjacency_lines").select("line_id", "line")
    return parse_lines(lines).where("ok").select("line_id", "src", "dst", "weight")


def merged_edges(spark: SparkSession, folder: str) -> DataFrame:
    """``src, dst, weight``: weights of equal pairs summed over all valid lines."""
    e = entries(spark, folder).where(F.col("dst").isNotNull())
    return e.groupBy("src", "dst").agg(F.sum("weight").cast("bigint").alias("weight"))


def vertices(spark: SparkSession, folder: str) -> DataFrame:
    return g.vertex_set(entries(spark, folder))


def parse_adjacency(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One row per map entry; invalid lines are written aside."""
    parsed = parse_lines(read_table(spark, folder, "adjacency_lines").select("line_id", "line"))
    set_aside(
        parsed.where(~F.col("ok")).select("line_id", "line").distinct(),
        output_dir(spark, "invalid-adjacency", out_dir),
    )
    return parsed.where("ok").select("line_id", "src", "dst", "weight")


def merge_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    return g.merge_adjacency(entries(spark, folder), vertices(spark, folder))


def dangling_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return g.dangling_vertices(entries(spark, folder), vertices(spark, folder))


def edge_contributions(spark: SparkSession, folder: str) -> DataFrame:
    ranks = vertices(spark, folder).select("id", F.lit(1.0).alias("rank"))
    return g.edge_contributions(merged_edges(spark, folder), ranks)


def transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return g.transition_matrix(merged_edges(spark, folder))


def check_stochastic(spark: SparkSession, folder: str) -> DataFrame:
    return g.check_stochastic(g.transition_matrix(merged_edges(spark, folder)), vertices(spark, folder))


def power_iteration(spark: SparkSession, folder: str, steps: int = 20) -> DataFrame:
    """Mass 1 on the start vertex, ``steps`` undamped products with the transition matrix."""
    start = spark.createDataFrame([(START_VERTEX, 1.0)], "id bigint, p double")
    q = g.transition_matrix(merged_edges(spark, folder))
    return g.power_iteration(start, q, steps).select(F.col("step").cast("int"), "id", "p")


def pagerank_weighted(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Ten rounds with link counts as weights; ranks written highest first."""
    out = output_dir(spark, "pagerank-weighted", out_dir)
    ranks = g.pagerank_weighted(
        merged_edges(spark, folder), vertices(spark, folder), 10, 0.85, RoundStore(spark, f"{out}/rounds")
    )
    write_lines(ranks.orderBy(F.col("rank").desc(), "id"), f"{out}/ranks", kv_line(F.col("id"), F.col("rank")))
    return ranks


def pagerank_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return g.pagerank_normalized(merged_edges(spark, folder), vertices(spark, folder), 20, 0.85)


def pagerank_converged(spark: SparkSession, folder: str, state_dir: str | None = None) -> DataFrame:
    """Normalized PageRank until settled; ``state_dir`` holding earlier rounds resumes the run."""
    store = RoundStore(spark, state_dir, name="pagerank-converged")
    return g.pagerank_converged(merged_edges(spark, folder), vertices(spark, folder), store=store)


def communicating_classes(spark: SparkSession, folder: str) -> DataFrame:
    return comp.communicating_classes(merged_edges(spark, folder), vertices(spark, folder))


def chain_period(spark: SparkSession, folder: str) -> DataFrame:
    edges = merged_edges(spark, folder)
    classes = comp.communicating_classes(edges, vertices(spark, folder))
    return comp.chain_period(edges, classes)


def adjacency_graph_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per vertex: normalized rank, weighted degrees, dangling flag and class."""
    edges = merged_edges(spark, folder)
    verts = vertices(spark, folder)
    ranks = g.pagerank_normalized(edges, verts, 20, 0.85)
    degrees = g.weighted_degrees(edges, verts)
    classes = comp.communicating_classes(edges, verts)
    return (
        degrees.join(ranks, "id")
        .join(classes, "id")
        .select(
            "id", "rank", "in_weight", "out_weight", (F.col("out_weight") == 0).alias("dangling"),
            "class_id", "recurrent",
        )
    )


def surfer_end_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Chance that a walk from an evenly chosen vertex settles in each closed class."""
    out = scratch_path(spark, "surfer-ends")
    edges, verts = materialize(merged_edges(spark, folder), f"{out}/edges"), materialize(vertices(spark, folder), f"{out}/vertices")
    return g.absorption(g.transition_matrix(edges), comp.communicating_classes(edges, verts))
