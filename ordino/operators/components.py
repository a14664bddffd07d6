"""Communicating classes (strongly connected components) and their periods.

Classes are found by the forward-backward colouring method: every remaining
vertex takes the smallest id that reaches it (min-label propagation along
edges); a vertex whose colour is its own id is a root, and the vertices of
the same colour that reach the root (propagation along reversed edges)
form its class, named by the root, which is the smallest id in it. Found
classes are removed and the rest is coloured again. Before colouring,
vertices with no in-edge or no out-edge from other remaining vertices are
peeled off as classes of one.

Both steps move one edge a round, so chains of vertices with a single in-edge and
a single out-edge are first replaced by one edge. Pointers that double their reach
each round find the ends of a chain in as many rounds as its length has binary
digits. Its vertices belong to the class of its ends if both are in one class.

Every loop state is written through :class:`RoundStore`, so plans stay
short and a lost executor never forces a recomputation from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordino.operators.graph import SplitEdges, cached_by_src, join_out_edges
from ordino.operators.iterate import RoundStore


def _lowest_reaching(out_edges: SplitEdges, vertices: DataFrame, store: RoundStore, rounds: Iterator[int]) -> DataFrame:
    """``id, label``: the smallest id of a vertex that reaches each vertex."""
    labels = vertices.select("id", F.col("id").alias("label"), F.lit(True).alias("changed"))
    while not labels.where("changed").isEmpty():
        # Only a label that fell in the last round can lower others.
        offers = join_out_edges(out_edges, labels.where("changed").select("id", "label"))
        lowest = offers.groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("offer"))
        labels = store.save(
            next(rounds),
            labels.join(lowest, "id", "left").select(
                "id",
                F.least("label", "offer").alias("label"),
                F.coalesce(F.col("offer") < F.col("label"), F.lit(False)).alias("changed"),
            ),
        )
    return labels.select("id", "label")


def _peel(live: DataFrame, store: RoundStore, rounds: Iterator[int]) -> DataFrame:
    """``live`` without edges at vertices that lack an in-edge or an out-edge, until none is left."""
    left, before = live.count(), None
    while left and left != before:
        ends = live.select(
            F.explode(F.array(
                F.struct(F.col("src").alias("id"), F.lit(True).alias("leaves")),
                F.struct(F.col("dst").alias("id"), F.lit(False).alias("leaves")),
            )).alias("end")
        ).select("end.*")
        core = ends.groupBy("id").agg(F.max("leaves").alias("out"), F.min("leaves").alias("only_out")).where(
            F.col("out") & ~F.col("only_out")
        )
        live = store.save(next(rounds), _between(live, core))
        left, before = live.count(), left
    return live


def _follow_chains(steps: DataFrame, store: RoundStore, rounds: Iterator[int]) -> DataFrame:
    """``id, last, low, open``: the last vertex of the chain that each of ``steps`` (``id, prev, next``) is on.

    ``open`` vertices have no last one: their chain is a ring, and ``low`` its smallest id.
    """
    following = steps.select(F.col("id").alias("next"), F.lit(True).alias("open"))
    state = steps.join(following, "next", "left").select(
        "id", F.when(F.col("open"), F.col("next")).otherwise(F.col("id")).alias("last"), F.col("id").alias("low"),
        F.coalesce("open", F.lit(False)).alias("open"), F.coalesce("open", F.lit(False)).alias("moved"),
    )
    state = store.save(next(rounds), state)
    # In every chain that isn't followed to its end, a round closes some vertices. Without such, only rings are left.
    while not state.where("moved").isEmpty():
        ahead = state.select(F.col("id").alias("last"), F.col("last").alias("far"), F.col("low").alias("far_low"), F.col("open").alias("far_open"))
        doubled = state.where("open").join(ahead, "last").select(
            "id", F.col("far").alias("last"), F.least("low", "far_low").alias("low"), F.col("far_open").alias("open"),
            (~F.col("far_open") | (F.col("far_low") < F.col("low"))).alias("moved"),
        )
        state = store.save(next(rounds), state.where("NOT open").withColumn("moved", F.lit(False)).unionByName(doubled))
    return state.drop("moved")


def _shorten_chains(edges: DataFrame, store: RoundStore, rounds: Iterator[int]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``edges`` with one edge for each chain, the vertices left out (``id, first, final``), and those on rings (``id, class_id``).

    ``first`` and ``final`` are the vertices before and after the chain.
    """
    both = edges.select("src", "dst", F.explode(F.array("src", "dst")).alias("id"))
    prev, following = (F.when(F.col("id") == F.col(end), F.col(other)) for end, other in (("dst", "src"), ("src", "dst")))
    steps = both.groupBy("id").agg(
        F.count(prev).alias("n_in"), F.count(following).alias("n_out"), F.max(prev).alias("prev"), F.max(following).alias("next")
    )
    steps = store.save(next(rounds), steps.where("n_in = 1 AND n_out = 1").select("id", "prev", "next"))
    state = _follow_chains(steps, store, rounds)
    chains = state.where("NOT open").select("id", "last")
    heads = steps.join(steps.select(F.col("id").alias("prev")), "prev", "left_anti").join(chains, "id").select("last", F.col("prev").alias("first"))
    ends = heads.join(steps.select(F.col("id").alias("last"), F.col("next").alias("final")), "last")
    ends = store.save(next(rounds), ends.select("last", "first", "final"))
    kept = edges.join(steps.select(F.col("id").alias("src")), "src", "left_anti").join(steps.select(F.col("id").alias("dst")), "dst", "left_anti")
    bridges = ends.where("first != final").select(F.col("first").alias("src"), F.col("final").alias("dst"))
    shorter = store.save(next(rounds), kept.select("src", "dst").unionByName(bridges).distinct())
    return shorter, chains.join(ends, "last").select("id", "first", "final"), state.where("open").select("id", F.col("low").alias("class_id"))


def _with_chains(found: DataFrame, chained: DataFrame) -> DataFrame:
    """``found`` (``id, class_id``) and the vertices of chains, all classes named by their smallest id."""
    before, after = (found.select(F.col("id").alias(end), F.col("class_id").alias(f"{end}_class")) for end in ("first", "final"))
    same = F.col("first_class") == F.col("final_class")
    joined = chained.join(before, "first").join(after, "final").select("id", F.when(same, F.col("first_class")).otherwise(F.col("id")).alias("class_id"))
    lowest = joined.groupBy("class_id").agg(F.min("id").alias("low"))
    return found.unionByName(joined).join(lowest, "class_id", "left").select("id", F.least("class_id", "low").alias("class_id"))


def _between(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Edges with both ends among ``vertices``."""
    return edges.join(vertices.select(F.col("id").alias("src")), "src", "left_semi").join(
        vertices.select(F.col("id").alias("dst")), "dst", "left_semi"
    ).select("src", "dst")


def communicating_classes(edges: DataFrame, vertices: DataFrame, store: RoundStore | None = None) -> DataFrame:
    """``id, class_id, recurrent`` for every vertex of a directed graph.

    ``class_id`` is the smallest id of the vertex's class; ``recurrent`` is
    true when no edge leads from the class to another class. Every round
    settles at least one vertex, so the search always ends. A graph without
    vertices gives no rows.
    """
    store = store or RoundStore(edges.sparkSession, name="classes")
    rounds = count(1)
    all_edges = store.save_table(
        "edges", edges.where(F.col("dst").isNotNull() & (F.col("src") != F.col("dst"))).select("src", "dst").distinct()
    )
    live, chained, rings = _shorten_chains(all_edges, store, rounds)
    apart = chained.select("id").unionByName(rings.select("id"))
    remaining = store.save_table("vertices", vertices.select("id").distinct().join(apart, "id", "left_anti"))
    found = remaining.select("id", F.col("id").alias("class_id")).limit(0)
    while True:
        live = _peel(live, store, rounds)
        core = store.save(next(rounds), live.select(F.col("src").alias("id")).distinct())
        found = found.unionByName(remaining.join(core, "id", "left_anti").select("id", F.col("id").alias("class_id")))
        if core.isEmpty():
            break
        out_edges = cached_by_src(live.withColumn("p", F.lit(1.0)))
        labels = _lowest_reaching(out_edges, core, store, rounds)
        out_edges.unpersist()
        # Classes lie within one colour, so only its inner edges lead back to a root.
        inner = (
            live.join(labels.select(F.col("id").alias("src"), F.col("label").alias("from")), "src")
            .join(labels.select(F.col("id").alias("dst"), F.col("label").alias("to")), "dst")
            .where(F.col("from") == F.col("to"))
        )
        in_edges = cached_by_src(inner.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1.0).alias("p")))
        members = labels.where(F.col("id") == F.col("label")).select("id", F.col("label").alias("class_id"))
        frontier = members = store.save(next(rounds), members)
        while not frontier.isEmpty():
            back = join_out_edges(in_edges, frontier).select(F.col("dst").alias("id"), "class_id").distinct()
            frontier = store.save(next(rounds), back.join(members, "id", "left_anti"))
            members = members.unionByName(frontier)
        in_edges.unpersist()
        members = store.save(next(rounds), members)
        found = found.unionByName(members)
        remaining = store.save(next(rounds), core.join(members, "id", "left_anti"))
        live = store.save(next(rounds), _between(live, remaining))
    found = store.save(next(rounds), found)
    classes = store.save(next(rounds), _with_chains(found, chained).unionByName(rings))
    leaving = (
        all_edges.join(classes.withColumnRenamed("id", "src").withColumnRenamed("class_id", "c_src"), "src")
        .join(classes.withColumnRenamed("id", "dst").withColumnRenamed("class_id", "c_dst"), "dst")
        .where(F.col("c_src") != F.col("c_dst"))
        .select(F.col("c_src").alias("class_id"))
        .distinct()
    )
    return classes.join(leaving.withColumn("__leaves", F.lit(True)), "class_id", "left").select(
        "id", "class_id", F.col("__leaves").isNull().alias("recurrent")
    )


def chain_period(edges: DataFrame, classes: DataFrame, store: RoundStore | None = None) -> DataFrame:
    """``class_id, period, primitive`` per class.

    The period is the greatest common divisor of cycle lengths inside the
    class: with breadth-first levels from the class root, it is the gcd of
    ``level(u) + 1 - level(v)`` over the class's edges ``u -> v``. A class
    without an inner edge has no cycle and a NULL period. ``primitive`` is
    true only when the whole graph is one class of period 1.
    """
    spark = edges.sparkSession
    store = store or RoundStore(spark, name="period")
    cls = classes.select("id", "class_id")
    inner = (
        edges.where(F.col("dst").isNotNull()).select("src", "dst").distinct()
        .join(cls.withColumnRenamed("id", "src").withColumnRenamed("class_id", "c1"), "src")
        .join(cls.withColumnRenamed("id", "dst").withColumnRenamed("class_id", "c2"), "dst")
        .where(F.col("c1") == F.col("c2"))
        .select("src", "dst", F.col("c1").alias("class_id"))
    )
    inner = store.save_table("inner", inner)
    frontier = levels = store.save(0, cls.where(F.col("id") == F.col("class_id")).select("id", F.lit(0).alias("level")))
    out_edges, depth = cached_by_src(inner.select("src", "dst", F.lit(1.0).alias("p"))), 0
    while not frontier.isEmpty():
        depth += 1
        reached = join_out_edges(out_edges, frontier.select("id")).select(F.col("dst").alias("id")).distinct()
        frontier = store.save(depth, reached.join(levels, "id", "left_anti").withColumn("level", F.lit(depth)))
        levels = store.load_rounds(range(depth + 1), frontier.schema)
    out_edges.unpersist()
    diffs = (
        inner.join(levels.withColumnRenamed("id", "src").withColumnRenamed("level", "ls"), "src")
        .join(levels.withColumnRenamed("id", "dst").withColumnRenamed("level", "ld"), "dst")
        .groupBy("class_id")
        .agg(F.collect_set(F.abs(F.col("ls") + 1 - F.col("ld"))).alias("diffs"))
    )
    divisor = F.array_max(
        F.filter(
            F.sequence(F.lit(1), F.greatest(F.array_max("diffs"), F.lit(1))),
            lambda d: F.forall("diffs", lambda x: x % d == 0),
        )
    )
    per_class = cls.select("class_id").distinct().join(diffs, "class_id", "left").select(
        "class_id", F.when(F.col("diffs").isNotNull(), divisor).cast("int").alias("period")
    )
    per_class = store.save_table("periods", per_class)
    summary = per_class.agg(F.count(F.lit(1)).alias("n"), F.max("period").alias("p")).first()
    primitive = summary["n"] == 1 and summary["p"] == 1
    return per_class.withColumn("primitive", F.lit(bool(primitive)))
