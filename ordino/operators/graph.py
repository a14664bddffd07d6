"""Link tables, PageRank variants and Markov-chain operators.

Graphs are edge tables ``(src, dst[, weight])`` plus a vertex table ``(id)``;
they are never held as neighbour arrays inside loops. One propagation step -
join the edges with the current values on ``src``, multiply, and sum per
``dst`` - is shared by every PageRank and by the matrix products. The sum is
partially aggregated before the shuffle, so a vertex that receives a large
share of all links (a hub) does not overload one task.

Iterative operators keep their edges cached and partitioned by ``src`` and
write each round's vertex values through :class:`RoundStore`. A source with
more edges than one partition's fair share (a hub linking to a third of the
graph) is split: its edges are spread over several salted sub-partitions and
its value is sent to each of them, so no task holds more than about one
share of the edges.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordino.operators.iterate import RoundStore
from ordino.operators.products import measure, number_ids, tile_matrix
from ordino.session import scratch_path

#: Bytes of the numbers of all sources that are followed at once.
BATCH_BYTES = 1 << 30


def distinct_edges(edges: DataFrame) -> DataFrame:
    """One row per distinct ``(src, dst)`` with ``n`` the number of repeats; self-loops stay."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def vertex_set(edges: DataFrame) -> DataFrame:
    """Every id seen as a source or a target (NULL removed)."""
    ids = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    return ids.where(F.col("id").isNotNull()).distinct()


def group_values(df: DataFrame, key: str, value: str, items_col: str = "items") -> DataFrame:
    """All values of each key, sorted, with their number (an adjacency list)."""
    return df.groupBy(key).agg(
        F.sort_array(F.collect_list(value)).alias(items_col), F.count(value).alias(f"n_{items_col}")
    )


def merge_adjacency(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``id, neighbours``: each neighbour repeated by its weight, sorted; ``[]`` when none."""
    lists = edges.where(F.col("dst").isNotNull()).groupBy("src").agg(
        F.sort_array(F.flatten(F.collect_list(F.array_repeat(F.col("dst"), F.col("weight").cast("int"))))).alias(
            "neighbours"
        )
    )
    return vertices.join(lists, vertices["id"] == lists["src"], "left").select(
        "id", F.coalesce(F.col("neighbours"), F.array().cast("array<bigint>")).alias("neighbours")
    )


def dangling_vertices(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Vertices with no outgoing edge (anti-join on the edge sources)."""
    sources = edges.where(F.col("dst").isNotNull()).select(F.col("src").alias("id")).distinct()
    return vertices.join(sources, "id", "left_anti")


def transition_matrix(edges: DataFrame) -> DataFrame:
    """``src, dst, p``: ``p = weight / out-weight of src``; dangling rows stay all zero."""
    e = edges.where(F.col("dst").isNotNull())
    out_w = e.groupBy("src").agg(F.sum("weight").alias("__out"))
    return e.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("__out")).alias("p"))


def edge_contributions(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """``src, dst, contrib``: inner join of links and ranks, ``rank * p`` per link."""
    p = transition_matrix(edges)
    return p.join(ranks, p["src"] == ranks["id"], "inner").select(
        "src", "dst", (F.col("rank") * F.col("p")).alias("contrib")
    )


def check_stochastic(transitions: DataFrame, vertices: DataFrame, tol: float = 1e-9) -> DataFrame:
    """``id, row_sum, ok``: whether each state's outgoing probabilities sum to one."""
    sums = transitions.groupBy("src").agg(F.sum("p").alias("row_sum"))
    return vertices.join(sums, vertices["id"] == sums["src"], "left").select(
        "id",
        F.coalesce(F.col("row_sum"), F.lit(0.0)).alias("row_sum"),
        (F.abs(F.coalesce(F.col("row_sum"), F.lit(0.0)) - 1.0) <= tol).alias("ok"),
    )


@dataclass
class SplitEdges:
    """Transition rows cached by ``(src, __salt)``; heavy sources own several salts."""

    edges: DataFrame
    salts: dict

    def fanout(self, id_col: Column) -> Column:
        """Number of salted sub-partitions of a vertex (1 for all but heavy sources)."""
        if not self.salts:
            return F.lit(1)
        table = F.create_map(*[x for k, v in self.salts.items() for x in (F.lit(k), F.lit(v))])
        return F.coalesce(F.element_at(table, id_col), F.lit(1))

    def unpersist(self) -> None:
        self.edges.unpersist()


def join_out_edges(split: SplitEdges, rows: DataFrame, id_col: str = "id") -> DataFrame:
    """``rows`` joined with the out-edges of their ``id_col`` (renamed ``src``), adding ``dst`` and ``p``.

    A row of a heavy source is sent to each of its salted pieces, so the
    join task of every piece holds about one share of the edges.
    """
    salted = rows.withColumn("__salt", F.explode(F.sequence(F.lit(0), split.fanout(F.col(id_col)) - 1)))
    return split.edges.join(salted.withColumnRenamed(id_col, "src"), ["src", "__salt"]).drop("__salt")


def propagate(transitions: DataFrame | SplitEdges, values: DataFrame, value_col: str = "value") -> DataFrame:
    """``id, value``: ``sum over edges u->v of value(u) * p(u, v)`` for each reached ``v``."""
    if isinstance(transitions, SplitEdges):
        joined = join_out_edges(transitions, values)
    else:
        joined = transitions.join(values, transitions["src"] == values["id"], "inner")
    return joined.groupBy(F.col("dst").alias("id")).agg(F.sum(F.col(value_col) * F.col("p")).alias(value_col))


def cached_by_src(transitions: DataFrame) -> SplitEdges:
    """Transitions partitioned by source for the rounds of an iteration, heavy sources split.

    A source is heavy when it has more edges than ``total / partitions``;
    fewer than ``partitions`` sources can be, so the salt table sent to the
    tasks holds at most one entry per partition. A heavy source is cut into
    pieces of about a quarter share, so that pieces hashed to the same
    partition still add up to about one share.

    The cached plan is built with adaptive execution off (it is switched
    back on at once; later rounds stay adaptive), because an adaptive cached
    plan does not report its hash partitioning. Joins of later rounds then
    shuffle only the vertex values, never the edges again.
    """
    spark = transitions.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written once: the counting passes below and any recomputation of the
    # cache after a lost executor read this copy instead of the input's plan.
    path = scratch_path(spark, "transitions")
    transitions.write.mode("overwrite").parquet(path)
    transitions = spark.read.parquet(path)
    per_src = transitions.groupBy("src").agg(F.count(F.lit(1)).alias("__n"))
    total = per_src.agg(F.sum("__n")).first()[0] or 0
    share = max(math.ceil(total / n), 1)
    piece = max(share // 4, 1)
    salts = {r["src"]: math.ceil(r["__n"] / piece) for r in per_src.where(F.col("__n") > share).collect()}
    split = SplitEdges(transitions, salts)
    salt = F.pmod(F.xxhash64(F.col("dst")), split.fanout(F.col("src")))
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "false")
    try:
        split.edges = (
            transitions.withColumn("__salt", salt.cast("int"))
            .repartition(n, "src", "__salt")
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
    return split


def power_iteration(
    state: DataFrame,
    transitions: DataFrame,
    steps: int,
    trace: bool = False,
    store: RoundStore | None = None,
) -> DataFrame:
    """``step, id, p``: ``x <- xQ`` with no damping or rescaling (mass may leak).

    ``state`` is ``id, p``. Step 1 is the first product. Only positive
    entries are kept. With ``trace`` every step is returned, else the last.
    """
    spark = state.sparkSession
    store = store or RoundStore(spark, name="power-iteration")
    q = cached_by_src(transitions)
    x = state.select("id", F.col("p").alias("value"))
    steps_out = []
    for k in range(1, steps + 1):
        nxt = propagate(q, x).where(F.col("value") > 0)
        x = store.save(k, nxt)
        if trace:
            steps_out.append(x.select(F.lit(k).alias("step"), "id", F.col("value").alias("p")))
    q.unpersist()
    if trace:
        out = steps_out[0]
        for s in steps_out[1:]:
            out = out.unionByName(s)
        return out
    return x.select(F.lit(steps).alias("step"), "id", F.col("value").alias("p"))


def absorption(
    transitions: DataFrame, classes: DataFrame, tol: float = 1e-7, store: RoundStore | None = None
) -> DataFrame:
    """``class_id, n_states, p``: chance that a walk from an evenly chosen state ends in each recurrent class.

    ``classes`` are ``id, class_id, recurrent``. A walk that enters a recurrent
    class is done, so each round moves only the walks still outside, until what is
    left of them is below the share ``tol`` of a single start.
    """
    store = store or RoundStore(transitions.sparkSession, name="absorption")
    classes = store.save_table("classes", classes)
    n = classes.count()
    outside = classes.where(~F.col("recurrent")).select("id")
    q = cached_by_src(transitions.join(outside.withColumnRenamed("id", "src"), "src", "left_semi"))
    walks = classes.select("id", "class_id", "recurrent", F.lit(1.0).alias("value"))
    ended, k = [], 0
    while True:
        ended.append(walks.where("recurrent").select("class_id", "value"))
        walking = walks.where(~F.col("recurrent")).select("id", "value")
        if (walking.agg(F.sum("value")).first()[0] or 0.0) < tol:
            break
        k += 1
        walks = store.save(k, propagate(q, walking).join(classes, "id").select("id", "class_id", "recurrent", "value"))
    q.unpersist()
    arrivals = reduce(DataFrame.unionByName, ended).groupBy("class_id").agg((F.sum("value") / max(n, 1)).alias("p"))
    sizes = classes.where("recurrent").groupBy("class_id").agg(F.count(F.lit(1)).alias("n_states"))
    return sizes.join(arrivals, "class_id").select("class_id", "n_states", "p")


def k_step_probabilities(
    transitions: DataFrame, k: int, sources: DataFrame | None = None, store: RoundStore | None = None
) -> DataFrame:
    """``src, dst, p``: entries of ``Q^k``, by repeated products with ``Q``.

    With ``sources`` (``id``) only walks that start there are followed. A product joins
    on the middle state as long as few of its walks have both ends in common. Once they are more
    than the pairs of states, it works on packed rows of all states (:func:`_packed_steps`).
    """
    store = store or RoundStore(transitions.sparkSession, name="k-steps")
    transitions = result = store.save_table("transitions", transitions.select("src", "dst", "p"))
    if sources is not None:
        result = result.join(sources.select(F.col("id").alias("src")), "src", "left_semi")
    for step in range(1, k):
        arriving = result.groupBy(F.col("dst").alias("mid")).agg(F.count(F.lit(1)).alias("arriving"))
        leaving = transitions.groupBy(F.col("src").alias("mid")).agg(F.count(F.lit(1)).alias("leaving"))
        walks = arriving.join(leaving, "mid").agg(F.sum(F.col("arriving") * F.col("leaving"))).first()[0] or 0
        if walks > result.select("src").distinct().count() * vertex_set(transitions).count():
            return _packed_steps(result, transitions, k - step, store)
        left = result.select("src", F.col("dst").alias("mid"), F.col("p").alias("p1"))
        right = transitions.select(F.col("src").alias("mid"), "dst", F.col("p").alias("p2"))
        result = store.save(step, left.join(right, "mid").groupBy("src", "dst").agg(F.sum(F.col("p1") * F.col("p2")).alias("p")))
    return result.where(F.col("p") > 0)


def _packed_steps(result: DataFrame, transitions: DataFrame, steps: int, store: RoundStore) -> DataFrame:
    """``result`` (``src, dst, p``) after ``steps`` more transitions, with a number for each source and state.

    As many sources go together as ``BATCH_BYTES`` hold numbers for.
    """
    states = number_ids(vertex_set(transitions), store, "states")
    starts = number_ids(result.select(F.col("src").alias("id")).distinct(), store, "starts")
    n = starts.count()
    together = min(max(BATCH_BYTES // (8 * states.count()), 1), n)
    q = tile_matrix(transitions, states, store, together)
    values = result.join(starts.toDF("src", "start"), "src").join(states.toDF("dst", "no"), "dst")
    values = store.save_table("values", values.select("start", "no", F.col("p").alias("value")))
    found = []
    for begin in range(0, n, together):
        batch = RoundStore(store.spark, f"{store.root}/starts-{begin}")
        some = values.where((F.col("start") >= begin) & (F.col("start") < begin + together))
        vectors = q.pack(some.withColumn("vector", F.col("start") - begin))
        for step in range(steps):
            vectors = batch.save(step, q.multiply(vectors))
        found.append(q.unpack(vectors).withColumn("start", F.col("vector") + begin))
    q.unpersist()
    return reduce(DataFrame.unionByName, found).join(starts.toDF("src", "start"), "start").join(states.toDF("dst", "no"), "no").select(
        "src", "dst", F.col("value").alias("p")
    )


def pagerank_weighted(
    edges: DataFrame,
    vertices: DataFrame,
    iterations: int = 10,
    d: float = 0.85,
    store: RoundStore | None = None,
) -> DataFrame:
    """``id, rank``: all vertices start at 1 and stay; ``rank = (1-d) + d * in(v)``.

    Rank held by vertices without out-edges is passed to nobody (it is lost).
    """
    spark = edges.sparkSession
    store = store or RoundStore(spark, name="pagerank-weighted")
    q = cached_by_src(transition_matrix(edges))
    verts = store.save_table("vertices", vertices.select("id"))
    ranks = verts.select("id", F.lit(1.0).alias("value"))
    for k in range(1, iterations + 1):
        inc = propagate(q, ranks)
        nxt = verts.join(inc, "id", "left").select(
            "id", (F.lit(1 - d) + F.lit(d) * F.coalesce(F.col("value"), F.lit(0.0))).alias("value")
        )
        ranks = store.save(k, nxt)
    q.unpersist()
    return ranks.select("id", F.col("value").alias("rank"))


def _ones(numbers: DataFrame) -> DataFrame:
    """The vector with 1 at each of the numbered ids."""
    return numbers.select(F.lit(0).alias("vector"), "no", F.lit(1.0).alias("value"))


class _NormalizedRanks:
    """Rounds of the normalized PageRank on packed ranks."""

    def __init__(self, edges: DataFrame, vertices: DataFrame, d: float, store: RoundStore):
        edges = store.save_table("edges", edges)
        self.d, self.numbers = d, number_ids(vertices.select("id"), store, "vertices")
        self.q = tile_matrix(transition_matrix(edges), self.numbers, store)
        self.every = store.save_table("every", self.q.pack(_ones(self.numbers)))
        self.dangling = store.save_table("dangling", self.q.pack(_ones(dangling_vertices(edges, self.numbers))))
        self.start = self.every.withColumn("factor", F.lit(1.0 / max(self.q.n, 1)))

    def next(self, ranks: DataFrame) -> DataFrame:
        """``(1-d)/N + d * (in(v) + m/N)`` with ``m`` the rank on vertices without out-edges."""
        m = sum(measure(ranks, np.dot, self.dangling))
        base = self.every.withColumn("factor", F.lit((1 - self.d + self.d * m) / max(self.q.n, 1)))
        return self.q.multiply(ranks.withColumn("factor", F.col("factor") * self.d), base)

    def by_id(self, ranks: DataFrame) -> DataFrame:
        self.q.unpersist()
        return self.numbers.join(self.q.unpack(ranks), "no").select("id", F.col("value").alias("rank"))


def pagerank_normalized(
    edges: DataFrame,
    vertices: DataFrame,
    iterations: int = 20,
    d: float = 0.85,
    store: RoundStore | None = None,
) -> DataFrame:
    """``id, rank`` summing to one: start at ``1/N``;
    ``rank = (1-d)/N + d * (in(v) + m/N)`` with ``m`` the rank on dangling vertices.

    ``m`` is one number per round, computed by an aggregate and passed to the
    next round as a literal. A graph without vertices gives no rows.
    """
    store = store or RoundStore(edges.sparkSession, name="pagerank-normalized")
    rounds = _NormalizedRanks(edges, vertices, d, store)
    ranks = rounds.start
    for k in range(1, iterations + 1):
        ranks = store.save(k, rounds.next(ranks))
    return rounds.by_id(ranks)


def pagerank_converged(
    edges: DataFrame,
    vertices: DataFrame,
    d: float = 0.85,
    tol: float = 1e-6,
    max_iter: int = 100,
    store: RoundStore | None = None,
) -> DataFrame:
    """``id, rank, iterations``: the normalized update until the L1 change is below ``tol``.

    Every round is saved; with a ``store`` whose folder already
    holds rounds of the same run, the loop resumes after the last complete one,
    and a settled run is returned as it is. Raises when ``max_iter`` rounds do
    not settle. A graph without vertices gives no rows.
    """
    store = store or RoundStore(edges.sparkSession, name="pagerank-converged")
    k = store.last_complete() or 0
    rounds = _NormalizedRanks(edges, vertices, d, store)

    def change(new: np.ndarray, old: np.ndarray) -> float:
        return np.abs(new - old).sum()

    ranks = store.load(k) if k else rounds.start
    before = store.load(k - 1) if k > 1 else rounds.start
    while k == 0 or sum(measure(ranks, change, before)) >= tol:
        if k >= max_iter:
            rounds.q.unpersist()
            raise RuntimeError(f"PageRank did not settle within {max_iter} rounds (tolerance {tol})")
        k += 1
        before, ranks = ranks, store.save(k, rounds.next(ranks))
    return rounds.by_id(ranks).withColumn("iterations", F.lit(k).cast("int"))


def pagerank_by_topic(
    transitions: DataFrame, topics: DataFrame, d: float = 0.85, tol: float = 1e-5, store: RoundStore | None = None
) -> DataFrame:
    """``topic, id, rank``: PageRank with jumps only to the vertices of one topic, for every topic.

    ``transitions`` are ``src, dst, p``; ``topics`` names the one ``topic`` of each
    ``id``. Rank on vertices without out-edges jumps too. That only scales a
    topic's ranks, so it is left out of the rounds and made up by scaling each
    topic to a sum of one. Rounds end when no rank can be off by more than the
    share ``tol`` of itself. A vertex that a topic doesn't reach has rank 0.
    """
    store = store or RoundStore(transitions.sparkSession, name="topic-pagerank")
    topics = store.save_table("topics", topics.select("topic", "id"))
    names = number_ids(topics.select(F.col("topic").alias("id")).distinct(), store, "topic-numbers").toDF("topic", "vector")
    numbers = number_ids(topics.select("id").distinct(), store)
    q = tile_matrix(transitions, numbers, store, names.count())
    sizes = topics.groupBy("topic").agg((1.0 / F.count(F.lit(1))).alias("value"))
    jumps = store.save_table("jumps", q.pack(topics.join(sizes, "topic").join(names, "topic").join(numbers, "id").select("vector", "no", "value")))

    def growth(new: np.ndarray, old: np.ndarray) -> float:
        return np.max(np.abs(new - old) / np.where(new > 0, new, 1.0), initial=0.0)

    ranks, k, settled = jumps, 0, False
    while not settled:
        k += 1
        before, ranks = ranks, store.save(k, q.multiply(ranks.withColumn("factor", F.col("factor") * d), jumps))
        # Later rounds add at most d / (1 - d) times the largest relative change.
        settled = max(measure(ranks, growth, before), default=0.0) * d / (1 - d) < tol
    q.unpersist()
    ranks = store.save_table("ranks", q.unpack(ranks).join(names, "vector").join(numbers, "no").select("topic", "id", "value"))
    total = ranks.groupBy("topic").agg(F.sum("value").alias("total"))
    ranks = ranks.join(total, "topic").select("topic", "id", (F.col("value") / F.col("total")).alias("rank"))
    # Topics are few beside pages; the result itself has a row for each topic and page.
    names = topics.agg(F.collect_set("topic").alias("names"))
    every = topics.select("id").join(names).select(F.explode("names").alias("topic"), "id")
    return every.join(ranks, ["topic", "id"], "left").select("topic", "id", F.coalesce("rank", F.lit(0.0)).alias("rank"))


def pagerank_simple(links: DataFrame, iterations: int = 10, d: float = 0.85, store: RoundStore | None = None) -> DataFrame:
    """``id, rank`` of the basic link-list PageRank.

    ``links`` are distinct ``(src, dst)`` pairs. Round 0 gives rank 1 to every
    source; each round a ranked vertex sends ``rank/outdeg`` along each link,
    and only vertices that received something keep a rank
    (``rank = (1-d) + d * received``).
    """
    spark = links.sparkSession
    store = store or RoundStore(spark, name="pagerank-simple")
    outdeg = links.groupBy("src").agg(F.count(F.lit(1)).alias("__deg"))
    q = cached_by_src(
        links.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("__deg")).alias("p"))
    )
    ranks = outdeg.select(F.col("src").alias("id"), F.lit(1.0).alias("value"))
    for k in range(1, iterations + 1):
        inc = propagate(q, ranks)
        ranks = store.save(k, inc.select("id", (F.lit(1 - d) + F.lit(d) * F.col("value")).alias("value")))
    q.unpersist()
    return ranks.select("id", F.col("value").alias("rank"))


def weighted_degrees(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """``id, in_weight, out_weight`` summed over edges (0 when none)."""
    e = edges.where(F.col("dst").isNotNull())
    out_w = e.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("out_weight"))
    in_w = e.groupBy(F.col("dst").alias("id")).agg(F.sum("weight").alias("in_weight"))
    return vertices.join(in_w, "id", "left").join(out_w, "id", "left").select(
        "id",
        F.coalesce(F.col("in_weight"), F.lit(0)).cast("bigint").alias("in_weight"),
        F.coalesce(F.col("out_weight"), F.lit(0)).cast("bigint").alias("out_weight"),
    )


def new_store(spark: SparkSession, name: str, root: str | None = None) -> RoundStore:
    return RoundStore(spark, root, name)
