"""Jobs over ``visits``: page views of one site, arriving out of order.

Views are deduplicated by ``visit_id`` (re-sent events are exact copies),
pages are normalised (query string cut, blanks trimmed, lower-cased, one
trailing '/' dropped) and each user's views are ordered by event time, then
id, whatever their arrival order. Consecutive views give the transitions of
a Markov model of navigation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordino.functions.hashing import string_hash31
from ordino.functions.pages import normalize_page
from ordino.functions.text import key_fields
from ordino.operators import graph as g
from ordino.operators.factors import recommend
from ordino.operators.labels import spread_labels
from ordino.operators.markov import numbered_events, transition_model, transitions
from ordino.operators.keys import desc
from ordino.operators.ordering import partial_sort
from ordino.operators.principal import principal_components
from ordino.plans.common import materialize, output_dir
from ordino.session import scratch_path
from ordino.sources.sinks import kv_line, write_sorted_parts
from ordino.sources.tables import read_table

# The page the trace job starts from.
HOME_PAGE = "/"
# A longer pause between two views ends a session.
SESSION_GAP_US = 30 * 60 * 1_000_000
# Views from here on test the forecasts; earlier ones teach them.
TEST_START = datetime(2026, 3, 23, tzinfo=timezone.utc)
# Shards of the sorted site listing.
SECTION_SHARDS = 12


def unique_visits(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ``visit_id`` (re-sends dropped)."""
    return read_table(spark, folder, "visits").dropDuplicates(["visit_id"])


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    """``visit_id, user_id, ts, page`` with normalised, non-empty pages."""
    v = unique_visits(spark, folder).select("visit_id", "user_id", "ts", normalize_page("page").alias("page"))
    return v.where(F.col("page").isNotNull())


def numbered_views(spark: SparkSession, folder: str) -> DataFrame:
    """Page views with each user's place ``pos``, written once and read back.

    The deduplicated views are written before numbering (the numbering
    samples and counts them, then numbers them), and the numbered views are
    written before the pair joins read them twice; the visits table is read
    and deduplicated once.
    """
    root = scratch_path(spark, "page-views")
    views = materialize(page_views(spark, folder), f"{root}/views")
    return materialize(numbered_events(views, "user_id", ["ts", "visit_id"]), f"{root}/numbered")


def view_pairs(spark: SparkSession, folder: str, order: int = 1) -> DataFrame:
    return transitions(numbered_views(spark, folder), "user_id", "page", order)


def navigation_model(spark: SparkSession, folder: str) -> DataFrame:
    """First order: chance of each next page given the current one, and the likeliest."""
    return transition_model(view_pairs(spark, folder, 1))


def navigation_model_second_order(spark: SparkSession, folder: str) -> DataFrame:
    """Second order: the next page given the two previous pages ('a > b')."""
    return transition_model(view_pairs(spark, folder, 2))


def navigation_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """``src, dst, p`` of the first-order model."""
    return navigation_model(spark, folder).select(
        F.col("context").alias("src"), F.col("next_state").alias("dst"), "p"
    )


def navigation_k_step(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Chance of going from each page to each page in exactly ``k`` clicks."""
    return g.k_step_probabilities(navigation_transitions(spark, folder), k)


def navigation_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized PageRank over page-to-page transitions weighted by their counts."""
    model = navigation_model(spark, folder)
    edges = model.select(F.col("context").alias("src"), F.col("next_state").alias("dst"), F.col("n").alias("weight"))
    ranks = g.pagerank_converged(edges, g.vertex_set(edges))
    return ranks.select(F.col("id").alias("page"), "rank")


def power_iteration_trace(spark: SparkSession, folder: str, steps: int = 10) -> DataFrame:
    """State vector of the navigation chain started on the home page, after each click."""
    start = spark.createDataFrame([(HOME_PAGE, 1.0)], "id string, p double")
    trace = g.power_iteration(start, navigation_transitions(spark, folder), steps, trace=True)
    return trace.select(F.col("step").cast("int"), F.col("id").alias("page"), "p")


def user_view_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Secondary sort: each user's views numbered in event-time order (pages unchanged)."""
    v = unique_visits(spark, folder).select("user_id", "visit_id", "ts", "page")
    v = materialize(v, scratch_path(spark, "unique-visits"))
    return numbered_events(v, "user_id", ["ts", "visit_id"]).select("user_id", "pos", "visit_id", "ts", "page")


def k_step_from_home(spark: SparkSession, folder: str, steps: int = 5) -> DataFrame:
    """Chance of being on each page exactly ``k`` clicks after the home page.

    One state vector moves through the model, so the work of a step grows with
    the links of the site and not with the pairs of pages.
    """
    return power_iteration_trace(spark, folder, steps).withColumnRenamed("step", "k")


def _pause(later: Column, earlier: Column) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def site_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's sessions: a pause of more than 30 minutes ends one.

    Only the last visit of each session is numbered. The visit after it opens the
    next session, so first and last visits meet on their session number, and no
    task has to see all visits of a user.
    """
    root = scratch_path(spark, "sessions")
    visits = unique_visits(spark, folder).select("visit_id", "user_id", "ts", normalize_page("page").alias("page"))
    visits = materialize(numbered_events(visits, "user_id", ["ts", "visit_id"]), f"{root}/visits")
    following = visits.select("user_id", (F.col("pos") - 1).alias("pos"), F.struct("pos", "ts", "page").alias("next"))
    ends = visits.join(following, ["user_id", "pos"], "left").where(
        F.col("next").isNull() | (_pause(F.col("next.ts"), F.col("ts")) > SESSION_GAP_US)
    )
    ends = materialize(
        numbered_events(ends.select("user_id", "pos", "ts", "page", "next"), "user_id", ["pos"], "session_no"),
        f"{root}/ends",
    )
    first = visits.where("pos = 1").select(
        "user_id", F.lit(1).cast("bigint").alias("session_no"), F.struct("pos", "ts", "page").alias("start")
    )
    later = ends.where(F.col("next").isNotNull()).select(
        "user_id", (F.col("session_no") + 1).alias("session_no"), F.col("next").alias("start")
    )
    return ends.join(first.unionByName(later), ["user_id", "session_no"]).select(
        "user_id",
        "session_no",
        F.col("start.ts").alias("started"),
        F.col("ts").alias("ended"),
        (F.col("pos") - F.col("start.pos") + 1).alias("views"),
        F.col("start.page").alias("entry_page"),
        F.col("page").alias("exit_page"),
    )


def _commonest_next(pairs: DataFrame, context: list[str], name: str) -> DataFrame:
    """The likeliest next page of each context, ties to the smallest page."""
    counts = pairs.groupBy(*context, "next_page").agg(F.sum("n").alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("rank"), "next_page"))
    return counts.groupBy(*context).agg(best["next_page"].alias(name))


def navigation_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How often each model names the next page rightly, on views after the learning period.

    Equal moves are counted once before the models join them, so a much-viewed
    page costs a row per neighbour and not a row per view.
    """
    views = numbered_views(spark, folder)
    near = F.struct("ts", "page")
    following = views.select("user_id", (F.col("pos") - 1).alias("pos"), near.alias("next"))
    previous = views.select("user_id", (F.col("pos") + 1).alias("pos"), near.alias("prev"))
    moves = (
        views.join(following, ["user_id", "pos"])
        .where(_pause(F.col("next.ts"), F.col("ts")) <= SESSION_GAP_US)
        .join(previous, ["user_id", "pos"], "left")
        .groupBy(
            F.when(_pause(F.col("ts"), F.col("prev.ts")) <= SESSION_GAP_US, F.col("prev.page")).alias("prev_page"),
            "page",
            F.col("next.page").alias("next_page"),
            (F.col("next.ts") >= F.lit(TEST_START)).alias("test"),
        )
        .agg(F.count(F.lit(1)).alias("n"))
    )
    moves = materialize(moves, scratch_path(spark, "moves"))
    learned = moves.where(~F.col("test"))
    popular = _commonest_next(learned, [], "popular").first()["popular"]
    first = _commonest_next(learned, ["page"], "first")
    second = _commonest_next(learned.where(F.col("prev_page").isNotNull()), ["prev_page", "page"], "second")
    tested = moves.where("test").join(first, "page", "left").join(second, ["prev_page", "page"], "left")
    guesses = {
        "popular": F.lit(popular),
        "first": F.coalesce("first", F.lit(popular)),
        "second": F.coalesce("second", "first", F.lit(popular)),
    }
    totals = tested.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        *[F.coalesce(F.sum(F.when(guess == F.col("next_page"), F.col("n"))), F.lit(0)).alias(m) for m, guess in guesses.items()],
    )
    rows = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("hits")) for m in guesses]))
    return totals.select("n", rows.alias("row")).select(
        "row.model", "n", "row.hits", F.when(F.col("n") > 0, F.col("row.hits") / F.col("n")).alias("accuracy")
    )


def sort_by_path_fields(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Pages of the site by section, most viewed first; one sorted part file per shard."""
    out = output_dir(spark, "site-sections", out_dir)
    pages = page_views(spark, folder).groupBy("page").agg(F.count(F.lit(1)).alias("views"))
    deep = F.size(F.split("page", "/")) >= 3
    pages = pages.select(
        F.when(deep, key_fields("page", "/", 1, 2)).otherwise(F.col("page")).alias("section"),
        F.when(deep, key_fields("page", "/", 3)).alias("rest"),
        "page",
        "views",
    )
    shard = F.pmod(string_hash31("section"), F.lit(SECTION_SHARDS)).cast("int")
    listing = materialize(partial_sort(pages, shard, ["section", desc("views"), "page"]), f"{out}/listing")
    write_sorted_parts(listing, f"{out}/parts", "shard", SECTION_SHARDS, ["pos"], kv_line(F.col("page"), F.col("views")))
    return listing.select("shard", "pos", "section", "rest", "page", "views")


def topic_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Ranks of all pages for each topic (a page's path up to its second '/')."""
    model = materialize(navigation_model(spark, folder), scratch_path(spark, "navigation-model"))
    edges = model.select(F.col("context").alias("src"), F.col("next_state").alias("dst"), "p")
    topics = g.vertex_set(edges).select(key_fields("id", "/", 1, 2).alias("topic"), "id")
    return g.pagerank_by_topic(edges, topics).select("topic", F.col("id").alias("page"), "rank")


def recommend_pages(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """For every user the pages not viewed yet that a factor model of users and pages puts first."""
    views = page_views(spark, folder).select("user_id", "page", (F.col("ts") >= F.lit(TEST_START)).alias("later"))
    return recommend(views, "user_id", "page", "later", top)


def page_components(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` main patterns in which pages the same people read."""
    read = page_views(spark, folder).select(F.col("user_id").alias("row"), F.col("page").alias("col"), F.lit(1.0).alias("value")).distinct()
    return principal_components(read, k).withColumnRenamed("col", "page")


def infer_page_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Sections of every fifth page, guessed from the pages viewed before and after it."""
    moves = view_pairs(spark, folder).groupBy("context", "next_state").agg(F.count(F.lit(1)).alias("weight"))
    links = moves.select(F.col("context").alias("src"), F.col("next_state").alias("dst"), "weight")
    pages = g.vertex_set(links).select("id", key_fields("id", "/", 1, 2).alias("section"), (string_hash31("id") % 5 == 0).alias("hidden"))
    pages = materialize(pages, scratch_path(spark, "page-sections"))
    guesses = spread_labels(links, pages.select("id", F.when(~F.col("hidden"), F.col("section")).alias("label")))
    return pages.where("hidden").join(guesses, "id").select(F.col("id").alias("page"), "section", F.col("label").alias("guess"), "share")
