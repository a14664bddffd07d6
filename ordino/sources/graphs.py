"""Graph readers: whitespace link lists and node-tab-map adjacency lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# One adjacency entry: a quoted or bare integer key, a colon and an integer count.
_ENTRY = "(?:'(-?[0-9]+)'|\"(-?[0-9]+)\"|(-?[0-9]+)) *: *(-?[0-9]+)"
# The shape of an adjacency line: integer node, one tab, a braced map body.
ADJACENCY_SHAPE = "\\A(-?[0-9]+)\\t\\{(.*)\\}\\z"
# One comma-separated piece of a map body: an entry with blanks around it.
ENTRY_PIECE = "\\A *" + _ENTRY + " *\\z"


def parse_edge_list(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Links from ``source target`` lines; adds ``src``, ``dst`` (text) and ``ok``.

    Tokens are separated by runs of blanks and tabs; leading and trailing
    ones are ignored. Lines with fewer than two tokens, or whose first token
    starts with '#', are not links (``ok`` false, NULL ``src``/``dst``).
    Further tokens are ignored.
    """
    tokens = F.split(F.btrim(F.col(line_col), F.lit(" \t")), "[ \t]+")
    first = F.element_at(tokens, 1)
    ok = (F.size(tokens) >= 2) & (first != F.lit("")) & ~first.startswith("#")
    return (
        lines.withColumn("ok", ok)
        .withColumn("src", F.when(ok, first))
        .withColumn("dst", F.when(ok, F.element_at(tokens, 2)))
    )


def parse_adjacency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Weighted edges from ``node<TAB>{'nbr': count, ...}`` lines.

    Returns one row per map entry (``src``, ``dst``, ``weight`` as bigint) and
    one row with NULL ``dst``/``weight`` for a valid empty map. A key repeated
    within one line keeps its last entry. Invalid lines are returned with
    ``ok`` false so that the caller can set them aside; valid rows have ``ok``
    true. Other input columns are carried along.
    """
    line = F.col(line_col)
    # The body is checked piece by piece: one pattern repeated over a whole
    # map would recurse once per entry in the regex engine and overflow its
    # stack on a node with very many neighbours.
    body = F.regexp_extract(line, ADJACENCY_SHAPE, 2)
    blank = F.length(F.btrim(body, F.lit(" "))) == 0
    ok = line.rlike(ADJACENCY_SHAPE) & (blank | F.forall(F.split(body, ","), lambda p: p.rlike(ENTRY_PIECE)))
    raw = F.regexp_extract_all(body, F.lit(_ENTRY), 0)
    entries = F.transform(
        raw,
        lambda e, i: F.struct(
            F.coalesce(
                F.nullif(F.regexp_extract(e, _ENTRY, 1), F.lit("")),
                F.nullif(F.regexp_extract(e, _ENTRY, 2), F.lit("")),
                F.regexp_extract(e, _ENTRY, 3),
            )
            .try_cast("bigint")
            .alias("dst"),
            (-i).alias("neg_i"),
            F.regexp_extract(e, _ENTRY, 4).try_cast("bigint").alias("weight"),
        ),
    )
    # A key repeated within one line keeps its last entry: sorted by key, then
    # latest first, an entry is kept when the one before it has another key.
    # The sorted array is its own column, referenced twice, so it is computed
    # once per line (n log n) rather than once per entry.
    src = F.regexp_extract(line, "\\A(-?[0-9]+)\\t", 1)
    srt = F.col("sorted_tmp")
    prev = F.concat(
        F.array(F.lit(None).cast("struct<dst:bigint,neg_i:int,weight:bigint>")),
        F.slice(srt, 1, F.greatest(F.size(srt) - 1, F.lit(0))),
    )
    kept = F.filter(
        F.zip_with(srt, prev, lambda cur, before: F.when(before.isNull() | ~before["dst"].eqNullSafe(cur["dst"]), cur)),
        lambda e: e.isNotNull(),
    )
    with_entries = (
        lines.withColumn("ok", ok)
        .withColumn("src", F.when(ok, src.try_cast("bigint")))
        .withColumn("sorted_tmp", F.when(ok, F.sort_array(entries)))
        .withColumn("entries_tmp", kept)
        .drop("sorted_tmp")
    )
    exploded = with_entries.select("*", F.explode_outer("entries_tmp").alias("entry_tmp"))
    return (
        exploded.withColumn("dst", F.col("entry_tmp.dst"))
        .withColumn("weight", F.col("entry_tmp.weight"))
        .drop("entries_tmp", "entry_tmp")
    )


def read_edge_list(spark: SparkSession, path: str) -> DataFrame:
    """Link lines of the text files at ``path``: ``line, ok, src, dst``."""
    return parse_edge_list(spark.read.text(path).withColumnRenamed("value", "line"))


def read_adjacency(spark: SparkSession, path: str) -> DataFrame:
    """Adjacency-map lines of the text files at ``path``: ``line, ok, src, dst, weight``."""
    return parse_adjacency(spark.read.text(path).withColumnRenamed("value", "line"))
