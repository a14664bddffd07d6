"""Markov models of event sequences (site navigation).

Per-user order is computed without a per-user window: every event gets its
place in the (user, time, id) order from :func:`add_group_position`, which
splits one very active user (a crawler) over many key ranges. Consecutive
events are then paired by an equi-join on ``(user, pos + 1)``, a unique key,
so no join partition is larger than its share of the events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordino.operators.ordering import add_group_position


def numbered_events(events: DataFrame, user: str, order_cols: Sequence[str], pos_col: str = "pos") -> DataFrame:
    """Each event's 1-based place among its user's events, ordered by ``order_cols``.

    Timestamp columns are ordered by their microsecond value, which is exact
    and independent of the session time zone.
    """
    keys = []
    df = events
    for i, c in enumerate(order_cols):
        if dict(events.dtypes)[c].startswith("timestamp"):
            df = df.withColumn(f"__k{i}", F.unix_micros(F.col(c)))
            keys.append(f"__k{i}")
        else:
            keys.append(c)
    out = add_group_position(df, [user], keys, pos_col)
    return out.drop(*[k for k in keys if k.startswith("__k")])


def transitions(numbered: DataFrame, user: str, state: str, order: int = 1, pos_col: str = "pos") -> DataFrame:
    """``context, next_state`` for every run of ``order + 1`` consecutive events of a user.

    A second-order context is the two previous states joined by ``' > '``.
    """
    base = numbered.select(user, pos_col, state)
    nxt = base.select(user, (F.col(pos_col) - order).alias(pos_col), F.col(state).alias("next_state"))
    joined = base.join(nxt, [user, pos_col])
    if order == 1:
        return joined.select(F.col(state).alias("context"), "next_state")
    if order == 2:
        mid = base.select(user, (F.col(pos_col) - 1).alias(pos_col), F.col(state).alias("__mid"))
        return joined.join(mid, [user, pos_col]).select(
            F.concat_ws(" > ", F.col(state), F.col("__mid")).alias("context"), "next_state"
        )
    raise ValueError("order must be 1 or 2")


def transition_model(pairs: DataFrame) -> DataFrame:
    """``context, next_state, n, p, is_top`` from transition pairs.

    ``p = n / transitions out of context``; ``is_top`` marks the largest ``n``
    of each context, ties to the smallest next state.
    """
    counts = pairs.groupBy("context", "next_state").agg(F.count(F.lit(1)).alias("n"))
    per_context = Window.partitionBy("context")
    ranked = Window.partitionBy("context").orderBy(F.col("n").desc(), F.col("next_state"))
    return counts.select(
        "context",
        "next_state",
        "n",
        (F.col("n") / F.sum("n").over(per_context)).alias("p"),
        (F.row_number().over(ranked) == 1).alias("is_top"),
    )
