"""Recommendations from a factor model of users and items.

Alternating least squares gives every user and item a short vector; the product of two
says how likely the user is to choose the item. How many factors the data carry is
measured, not assumed: models are compared on later choices, which they haven't seen.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordino.operators.iterate import RoundStore
from ordino.operators.ordering import add_position


def numbered(choices: DataFrame, user: str, item: str, store: RoundStore) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``choices`` with integers ``user_no`` and ``item_no`` for their ids, and both id tables."""
    users, items = (
        store.save_table(f"{name}-numbers", add_position(choices.select(column).distinct(), [column], f"{name}_no").withColumn(f"{name}_no", F.col(f"{name}_no").cast("int")))
        for name, column in (("user", user), ("item", item))
    )
    return choices.join(users, user).join(items, item), users, items


def fit_factors(pairs: DataFrame, factors: int) -> ALSModel:
    """A model of the distinct (``user_no``, ``item_no``) pairs, in which all other pairs count as not chosen."""
    als = ALS(userCol="user_no", itemCol="item_no", ratingCol="chosen", rank=factors, implicitPrefs=True, alpha=0.01, regParam=0.001, maxIter=10, seed=1)
    return als.fit(pairs.select("user_no", "item_no", F.lit(1.0).alias("chosen")))


def recommend_unseen(model: ALSModel, seen: DataFrame, top: int) -> DataFrame:
    """``user_no, item_no, score, rank``: the ``top`` items for each user in ``seen`` that it doesn't hold for them.

    The best items of a user are searched as far down as the user's seen items can reach.
    Users with up to 1, 8, 64, ... seen items are searched together.
    """
    level = F.ceil(F.log2(F.count(F.lit(1))) / 3).cast("int")
    users = seen.groupBy("user_no").agg(level.alias("level"))
    levels = sorted(row.level for row in users.select("level").distinct().collect())
    if not levels:
        return seen.select("user_no", "item_no", F.lit(0.0).alias("score"), F.lit(0).alias("rank"))
    found = reduce(DataFrame.unionByName, (model.recommendForUserSubset(users.where(F.col("level") == n), top + 8**n) for n in levels))
    each = found.select("user_no", F.explode("recommendations").alias("r")).select("user_no", "r.item_no", F.col("r.rating").cast("double").alias("score"))
    best = Window.partitionBy("user_no").orderBy(F.desc("score"), "item_no")
    unseen = each.join(seen.select("user_no", "item_no"), ["user_no", "item_no"], "left_anti")
    return unseen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)


def choose_factors(earlier: DataFrame, later: DataFrame, candidates: Sequence[int], top: int) -> int:
    """The number of factors whose ``top`` recommendations from ``earlier`` pairs meet most of the ``later`` ones."""

    def hits(factors: int) -> int:
        return recommend_unseen(fit_factors(earlier, factors), earlier, top).join(later, ["user_no", "item_no"], "left_semi").count()

    return max(candidates, key=hits) if len(candidates) > 1 and not earlier.isEmpty() else candidates[0]


def recommend(
    choices: DataFrame, user: str, item: str, is_later: str, top: int = 10, candidates: Sequence[int] = (1, 8), store: RoundStore | None = None
) -> DataFrame:
    """``user, item, score, rank``: for every user the ``top`` items not chosen yet, best first.

    ``is_later`` names a boolean column that marks the choices on which the number of factors is tested.
    """
    store = store or RoundStore(choices.sparkSession, name="recommendations")
    pairs = choices.groupBy(user, item).agg(F.min(is_later).alias("later"))
    pairs, users, items = numbered(store.save_table("choices", pairs), user, item, store)
    pairs = store.save_table("pairs", pairs.select("user_no", "item_no", "later"))
    if pairs.isEmpty():
        return choices.select(user, item, F.lit(0.0).alias("score"), F.lit(0).alias("rank")).limit(0)
    factors = choose_factors(pairs.where("not later"), pairs.where("later"), candidates, top)
    best = recommend_unseen(fit_factors(pairs, factors), pairs, top)
    return best.join(users, "user_no").join(items, "item_no").select(user, item, "score", "rank")
