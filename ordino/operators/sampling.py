"""Reproducible sampling by a seeded MD5 priority.

Spark's ``sample`` and ``rand`` are not reproducible in another engine; a
priority taken from MD5('<seed>:<id>') is, and it is uniform over rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordino.functions.hashing import md5_priority

_SCALE = 4294967296  # 2**32, the range of an eight-hex-digit priority


def bernoulli_sample(df: DataFrame, id_col: str, fraction: float, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (map-only, no shuffle)."""
    return df.where(md5_priority(seed, id_col) < F.lit(fraction * _SCALE))


def random_sample(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Spark's own Bernoulli sample; reproducible only within Spark."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def fixed_size_sample(df: DataFrame, n: int, id_col: str, seed: int = 42) -> DataFrame:
    """A uniform sample of exactly ``n`` rows (all rows when fewer exist).

    Rows with the ``n`` smallest priorities are kept, ties by id. Only rows below
    a priority that a few more than ``n`` should have are sorted; it is raised
    in the rare case that they are too few.
    """
    p = md5_priority(seed, id_col)
    share = (n + 6 * math.sqrt(n) + 20) / max(df.count(), 1)
    while share < 1 and df.where(p < F.lit(share * _SCALE)).count() < n:
        share *= 2
    few = df.where(p < F.lit(share * _SCALE)) if share < 1 else df
    return few.withColumn("__p", p).orderBy("__p", id_col).limit(n).drop("__p")
