"""Range boundaries and key-distribution summaries.

Boundary tables are small (one row per bucket); the data work that produces
them (min/max, value histograms, cumulative counts) runs distributed, and
only the handful of values that become boundaries reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordino.operators.ordering import add_position


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def uniform_boundaries(df: DataFrame, col: str, n: int, lo: float | None = None, hi: float | None = None) -> DataFrame:
    """``bucket, lower`` with ``lower = lo + i*(hi - lo)/n``; lo/hi default to min/max."""
    if lo is None or hi is None:
        row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
        lo = row["lo"] if lo is None else lo
        hi = row["hi"] if hi is None else hi
    lo_c, hi_c = F.lit(lo).cast("double"), F.lit(hi).cast("double")
    return _spark(df).range(n).select(
        F.col("id").cast("int").alias("bucket"),
        (lo_c + F.col("id").cast("double") * (hi_c - lo_c) / F.lit(float(n))).alias("lower"),
    )


def values_at_ranks(df: DataFrame, col: str, ranks: Sequence[int]) -> dict[int, object]:
    """Values at 0-based ``ranks`` of ``col`` sorted ascending (exact).

    Works on the value histogram: distinct values with their counts are
    numbered by a cumulative count (distributed), and only the histogram rows
    whose span holds a requested rank are collected.
    """
    hist = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__c"))
    cum = add_position(hist, [col], "__end", weight="__c")
    targets = F.array(*[F.lit(int(r)) for r in sorted(set(ranks))])
    hits = cum.where(
        F.exists(targets, lambda t: (t >= F.col("__end") - F.col("__c")) & (t < F.col("__end")))
    ).select(col, "__c", "__end").collect()
    out: dict[int, object] = {}
    for r in ranks:
        for h in hits:
            if h["__end"] - h["__c"] <= r < h["__end"]:
                out[r] = h[col]
                break
    return out


def quantile_boundaries(df: DataFrame, col: str, n: int = 10) -> DataFrame:
    """Exact, linearly interpolated percentiles at ``i/n`` for ``i = 0..n-1``.

    ``bucket, pct, lower``: position ``h = (N-1)*i/n`` in the sorted values,
    ``lower = v[floor h] + (h - floor h) * (v[floor h + 1] - v[floor h])``.
    """
    total = df.where(F.col(col).isNotNull()).count()
    spark = _spark(df)
    if total == 0:
        return spark.createDataFrame([], "bucket int, pct int, lower double")
    wanted = []
    for i in range(n):
        num = (total - 1) * i
        fl = num // n
        wanted.extend([fl, min(fl + 1, total - 1)])
    vals = values_at_ranks(df, col, wanted)
    rows = []
    for i in range(n):
        num = (total - 1) * i
        fl, rem = num // n, num % n
        lo_v = float(vals[fl])
        hi_v = float(vals[min(fl + 1, total - 1)])
        rows.append((i, int(round(100 * i / n)), lo_v + (rem / n) * (hi_v - lo_v)))
    return spark.createDataFrame(rows, "bucket int, pct int, lower double")


def approx_quantile_boundaries(df: DataFrame, col: str, n: int = 100, accuracy: int = 10000) -> DataFrame:
    """One-pass approximate percentiles at ``i/n``: ``bucket, pct, lower``.

    ``percentile_approx`` keeps a bounded quantile summary per task and merges
    them; its rank error is at most ``1/accuracy`` of the row count, and every
    returned value is an actual value of the column.
    """
    fractions = F.array(*[F.lit(i / n) for i in range(n)])
    arr = df.agg(F.percentile_approx(F.col(col), fractions, accuracy).alias("q"))
    return arr.select(F.posexplode("q").alias("bucket", "lower")).select(
        F.col("bucket").cast("int"),
        F.floor(F.col("bucket") * F.lit(100.0 / n)).cast("int").alias("pct"),
        F.col("lower"),
    )


def stride_boundaries(df: DataFrame, col: str, n: int) -> DataFrame:
    """``bucket, lower``: every ``ceil(N/n)``-th value of the sorted column, from the first.

    The boundaries are real keys; there may be fewer than ``n`` of them.
    """
    total = df.where(F.col(col).isNotNull()).count()
    spark = _spark(df)
    if total == 0:
        return spark.createDataFrame([], f"bucket int, lower {dict(df.dtypes)[col]}")
    stride = math.ceil(total / n)
    ranks = list(range(0, total, stride))
    vals = values_at_ranks(df, col, ranks)
    rows = [(i, vals[r]) for i, r in enumerate(ranks)]
    return spark.createDataFrame(rows, f"bucket int, lower {dict(df.dtypes)[col]}")


def key_histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram between min and max: ``bin, lower, upper, n``.

    Bin ``b`` (1-based) covers ``[m + (b-1)w, m + b*w)``; the last bin also
    holds the maximum, and empty bins are listed with ``n = 0``.
    """
    row = df.agg(F.min(col).alias("m"), F.max(col).alias("M")).first()
    spark = _spark(df)
    m, big_m = row["m"], row["M"]
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if m is None:
        return all_bins.select(
            "bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
            F.lit(0).cast("bigint").alias("n"),
        )
    m_c, w = F.lit(float(m)), (F.lit(float(big_m)) - F.lit(float(m))) / F.lit(float(bins))
    x = F.col(col).cast("double")
    b = F.when(w == 0, F.lit(1)).otherwise(F.least(F.floor((x - m_c) / w) + 1, F.lit(bins))).cast("int")
    counts = df.where(F.col(col).isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return all_bins.join(F.broadcast(counts), "bin", "left").select(
        "bin",
        (m_c + (F.col("bin") - 1).cast("double") * w).alias("lower"),
        (m_c + F.col("bin").cast("double") * w).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def partition_profile(df: DataFrame, bucket_col: str, key_col: str, buckets: Sequence[int]) -> DataFrame:
    """``bucket, n, min_key, max_key, share`` for each listed bucket, empty ones included."""
    spark = _spark(df)
    stats = df.groupBy(bucket_col).agg(
        F.count(F.lit(1)).alias("n"), F.min(key_col).alias("min_key"), F.max(key_col).alias("max_key")
    )
    listed = spark.createDataFrame([(int(b),) for b in buckets], f"{bucket_col} int")
    joined = listed.join(stats, bucket_col, "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    total = F.sum("n").over(Window.partitionBy(F.lit(1)))
    return joined.withColumn("share", F.col("n") / F.greatest(total, F.lit(1))).withColumnRenamed(
        bucket_col, "bucket"
    )


def bucket_lookup_table(bounds: DataFrame) -> list[float]:
    """Collect a small boundary table's ``lower`` column in bucket order."""
    return [r["lower"] for r in bounds.orderBy("bucket").collect()]

