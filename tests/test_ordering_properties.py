"""Ordering operators keep every row and number them right under heavy skew.

One key holds a third of the rows. Many ``partitions`` force many
key ranges, so the numbering is checked across range borders and inside a
group spread over several ranges.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ordino.operators import boundaries as bnd
from ordino.operators.keys import desc
from ordino.operators.ordering import add_group_position, add_position, rebalance, write_ranges
from ordino.operators.sampling import bernoulli_sample, fixed_size_sample


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        user = 1 if i % 3 == 0 else rng.randrange(2, 200)
        rows.append((i, user, rng.randrange(0, 50), rng.choice(["a", "b", None])))
    return rows, spark.createDataFrame(rows, "id long, user long, t long, tag string")


def test_global_position_under_skew(skewed):
    rows, df = skewed
    got = add_position(df, ["user", desc("t"), "id"], "pos", partitions=30).collect()
    want = sorted(rows, key=lambda r: (r[1], -r[2], r[0]))
    assert [r["id"] for r in sorted(got, key=lambda r: r["pos"])] == [r[0] for r in want]
    assert sorted(r["pos"] for r in got) == list(range(1, len(rows) + 1))


def test_hot_group_is_split_over_ranges(skewed):
    _, df = skewed
    ranges = write_ranges(df, ["user", "t", "id"], partitions=30)
    assert ranges.where("user = 1").select("__range").distinct().count() >= 3


def test_numbering_many_tasks_needs_no_single_task(spark):
    df = spark.range(0, 400_000, 1, 80).select((F.col("id") * 7919 % 400_000).alias("k"))
    numbered = add_position(df, ["k"])
    assert numbered.where("pos <> k + 1").count() == 0 and numbered.count() == 400_000


def test_group_position_under_skew(skewed):
    rows, df = skewed
    got = {r["id"]: r["pos"] for r in add_group_position(df, ["user"], ["t", "id"], "pos", partitions=30).collect()}
    by_user = {}
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        by_user.setdefault(r[1], []).append(r[0])
    want = {i: p + 1 for ids in by_user.values() for p, i in enumerate(ids)}
    assert got == want


def test_running_weight_position(skewed):
    rows, df = skewed
    got = {r["id"]: r["pos"] for r in add_position(df, ["t", "id"], "pos", weight="t", partitions=15).collect()}
    total, want = 0, {}
    for r in sorted(rows, key=lambda r: (r[2], r[0])):
        total += r[2]
        want[r[0]] = total
    assert got == want


def test_rebalance_and_samples_keep_rows(skewed):
    rows, df = skewed
    parts = rebalance(df, 16)
    assert parts.count() == len(rows)
    sizes = [r[1] for r in parts.groupBy("part").count().collect()]
    n = len(rows)
    assert len(sizes) == 16 and min(sizes) >= (n // 16) * 0.9 and max(sizes) <= -(-n // 16) * 1.1
    s1 = {r["id"] for r in bernoulli_sample(df, "id", 0.1, seed=3).collect()}
    s2 = {r["id"] for r in bernoulli_sample(df.repartition(7), "id", 0.1, seed=3).collect()}
    assert s1 == s2 and 200 < len(s1) < 400
    fixed = fixed_size_sample(df, 500, "id", seed=3)
    assert fixed.count() == 500 and fixed.select("id").distinct().count() == 500


def test_approx_quantiles_within_error(skewed):
    rows, df = skewed
    got = [r["lower"] for r in bnd.approx_quantile_boundaries(df, "t", 10, accuracy=10000).orderBy("bucket").collect()]
    vals = sorted(r[2] for r in rows)
    for i, v in enumerate(got):
        rank = sum(1 for x in vals if x <= v)
        assert abs(rank / len(vals) - i / 10) <= 0.05 or i == 0


def test_balanced_buckets_are_even(spark, data_root):
    from ordino.plans.countlines import balanced_partition_profile

    rows = balanced_partition_profile(spark, str(data_root / "sf0.001")).orderBy("bucket").collect()
    total = sum(r["n"] for r in rows)
    assert len(rows) == 8 and all(r["n"] <= 2 * total / 8 for r in rows)
    for hi, lo in zip(rows, rows[1:]):
        assert hi["min_key"] >= lo["max_key"]  # highest totals first
