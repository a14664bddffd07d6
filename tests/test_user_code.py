"""User code sees and returns exact values."""

from ordino.operators.usercode import map_records, reduce_groups

LARGE = 2**53 + 1


def test_mapper_keeps_large_integers_beside_nulls(spark):
    rows = spark.createDataFrame([(LARGE,), (None,)], "n bigint").coalesce(1)
    out = map_records(rows, lambda record, _: [(record["n"],)], "n bigint")
    assert {r["n"] for r in out.collect()} == {LARGE, None}


def test_null_keys_form_one_group(spark):
    rows = spark.createDataFrame([(None, 1), (None, 2), (5, 3)], "k bigint, v bigint")
    out = reduce_groups(rows, ["k"], lambda key, values: [(key[0], sum(r["v"] for r in values))], "k bigint, total bigint")
    assert {tuple(r) for r in out.collect()} == {(None, 3), (5, 3)}
