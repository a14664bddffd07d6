"""Readers and writers round-trip through a fresh folder."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordino.functions.text import key_fields
from ordino.sources.jsonkv import member_integer, read_json_kv, read_json_values
from ordino.sources.sinks import write_json_kv, write_kv_text
from ordino.sources.text import read_delimited, read_kv_text


def test_kv_text_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a", "1"), ("b c", "x\ty"), ("", "e")], "k string, v string")
    write_kv_text(df, str(tmp_path / "kv"), "k", "v")
    back = {(r["key"], r["value"]) for r in read_kv_text(spark, str(tmp_path / "kv")).collect()}
    assert back == {("a", "1"), ("b c", "x\ty"), ("", "e")}


def test_carriage_returns_survive_a_round_trip(spark, tmp_path):
    rows = [("a", "one\rtwo"), ("b\r", "three\r")]
    write_kv_text(spark.createDataFrame(rows, "key string, value string"), str(tmp_path / "kv"), "key", "value")
    assert sorted(tuple(r) for r in read_kv_text(spark, str(tmp_path / "kv")).collect()) == rows


def test_json_kv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("wörd", 3, 2), ('q"t', 1, 1)], "word string, total long, lines long")
    write_json_kv(df, str(tmp_path / "js"), F.col("word"), F.struct(F.col("total"), F.col("lines")))
    back = read_json_kv(spark, str(tmp_path / "js"))
    got = {
        (r[0], r[1], r[2])
        for r in back.select(
            F.variant_get("key_json", "$", "string"),
            member_integer(F.col("value_json"), "total"),
            member_integer(F.col("value_json"), "lines"),
        ).collect()
    }
    assert got == {("wörd", 3, 2), ('q"t', 1, 1)}
    assert back.where("valid").count() == 2


def test_json_values_reject_trailing_data(spark, tmp_path):
    path = tmp_path / "values.txt"
    path.write_text('{"value": 10}\n1001\t{"value": 10}\n[1, true, null, "abc"]\n"x" y\n')
    got = [(r["ok"], r["kind"]) for r in read_json_values(spark, str(path)).collect()]
    assert got == [(True, "object"), (False, None), (True, "array"), (False, None)]


def test_delimited_and_key_fields(spark, tmp_path):
    path = tmp_path / "os.csv"
    path.write_text("Unix,30\nSolaris, 10\nLinux,25\n")
    df = read_delimited(spark, str(path), "name string, n long")
    assert sorted(tuple(r) for r in df.collect()) == [("Linux", 25), ("Solaris", 10), ("Unix", 30)]
    keys = spark.createDataFrame([("2.a.4",), ("1.b",)], "line string").select(
        key_fields("line", ".", 2).alias("rest"), key_fields("line", ".", 1, 2).alias("head")
    )
    assert [tuple(r) for r in keys.collect()] == [("a.4", "2.a"), ("b", "1.b")]


def test_adjacency_lines_keep_last_repeat_and_large_maps(spark, tmp_path):
    from ordino.sources.graphs import read_adjacency, read_edge_list

    big = ", ".join(f"'{i}': {i % 5 + 1}" for i in range(20000))
    path = tmp_path / "adj.txt"
    path.write_text("1\t{'2': 1, \"3\": 2, 2: 7}\n4\t{}\nbad line\n5\t{" + big + "}\n")
    rows = read_adjacency(spark, str(path))
    one = {(r["dst"], r["weight"]) for r in rows.where("src = 1").collect()}
    assert one == {(2, 7), (3, 2)}
    assert rows.where("src = 4").first()["dst"] is None
    assert rows.where("NOT ok").count() == 1
    assert rows.where("src = 5").count() == 20000
    links = tmp_path / "links.txt"
    links.write_text("a b\n# note\n  c\td extra\nsolo\n")
    got = [(r["src"], r["dst"]) for r in read_edge_list(spark, str(links)).where("ok").collect()]
    assert got == [("a", "b"), ("c", "d")]


def test_text_around_one_json_value_is_rejected(spark):
    from ordino.sources.jsonkv import check_json_values, parse_json_kv

    bad = ["1] junk", "1],[2", "1} x", '1,"x":2', "", "1 2"]
    good = ['{"a":1,"a":2}', " 1 ", "null", "[1,[2]]"]
    lines = spark.createDataFrame([(x,) for x in bad + good], "line string")
    assert {r.line: r.ok for r in check_json_values(lines).collect()} == dict.fromkeys(bad, False) | dict.fromkeys(good, True)
    records = spark.createDataFrame([(f"1\t{x}",) for x in bad + good], "line string")
    assert {r.line[2:] for r in parse_json_kv(records).where("valid").collect()} == set(good)
