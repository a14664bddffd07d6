"""Jobs over ``json_lines``: ``JSON key<TAB>JSON value`` records, one per line.

Lines are parsed with Spark's own JSON parser into variants, so the kind of
every key and value is known without a fixed schema. Lines that are not such
records are set aside with their text, and the value object's ``word`` and
``count`` members are read under a declared schema (a string and an
integer); members of other JSON types give NULL instead of a coerced value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordino.operators.ordering import add_position
from ordino.plans.common import output_dir, set_aside
from ordino.sources.jsonkv import check_json_values, date_key, parse_word_records
from ordino.sources.tables import read_table


def json_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "json_lines").select("line_id", "line")


def parse_json_records(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every line typed as a key/value record; lines that are not records are set aside."""
    parsed = parse_word_records(json_lines(spark, folder))
    set_aside(parsed.where(~F.col("valid")).select("line_id", "line"), output_dir(spark, "json-rejects", out_dir))
    return parsed.select(
        "line_id",
        "valid",
        "key_type",
        "value_type",
        "word",
        F.col("cnt").cast("bigint").alias("cnt"),
    )


def check_json_value_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each whole line is exactly one JSON value, and of which kind."""
    return check_json_values(json_lines(spark, folder)).select("line_id", "ok", "kind")


def sort_by_date_key(spark: SparkSession, folder: str) -> DataFrame:
    """Records keyed by a ``[month, day, year]`` date, placed in real date order.

    The place comes from a range-partitioned numbering (sampled bounds, one
    window per range), so no single task sorts all rows.
    """
    parsed = parse_word_records(json_lines(spark, folder)).where("valid")
    dated = parsed.select(date_key(F.col("key_json")).alias("day_key"), "line_id").where(
        F.col("day_key").isNotNull()
    )
    return add_position(dated, ["day_key", "line_id"], "pos").select("pos", "day_key", "line_id")
