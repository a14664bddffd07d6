"""JSON records: one JSON value per line, or JSON key, tab, JSON value.

Spark's JSON parser stops after the first value and ignores what follows. A
line is therefore parsed wrapped in ``[`` and ``]``: trailing text then makes
the array invalid, and a second value makes it hold two elements. Exactly one
element means exactly one complete JSON value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordino.sources.text import separator_count

# Variant type names reported by schema_of_variant, per JSON kind.
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _variant_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def json_kind(v: Column) -> Column:
    """JSON kind of a variant: object, array, string, number, boolean or null."""
    t = _variant_type(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .when(t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL"), F.lit("number"))
        .otherwise(F.lit("other"))
    )


def single_json_value(text: Column) -> Column:
    """The one JSON value in ``text`` as a variant, or NULL when it is not exactly one."""
    # text that closes the added bracket early can't also fit as a member's value
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    return F.when((F.size(items) == 1) & member.isNotNull(), F.element_at(items, 1))


def allow_repeated_names(lines: DataFrame) -> None:
    """Objects may name a member twice (the last one counts), as RFC 8259 has it."""
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def check_json_values(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``ok`` (the line is one JSON value, blanks around allowed) and ``kind``."""
    allow_repeated_names(lines)
    v = single_json_value(F.col(line_col))
    return (
        lines.withColumn("json_tmp", v)
        .withColumn("ok", F.col("json_tmp").isNotNull())
        .withColumn("kind", json_kind(F.col("json_tmp")))
        .drop("json_tmp")
    )


def parse_json_kv(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``JSON key<TAB>JSON value`` lines into variants.

    Adds ``valid``, ``key_json`` and ``value_json`` (variants, NULL on invalid
    lines), ``key_type`` and ``value_type`` (JSON kinds).
    """
    allow_repeated_names(lines)
    line = F.col(line_col)
    n_tabs = separator_count(line, "\t")
    key_text = F.substring_index(line, "\t", 1)
    value_text = line.substr(F.length(key_text) + 2, F.lit(2147483647))
    out = (
        lines.withColumn("key_json", F.when(n_tabs == 1, single_json_value(key_text)))
        .withColumn("value_json", F.when(n_tabs == 1, single_json_value(value_text)))
        .withColumn("valid", F.col("key_json").isNotNull() & F.col("value_json").isNotNull())
        .withColumn("key_json", F.when(F.col("valid"), F.col("key_json")))
        .withColumn("value_json", F.when(F.col("valid"), F.col("value_json")))
        .withColumn("key_type", json_kind(F.col("key_json")))
        .withColumn("value_type", json_kind(F.col("value_json")))
    )
    return out


def member_string(v: Column, name: str) -> Column:
    """Top-level member ``name`` of an object variant when it is a JSON string."""
    m = F.try_variant_get(v, f"$.{name}", "variant")
    return F.when(_variant_type(m) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def member_integer(v: Column, name: str) -> Column:
    """Top-level member ``name`` of an object variant when it is a JSON integer."""
    m = F.try_variant_get(v, f"$.{name}", "variant")
    return F.when(_variant_type(m).isin(*_INTEGER_TYPES), F.try_variant_get(v, f"$.{name}", "bigint"))


def parse_word_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Typed JSON key/value records with the value object's ``word`` and ``count``.

    The declared value schema is ``word string, count bigint``; members of
    other JSON types give NULL rather than a coerced value.
    """
    parsed = parse_json_kv(lines, line_col)
    is_obj = F.col("value_type") == "object"
    return parsed.withColumn("word", F.when(is_obj, member_string(F.col("value_json"), "word"))).withColumn(
        "cnt", F.when(is_obj, member_integer(F.col("value_json"), "count"))
    )


def date_key(v: Column) -> Column:
    """A ``[month, day, year]`` array of three integers as a DATE; NULL otherwise."""
    items = F.try_variant_get(v, "$", "array<variant>")
    is_triple = (F.size(items) == 3) & F.forall(items, lambda x: _variant_type(x).isin(*_INTEGER_TYPES))
    month = F.try_variant_get(v, "$[0]", "bigint")
    day = F.try_variant_get(v, "$[1]", "bigint")
    year = F.try_variant_get(v, "$[2]", "bigint")
    in_range = month.between(1, 12) & year.between(1, 9999) & (day >= 1)
    first = F.make_date(year.cast("int"), month.cast("int"), F.lit(1))
    safe_first = F.when(is_triple & in_range, first)
    ok_day = day <= F.dayofmonth(F.last_day(safe_first))
    return F.when(is_triple & in_range & ok_day, F.date_add(safe_first, (day - 1).cast("int")))


def read_json_kv(spark: SparkSession, path: str) -> DataFrame:
    """``JSON key<TAB>JSON value`` files: the lines with ``valid``, ``key_json``, ``value_json`` and kinds."""
    return parse_json_kv(spark.read.text(path).withColumnRenamed("value", "line"))


def read_json_values(spark: SparkSession, path: str) -> DataFrame:
    """Files of one JSON value per line: ``line``, ``ok``, ``kind`` and the value as ``value_json``."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return check_json_values(lines).withColumn("value_json", single_json_value(F.col("line")))
