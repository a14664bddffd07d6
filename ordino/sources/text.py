"""Key/value text records: raw lines, key-tab-value splitting, count lines.

A text record is one line. Its key is the text before the first separator and
its value the text after it. Lines can come from files (``read.text``) or from
a table column that holds lines exactly as a file would give them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordino.functions.text import blank_trim

# Whole-string pattern of a non-negative count in ASCII digits.
ASCII_WHOLE_NUMBER = "\\A[0-9]+\\z"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files at ``path``: column ``value``, tabs and carriage returns kept."""
    return spark.read.text(path, lineSep="\n")


def separator_count(col: Column | str, sep: str = "\t") -> Column:
    """How many times ``sep`` (a single character) occurs in the text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.length(c) - F.length(F.replace(c, F.lit(sep), F.lit("")))


def split_key_value(
    df: DataFrame,
    line_col: str = "value",
    sep: str = "\t",
    key_fields: int = 1,
    strict: bool = False,
) -> DataFrame:
    """Add ``key`` and ``value``: the first ``key_fields`` fields, and the rest.

    A line with fewer separators than ``key_fields`` keeps the whole line as
    key and a NULL value, or raises an error when ``strict``.
    """
    line = F.col(line_col)
    n_sep = separator_count(line, sep)
    key = F.substring_index(line, sep, key_fields)
    value = F.when(n_sep >= key_fields, line.substr(F.length(key) + len(sep) + 1, F.lit(2147483647)))
    if strict:
        value = F.when(n_sep >= key_fields, value).otherwise(
            F.raise_error(F.concat(F.lit("line without separator: "), line))
        )
    return df.withColumn("key", key).withColumn("value", value)


def parse_count_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Validate ``count<TAB>word`` lines.

    Adds ``key``, ``value`` (split at the first tab, untouched), ``cnt`` (the
    trimmed key when it is a non-negative ASCII whole number), ``word`` (the
    trimmed value, NULL when empty) and ``valid`` (exactly one tab, a count and
    a word). Blanks, tabs and CR are trimmed; case is kept.
    """
    line = F.col(line_col)
    n_tabs = separator_count(line, "\t")
    key = F.substring_index(line, "\t", 1)
    value = F.when(n_tabs >= 1, line.substr(F.length(key) + 2, F.lit(2147483647)))
    cnt_text = blank_trim(key)
    cnt = F.when(cnt_text.rlike(ASCII_WHOLE_NUMBER), F.expr("try_cast(cnt_text_tmp as bigint)"))
    out = (
        lines.withColumn("key", key)
        .withColumn("value", value)
        .withColumn("cnt_text_tmp", cnt_text)
        .withColumn("cnt", cnt)
        .withColumn("word_tmp", blank_trim(F.col("value")))
        .withColumn("word", F.when(F.col("word_tmp") != F.lit(""), F.col("word_tmp")))
        .withColumn(
            "valid",
            (n_tabs == 1) & F.col("cnt").isNotNull() & F.col("word").isNotNull(),
        )
        .drop("cnt_text_tmp", "word_tmp")
    )
    return out


def valid_count_records(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid count lines only: ``line_id``-carrying rows with ``cnt`` and ``word``."""
    return parse_count_lines(lines, line_col).where(F.col("valid"))


def read_kv_text(spark: SparkSession, path: str, sep: str = "\t", key_fields: int = 1, strict: bool = False) -> DataFrame:
    """``key, value`` records of the text files at ``path`` (see :func:`split_key_value`)."""
    return split_key_value(read_lines(spark, path), "value", sep, key_fields, strict).select("key", "value")


# Every field is quoted and a quote inside one is doubled; all else stands as it is.
QUOTED_FIELDS = {"quote": '"', "escape": '"', "lineSep": "\n", "nullValue": "\u0000", "emptyValue": ""}


def write_quoted(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write rows as separated text with quoted fields, for :func:`read_quoted`."""
    blanks = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.options(**QUOTED_FIELDS, **blanks, sep=sep, quoteAll=True).csv(path)


def read_quoted(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Quoted fields typed by ``schema``, exactly as written.

    A record with too few or too many fields, or with a field that doesn't fit its
    type, fails the read. Columns are never pruned, since that would hide such records.
    """
    options = {**QUOTED_FIELDS, "sep": sep, "mode": "FAILFAST", "columnPruning": False}
    return spark.read.schema(schema).options(**options).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Separated fields typed by ``schema``; blanks around fields are trimmed.

    Quoting is off (a field is the text between separators) and a line whose
    fields do not fit the schema fails the read instead of becoming NULLs.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("quote", "\u0000")
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
