"""Writers for key/value text, JSON records and ordered part files.

Writers take the destination path as an argument and replace earlier output
there (``mode='overwrite'``). Part files are named by Spark as
``part-NNNNN-...``; when a writer places bucket ``i`` in partition ``i``, the
number in the file name is the bucket, so reading files in name order gives
the buckets in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordino.operators.keys import SortKey, sort_columns


def kv_line(key: Column | None, value: Column, sep: str = "\t") -> Column:
    """``key<sep>value`` as one unescaped text line; the value alone without key."""
    if key is None:
        return value.cast("string")
    return F.concat(key.cast("string"), F.lit(sep), value.cast("string"))


def json_text(col: Column) -> Column:
    """JSON text of any value, scalars included.

    ``to_json`` accepts only structs, maps and arrays, so the value is wrapped
    in a one-element array and the brackets are cut off again.
    """
    wrapped = F.to_json(F.array(col))
    return wrapped.substr(F.lit(2), F.length(wrapped) - 2)


def write_lines(df: DataFrame, path: str, line: Column, mode: str = "overwrite") -> None:
    """Write one text line per row."""
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_kv_text(
    df: DataFrame, path: str, key: str | None, value: str, sep: str = "\t", mode: str = "overwrite"
) -> None:
    """Write ``key<sep>value`` lines, or value-only lines when ``key`` is None."""
    write_lines(df, path, kv_line(F.col(key) if key else None, F.col(value), sep), mode)


def write_json_kv(df: DataFrame, path: str, key: Column | None, value: Column, mode: str = "overwrite") -> None:
    """Write ``JSON key<TAB>JSON value`` lines, or JSON values alone without key."""
    line = json_text(value) if key is None else F.concat(json_text(key), F.lit("\t"), json_text(value))
    write_lines(df, path, line, mode)


def write_sorted_parts(
    df: DataFrame,
    path: str,
    bucket_col: str,
    n_buckets: int,
    keys: Sequence[SortKey],
    line: Column,
    mode: str = "overwrite",
) -> None:
    """Write bucket ``i`` to part file ``i``, each file sorted by ``keys``.

    ``repartitionById`` sends every row of bucket ``i`` to partition ``i``
    (no hashing, so buckets never share a file); ``sortWithinPartitions``
    orders each file. An empty bucket writes no file.
    """
    (
        df.repartitionById(n_buckets, F.col(bucket_col))
        .sortWithinPartitions(*sort_columns(keys))
        .select(line.alias("value"))
        .write.mode(mode)
        .text(path)
    )


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """Lines of part files with ``part``, the number in each file's name."""
    return spark.read.text(path, lineSep="\n").select(
        F.regexp_extract(F.col("_metadata.file_name"), "part-([0-9]+)", 1).cast("int").alias("part"),
        F.col("value"),
    )
