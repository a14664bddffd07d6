"""Jobs over ``passages``: counting words in prose and sorting them by count.

The flagship job answers "which words occur most often": count every word,
put the counts into three ordered ranges (above 20, 11 to 20, at most 10),
number all words in one total order (count descending, word ascending) and
write one sorted part file per range, so that reading the files in name
order reads the whole order.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordino.functions.text import letter_words
from ordino.operators.boundaries import partition_profile as profile
from ordino.operators.buckets import range_bucket
from ordino.operators.keys import desc
from ordino.operators.ordering import total_order_sort
from ordino.operators.usercode import map_records
from ordino.plans.common import materialize, output_dir
from ordino.sources.sinks import kv_line, read_parts, write_sorted_parts
from ordino.sources.tables import read_table

# Fixed thresholds of the three ordered count ranges, highest range first.
COUNT_THRESHOLDS = (20, 10)
N_RANGES = len(COUNT_THRESHOLDS) + 1
# Distinct tokens a mapper task holds before flushing its partial counts.
MAPPER_FLUSH_AT = 200_000


def word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``word, cnt``: occurrences of each lower-cased letter run over all passages."""
    words = read_table(spark, folder, "passages").select(F.explode(letter_words("body")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count_total_sort(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Words by count, highest first, in three ordered ranges written as part files.

    Returns ``bucket, pos, word, cnt`` read back from the written files: part
    file ``i`` holds bucket ``i`` as ``pos<TAB>word<TAB>cnt`` lines.
    """
    out = output_dir(spark, "word-count-sort", out_dir)
    counts = materialize(word_counts(spark, folder), f"{out}/counts")
    keys = [desc("cnt"), "word"]
    ranked = total_order_sort(counts, keys, range_bucket("cnt", COUNT_THRESHOLDS))
    line = F.concat_ws("\t", F.col("pos").cast("string"), F.col("word"), F.col("cnt").cast("string"))
    write_sorted_parts(ranked, f"{out}/parts", "bucket", N_RANGES, ["pos"], line)
    fields = F.split(F.col("value"), "\t")
    return read_parts(spark, f"{out}/parts").select(
        F.col("part").alias("bucket"),
        fields[0].cast("bigint").alias("pos"),
        fields[1].alias("word"),
        fields[2].cast("bigint").alias("cnt"),
    )


def partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size and count range of each of the three ranges of the word-count sort."""
    counts = word_counts(spark, folder).withColumn("bucket", range_bucket("cnt", COUNT_THRESHOLDS))
    return profile(counts, "bucket", "cnt", range(N_RANGES)).select(
        F.col("bucket").cast("int"), "n", "min_key", "max_key", "share"
    )


def mapper_reducer_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """The classic mapper and summing reducer, tokens split on white space only.

    The mapper counts tokens of its task in memory (set up once per task),
    flushes partial counts whenever it holds ``MAPPER_FLUSH_AT`` distinct
    tokens, and flushes the rest when the task ends. The reducer is Spark's
    sum per token, itself combined map-side before the shuffle.
    """

    def setup() -> Counter:
        return Counter()

    def mapper(rec, counts: Counter):
        body = rec["body"]
        if body is None:
            return
        counts.update(body.split())
        if len(counts) >= MAPPER_FLUSH_AT:
            yield from counts.items()
            counts.clear()

    def flush(counts: Counter):
        yield from counts.items()

    bodies = read_table(spark, folder, "passages").select("body")
    partial = map_records(bodies, mapper, "token string, cnt bigint", init=setup, final=flush)
    return partial.groupBy("token").agg(F.sum("cnt").cast("bigint").alias("cnt"))
