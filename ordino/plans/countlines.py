"""Jobs over ``count_lines``: ``count<TAB>word`` text written by an earlier count.

Each job takes the Spark session and the folder that holds the tables.
Lines are validated once (:func:`valid_records`); word totals are the sum of
counts per exact word. Sorting jobs return an explicit ``pos`` column, since
row order is not part of a DataFrame's content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordino.functions.text import first_char, last_char
from ordino.operators import boundaries as bnd
from ordino.operators.buckets import hash_bucket, lookup_bucket, prefix_bucket, range_bucket
from ordino.operators.keys import bucket_search, desc
from ordino.operators.ordering import (
    add_position,
    bucketed_sort,
    check_total_order,
    order_partitions,
    partial_sort,
    rebalance,
    total_order_sort,
    write_bucketed_parts,
)
from ordino.operators.sampling import bernoulli_sample, fixed_size_sample
from ordino.operators.usercode import map_records, pipe_records, reduce_groups
from ordino.plans.common import materialize, output_dir, set_aside
from ordino.sources.jsonkv import parse_word_records
from ordino.sources.sinks import kv_line, write_json_kv, write_kv_text, write_sorted_parts
from ordino.sources.tables import read_table
from ordino.sources.text import parse_count_lines as parse_lines
from ordino.sources.text import read_quoted, write_quoted

# Fixed thresholds of the three ordered count ranges, highest range first.
COUNT_THRESHOLDS = (20, 10)
# Sampled words for each bucket of the balanced sort, besides the sampled share.
SAMPLE_PER_BUCKET = 100


def count_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "count_lines").select("line_id", "line")


def valid_records(spark: SparkSession, folder: str) -> DataFrame:
    """``line_id, cnt, word`` of every valid count line, repeats kept."""
    return parse_lines(count_lines(spark, folder)).where("valid").select("line_id", "cnt", "word")


def totals(records: DataFrame) -> DataFrame:
    """``word, total, n_lines``: sum of counts per exact word (partial + final aggregate)."""
    return records.groupBy("word").agg(
        F.sum("cnt").cast("bigint").alias("total"), F.count(F.lit(1)).alias("n_lines")
    )


def parse_count_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every line split at its first tab and validated; invalid lines set aside."""
    parsed = parse_lines(count_lines(spark, folder)).select("line_id", "key", "value", "cnt", "word", "valid")
    set_aside(
        parsed.where(~F.col("valid")).select("line_id", "key", "value"),
        output_dir(spark, "invalid-count-lines", out_dir),
    )
    return parsed


def line_values(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines as values: no key, nothing trimmed or split."""
    return count_lines(spark, folder).select("line_id", F.col("line").alias("value"))


def word_totals(spark: SparkSession, folder: str) -> DataFrame:
    return totals(valid_records(spark, folder))


def sort_word_totals(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Global order of word totals, highest first; also written as one sorted text output."""
    out = output_dir(spark, "sorted-word-totals", out_dir)
    t = materialize(word_totals(spark, folder), f"{out}/totals")
    ranked = add_position(t, [desc("total"), "word"]).select("pos", "word", "total")
    ranked = materialize(ranked, f"{out}/ranked")
    write_kv_text(ranked.orderBy("pos"), f"{out}/text", "word", "total")
    return ranked


def multi_key_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records by word ascending, then count descending, then line id."""
    return add_position(valid_records(spark, folder), ["word", desc("cnt"), "line_id"]).select(
        "pos", "word", "cnt", "line_id"
    )


def partial_sort_hash_shards(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Word totals hashed into three shards, numbered inside each shard only."""
    out = output_dir(spark, "hash-shards", out_dir)
    t = materialize(word_totals(spark, folder), f"{out}/totals")
    sharded = partial_sort(t, hash_bucket("word", 3), [desc("total"), "word"]).select("shard", "pos", "word", "total")
    sharded = materialize(sharded, f"{out}/sharded")
    write_sorted_parts(
        sharded, f"{out}/parts", "shard", 3, ["pos"], kv_line(F.col("word"), F.col("total"))
    )
    return sharded


def balanced_total_sort(
    spark: SparkSession, folder: str, n_buckets: int = 8, fraction: float = 0.001, out_dir: str | None = None
) -> DataFrame:
    """Word totals in ``n_buckets`` ordered partitions of even size.

    Boundaries are quantiles of a reproducible sample of the (total, word)
    keys: ``fraction`` of the words plus ``SAMPLE_PER_BUCKET`` for each bucket, so
    small inputs split evenly too. Only the boundaries reach the driver.
    """
    out = output_dir(spark, "balanced-sort", out_dir)
    t = materialize(word_totals(spark, folder), f"{out}/totals")
    keys = [desc("total"), "word"]
    share = min(1.0, fraction + SAMPLE_PER_BUCKET * n_buckets / max(t.count(), 1))
    sample = add_position(bernoulli_sample(t, "word", share, seed=42).select("total", "word"), keys)
    n = sample.count()
    places = sorted({j * n // n_buckets + 1 for j in range(1, n_buckets)} if n else [])
    bounds = [(r["total"], r["word"]) for r in sample.where(F.col("pos").isin(places)).orderBy("pos").collect()] if places else []
    bucket = bucket_search(keys, bounds) if bounds else F.lit(0)
    ranked = total_order_sort(t, keys, bucket.cast("int")).select("bucket", "pos", "word", "total")
    ranked = materialize(ranked, f"{out}/ranked")
    write_sorted_parts(ranked, f"{out}/parts", "bucket", n_buckets, ["pos"], kv_line(F.col("word"), F.col("total")))
    return ranked


def balanced_partition_profile(spark: SparkSession, folder: str, n_buckets: int = 8) -> DataFrame:
    """Size and total range of each bucket of the balanced sort: sampled boundaries
    give buckets of even size even though a few totals are far more common."""
    ranked = balanced_total_sort(spark, folder, n_buckets)
    return bnd.partition_profile(ranked, "bucket", "total", range(n_buckets)).select(
        F.col("bucket").cast("int"), "n", "min_key", "max_key", "share"
    )


def restack_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of words sharing a first character, ordered by their first word."""
    t = word_totals(spark, folder).withColumn("run", first_char("word"))
    return order_partitions(t, "run", "word").select(
        "part", "head_key", "n", F.col("part_rank").cast("int")
    )


def uniform_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    return bnd.uniform_boundaries(word_totals(spark, folder), "total", 3)


def quantile_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    return bnd.quantile_boundaries(valid_records(spark, folder), "cnt", 10)


def approx_quantile_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    return bnd.approx_quantile_boundaries(valid_records(spark, folder), "cnt", 100)


def stride_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    return bnd.stride_boundaries(word_totals(spark, folder), "total", 10)


def count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return bnd.key_histogram(word_totals(spark, folder), "total", 10)


def lookup_range_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid line placed in its interval of the computed decile table."""
    recs = valid_records(spark, folder)
    lowers = bnd.bucket_lookup_table(bnd.quantile_boundaries(recs, "cnt", 10))
    return recs.select("line_id", "cnt", lookup_bucket("cnt", lowers).alias("bucket"))


def rebalance_lines(spark: SparkSession, folder: str) -> DataFrame:
    return rebalance(valid_records(spark, folder), 16).select("line_id", "cnt", "word", "part")


def range_bucket_words(spark: SparkSession, folder: str) -> DataFrame:
    return word_totals(spark, folder).select(
        "word", "total", range_bucket("total", COUNT_THRESHOLDS).alias("bucket")
    )


def prefix_bucket_words(spark: SparkSession, folder: str) -> DataFrame:
    return word_totals(spark, folder).select("word", prefix_bucket("word").alias("prefix"))


def check_bucket_order(spark: SparkSession, folder: str) -> DataFrame:
    """Whether first-letter and last-letter bucketings keep words in total order."""
    t = word_totals(spark, folder).select("word")
    parts = []
    for scheme, fn in (("first", first_char), ("last", last_char)):
        parts.append(
            check_total_order(t, fn("word"), "word").select(
                F.lit(scheme).alias("scheme"), "bucket", "first_key", "last_key", "ok"
            )
        )
    return parts[0].unionByName(parts[1])


def hash_shard_words(spark: SparkSession, folder: str) -> DataFrame:
    words = valid_records(spark, folder).select("word").distinct()
    return words.select("word", hash_bucket("word", 3).alias("shard"))


def bernoulli_sample_lines(spark: SparkSession, folder: str) -> DataFrame:
    return bernoulli_sample(count_lines(spark, folder), "line_id", 0.001, seed=42)


def reservoir_sample_lines(spark: SparkSession, folder: str) -> DataFrame:
    return fixed_size_sample(count_lines(spark, folder), 1000, "line_id", seed=42)


def count_lines_total_sort(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Valid records in three ordered count ranges; invalid lines set aside.

    Part file ``i`` holds bucket ``i``, sorted by count descending, word,
    line id, so reading the files in name order gives the total order.
    """
    out = output_dir(spark, "count-lines-sort", out_dir)
    parsed = parse_lines(count_lines(spark, folder))
    set_aside(parsed.where(~F.col("valid")).select("line_id", "line"), f"{out}/invalid")
    recs = materialize(parsed.where("valid").select("line_id", "cnt", "word"), f"{out}/valid")
    keys = [desc("cnt"), "word", "line_id"]
    ranked = total_order_sort(recs, keys, range_bucket("cnt", COUNT_THRESHOLDS)).select(
        "bucket", "pos", "cnt", "word", "line_id"
    )
    ranked = materialize(ranked, f"{out}/ranked")
    write_sorted_parts(ranked, f"{out}/parts", "bucket", 3, ["pos"], kv_line(F.col("cnt"), F.col("word")))
    return ranked


def write_word_totals_text(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write ``word<TAB>total`` lines (replacing earlier output) and return them read back."""
    out = output_dir(spark, "word-totals-text", out_dir)
    write_kv_text(word_totals(spark, folder), out, "word", "total")
    return spark.read.text(out, lineSep="\n").select(F.col("value").alias("line"))


def write_word_totals_json(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write JSON-key/JSON-value records and read them back with the JSON record reader."""
    out = output_dir(spark, "word-totals-json", out_dir)
    t = word_totals(spark, folder)
    write_json_kv(t, out, F.col("word"), F.struct(F.col("total"), F.col("n_lines").alias("lines")))
    back = parse_word_records(spark.read.text(out).withColumnRenamed("value", "line"))
    v = F.col("value_json")
    return back.select(
        F.try_variant_get(F.col("key_json"), "$", "string").alias("word"),
        F.try_variant_get(v, "$.total", "bigint").alias("total"),
        F.try_variant_get(v, "$.lines", "bigint").alias("n_lines"),
    )


def top_words_per_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """The three words with the highest totals for each first character.

    Spark drops all but three words of each prefix in every task before it
    shuffles them.
    """
    t = word_totals(spark, folder).withColumn("prefix", first_char("word"))
    rank = F.row_number().over(Window.partitionBy("prefix").orderBy(F.desc("total"), "word"))
    return t.withColumn("rank", rank).where("rank <= 3").select("prefix", "rank", "word", "total")


def bucketed_sort_by_prefix(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Words labelled by first character, sorted inside each label; one file per label."""
    out = output_dir(spark, "prefix-sort", out_dir)
    t = materialize(word_totals(spark, folder), f"{out}/totals")
    ranked = bucketed_sort(t, first_char("word"), ["word"]).select("label", "pos", "word", "total")
    ranked = materialize(ranked, f"{out}/ranked")
    write_bucketed_parts(ranked, f"{out}/parts", "label", ["pos"], kv_line(F.col("word"), F.col("total")))
    return ranked


def pipe_lines_through_command(spark: SparkSession, folder: str, command: str = "cat") -> DataFrame:
    """Every count line through an external command; ``cat`` returns them unchanged."""
    return pipe_records(count_lines(spark, folder), command, "line", "line")


def user_record_mapper(spark: SparkSession, folder: str) -> DataFrame:
    """User code per record: emit ``line_id, word, cnt`` for lines that parse.

    The mapper splits at the tab itself and emits nothing for lines it cannot
    read, showing zero-or-more output per record under a declared schema.
    """

    def mapper(rec, state):
        line = rec["line"]
        if line.count("\t") != 1:
            return
        key, value = line.split("\t")
        key, value = key.strip(" \t\r"), value.strip(" \t\r")
        if key.isascii() and key.isdigit() and value:
            state["seen"] += 1
            yield (rec["line_id"], value, int(key))

    return map_records(
        count_lines(spark, folder), mapper, "line_id bigint, word string, cnt bigint", init=lambda: {"seen": 0}
    )


def user_group_reducer(spark: SparkSession, folder: str) -> DataFrame:
    """User code per key: for each word, its line count, total and largest count.

    Values arrive sorted by count descending, so the first value is the
    largest; the reducer streams through the rest.
    """

    def reducer(key, values):
        n = total = 0
        largest = None
        for rec in values:
            if largest is None:
                largest = rec["cnt"]
            n += 1
            total += rec["cnt"]
        yield (key[0], n, total, largest)

    return reduce_groups(
        valid_records(spark, folder),
        ["word"],
        reducer,
        "word string, n_lines bigint, total bigint, max_cnt bigint",
        order_by=[desc("cnt")],
    )



def read_delimited_round_trip(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Valid records written as comma-separated text and read back with their types."""
    out = output_dir(spark, "comma-separated", out_dir)
    write_quoted(valid_records(spark, folder), out)
    return read_quoted(spark, out, "line_id bigint, cnt bigint, word string")
