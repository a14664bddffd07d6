"""Groups of near-duplicate documents by min-max hashing.

A document is its set of distinct shingles of five words, with A-Z in lower case;
a text of fewer words is one shingle, a text without words none. Two documents are
linked when their sets have a Jaccard similarity of 0.75 or more, and groups are the
connected components of the links.

1. Documents with equal sets are folded into the one with the smallest id, so a
   group of exact copies counts as one document from here on.
2. Each permutation hashes the set once and keeps both the smallest and the largest
   value: two samples for one evaluation. They are cut into bands, and documents that
   agree in a band share a bucket. At similarity 0.75 a pair misses all buckets with a
   chance of 3 in a million.
3. In each bucket every document is compared with the one of smallest id only. This
   joins nearly all groups with a number of pairs that grows with the bucket, not
   its square.
4. Buckets that still hold several groups are searched for links between these. Large
   buckets are dealt out in pairs of blocks, and only links that join groups come out.

Links are always confirmed on the whole sets. Rows without an id are in no group.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordino.llm.common import free_name, read_documents, save

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
PERMUTATIONS = 120
BAND_ROWS = 5
BLOCK = 500
#: Sampled similarity from which a pair is compared in full: 5 standard deviations below 0.75.
WORTH_COMPARING = 0.61

_random = np.random.default_rng(20)
_ORDER = _random.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_FLIP = _random.integers(0, 1 << 32, (PERMUTATIONS, 1), np.uint32)
_FACTOR = _random.integers(0, 1 << 31, (PERMUTATIONS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


def _mix(x: np.ndarray) -> np.ndarray:
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * _SPREAD
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    total = np.full(n, min(len(words), SHINGLE_WORDS), np.uint64)
    for i in range(min(SHINGLE_WORDS, len(words))):
        total += hashes[i : i + n] * _ORDER[i]
    return np.unique(_mix(total))


def min_max(found: np.ndarray) -> np.ndarray:
    """The smallest values under all permutations, then the largest."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    low, high = np.full(PERMUTATIONS, 0xFFFFFFFF, np.uint32), np.zeros(PERMUTATIONS, np.uint32)
    for at in range(0, len(short), 4096):
        values = (short[at : at + 4096] ^ _FLIP) * _FACTOR
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.concatenate([low, high])


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band."""
    bands = samples.reshape(-1, BAND_ROWS).astype(np.uint64)
    key = np.arange(len(bands), dtype=np.uint64)
    for row in bands.T:
        key = _mix(key * _SPREAD + row + np.uint64(1))
    return key.view(np.int64)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    small, large = sorted((len(a), len(b)))
    if not small or 100 * small < SIMILAR_PERCENT * large:
        return False
    both = np.concatenate([a, b])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= SIMILAR_PERCENT * (len(a) + len(b) - common)


_SAMPLES = pa.struct([("n_shingles", pa.int64()), ("set_hash", pa.binary()), ("bands", pa.list_(pa.int64()))])


def _sample(text: pa.Array) -> pa.Array:
    rows = []
    for x in text:
        found = shingles(x.as_py())
        rows.append({"n_shingles": len(found), "set_hash": xxhash.xxh3_128_digest(found.tobytes()),
                     "bands": band_keys(min_max(found)) if len(found) else []})
    return pa.array(rows, _SAMPLES)


def _compare_pairs(a: pa.Array, b: pa.Array) -> pa.Array:
    last = lru_cache(8)(shingles)  # one side often stays the same from row to row
    return pa.array([similar(last(x.as_py()), last(y.as_py())) for x, y in zip(a, b)], pa.bool_())


def _root(parent: dict[int, int], x: int) -> int:
    while parent[x] != x:
        parent[x] = x = parent[parent[x]]
    return x


LINKS = "a long, b long"
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _link_groups(rows: pa.Table) -> pa.Table:
    """Links that join different groups among the documents of a bucket or pair of blocks."""
    ids, groups = rows["id"].to_pylist(), rows["group"].to_pylist()
    sets = [shingles(x.as_py()) for x in rows["text"]]
    samples = np.stack([min_max(s) for s in sets])
    parent = {g: g for g in groups}
    links = []
    for i in range(len(ids) - 1):
        alike = (samples[i + 1 :] == samples[i]).mean(axis=1)
        for j in (i + 1 + np.flatnonzero(alike >= WORTH_COMPARING)).tolist():
            x, y = _root(parent, groups[i]), _root(parent, groups[j])
            if x != y and similar(sets[i], sets[j]):
                parent[max(x, y)] = min(x, y)
                links.append((ids[i], ids[j]))
    return pa.Table.from_arrays([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], schema=_LINKS)


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each linked id reaches, for links (a, b).

    Each round turns every node's links towards its smallest neighbour, first for
    larger, then for smaller neighbours, until only stars are left.
    """
    edges = save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(), "links")
    state = None
    while True:
        new_state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new_state == state or not new_state[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = new_state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = save(small.unionByName(low.withColumnRenamed("low", "b")).distinct(), "links")


def _with_group(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """``rows`` with the group of each ``id``; an id without links is its own group."""
    return rows.join(groups, "id", "left").withColumn("group", F.coalesce("component", "id")).drop("component")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` with an id."""
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text")).where("id is not null")
    kind = "struct<n_shingles:long,set_hash:binary,bands:array<long>>"
    sampled = save(docs.select("id", F.arrow_udf(_sample, kind)("text").alias("s")).select("id", "s.*"), "samples")

    same = sampled.where("n_shingles > 0").groupBy("set_hash").agg(F.min("id").alias("first_id"), F.first("bands").alias("bands"))
    same = save(same, "distinct-sets")
    placed = same.select(F.col("first_id").alias("id"), F.explode("bands").alias("bucket")).distinct()
    shared = placed.groupBy("bucket").agg(F.min("id").alias("lowest"), F.count("*").alias("n")).where("n > 1")
    members = save(placed.join(shared, "bucket"), "buckets")

    pairs = members.where("id <> lowest").select("id", "lowest").distinct()
    texts = docs.groupBy("id").agg(F.first("text").alias("text")) if _repeats_ids(sampled) else docs
    pairs = pairs.join(texts, "id").join(texts.select(F.col("id").alias("lowest"), F.col("text").alias("lowest_text")), "lowest")
    links = save(pairs.where(F.arrow_udf(_compare_pairs, "boolean")("text", "lowest_text")).select(F.col("id").alias("a"), F.col("lowest").alias("b")), "links")
    groups = connected_components(links)

    grouped = _with_group(members.where("n > 2"), groups)
    content = [F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("content"), F.first("n").alias("n_members")]
    mixed = grouped.groupBy("bucket").agg(*content, F.min("group").alias("g"), F.max("group").alias("h")).where("g <> h")
    mixed = mixed.groupBy("content", "n_members").agg(F.min("bucket").alias("bucket"))  # the same documents often meet in many buckets
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    dealt = grouped.join(mixed.select("bucket"), "bucket").select(
        "bucket", "id", "group", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    dealt = dealt.select("bucket", F.least("own", "other").alias("block"), F.greatest("own", "other").alias("with_block"), "id", "group")
    more = dealt.join(texts, "id").groupBy("bucket", "block", "with_block").applyInArrow(_link_groups, LINKS)
    links = save(links.unionByName(more), "links")

    of_set = _with_group(same.select(F.col("first_id").alias("id"), "set_hash"), connected_components(links)).select("set_hash", "group")
    return sampled.join(of_set, "set_hash", "left").select(
        F.col("id").alias("doc_id"), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("group")).otherwise(F.col("id")).alias("component_id"))


def _repeats_ids(rows: DataFrame) -> bool:
    """Whether several rows have one id."""
    return not rows.groupBy("id").count().where("count > 1").isEmpty()


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document of smallest id from each group, and all rows without id, unchanged.
    Of several rows with one id, all stay."""
    groups = duplicate_groups(docs)
    name = free_name(docs, "duplicate_id")
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(name)).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped[name], "left_anti")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    groups = duplicate_groups(read_documents(spark, folder, "doc_id", "text"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
