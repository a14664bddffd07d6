"""Jobs over ``passages``: key words by their place in a graph of neighbouring words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordino.functions.text import letter_words
from ordino.operators.centrality import leading_eigenvector
from ordino.plans.common import materialize
from ordino.session import scratch_path
from ordino.sources.tables import read_table

DAMPING = 0.85


def rank_words(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words of one text and their TextRank scores, right to about 1 in a million."""
    names, ids = np.unique(words, return_inverse=True)
    follows = ids[:-1] != ids[1:]
    a, b = ids[:-1][follows], ids[1:][follows]
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    share = DAMPING / np.bincount(source, minlength=len(names))[source]
    scores, change = np.ones(len(names)), 1.0
    while change > 1e-7:
        new = (1 - DAMPING) + np.bincount(target, scores[source] * share, len(names))
        scores, change = new, np.abs(new / scores - 1).max()
    return names, scores


def textrank_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of every passage by TextRank in the passage's own word graph."""

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for passage, words in zip(batch["passage_id"], batch["words"]):
                names, scores = rank_words(words.astype(str))
                yield pd.DataFrame({"passage_id": passage, "word": names, "score": scores})

    passages = read_table(spark, folder, "passages").select("passage_id", letter_words("body").alias("words"))
    scores = passages.where(F.size("words") > 0).mapInPandas(rank, "passage_id bigint, word string, score double")
    place = F.row_number().over(Window.partitionBy("passage_id").orderBy(F.col("score").desc(), "word"))
    return scores.withColumn("place", place)


def corpus_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Words by weighted eigenvector centrality in the word graph of all passages."""
    words = read_table(spark, folder, "passages").select(letter_words("body").alias("words")).where(F.size("words") > 1)
    n = F.size("words") - 1
    pairs = words.select(F.explode(F.arrays_zip(F.slice("words", 1, n).alias("a"), F.slice("words", 2, n).alias("b"))).alias("pair"))
    counts = pairs.groupBy("pair.a", "pair.b").agg(F.count(F.lit(1)).alias("n")).where("a != b")
    both = F.explode(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")), F.struct(F.col("b").alias("src"), F.col("a").alias("dst"))))
    links = counts.select("n", both.alias("link")).groupBy("link.src", "link.dst").agg(F.sum("n").alias("weight"))
    links = materialize(links, scratch_path(spark, "word-graph"))
    return leading_eigenvector(links, tol=1e-8, floor=1e-9).withColumnRenamed("id", "word")
