"""Toxicity of documents from a learned lexicon, misspellings included.

From a sample of at most LABELLED labelled documents, Spark counts in how many toxic and
clean texts each word occurs. Words and word stems that are far more frequent in
toxic ones form the lexicon, a trie of at most LEXICON terms. All words of all texts are
run through the product of that trie with a Levenshtein automaton for one edit, built
state by state as words need it and shared by all terms: most words leave it after a
few letters. Words that are one edit from a term but usual in clean texts are no hits.
What is joined by other characters than letters and digits is read as one word first
and, if that is no hit, part by part.

A hit counts by its context. Inside quotation marks opened within CONTEXT words it is
likely reported speech; next to other hits it is likely abuse. A logistic regression,
fitted to the same sample, turns the counts into a score from 0 to 1. Null or empty text
has no hits and gets the score of a text without any.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from math import log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordino.llm.common import read_documents, save

LABELLED = 20_000
LEXICON = 5_000
CONTEXT = 10
#: A term is in at least so many toxic texts, and so many times as frequent there as in clean ones.
MIN_TEXTS, MIN_LIFT = 4, 15
STEM_LETTERS = range(4, 9)
FUZZY_LETTERS = 4
CACHED_WORDS = 300_000

EDGE = ".,;:!?\"'()[]{}<>*#$%&|/\\-_~`“”„‚‘’«»…¿¡"
JOINTS = re.compile(r"[\W_]+")
OPENING, CLOSING = "\"“„«‘", "\"”“»’"
FEATURES = ["words", "stems", "misspelled", "quoted", "clustered", "density"]


class Lexicon:
    """Finds words within one edit of a term, but for ``usual`` ones, and words that begin with a stem."""

    def __init__(self, words: list[str], stems: list[str], usual: list[str] = ()):
        self.usual = set(usual)
        self.next: list[dict[str, int]] = [{}]
        self.words = {self._add(w): len(w) >= FUZZY_LETTERS for w in words}
        self.stems = {self._add(s) for s in stems}
        self.states: list[frozenset[tuple[int, int]]] = [frozenset(), frozenset({(0, 0)})]
        self.number = {s: i for i, s in enumerate(self.states)}
        self.moves: dict[tuple[int, str], int] = {}
        self.known: dict[str, tuple[tuple[str, str], ...]] = {}

    def _add(self, term: str) -> int:
        node = 0
        for c in term:
            if c not in self.next[node]:
                self.next[node][c] = len(self.next)
                self.next.append({})
            node = self.next[node][c]
        return node

    def _move(self, state: int, c: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.states[state]:
            if c in self.next[node]:
                reached[self.next[node][c]] = min(edits, reached.get(self.next[node][c], 1))
            if edits == 0:  # one letter too many, wrong, or missing
                reached.setdefault(node, 1)
                for child in self.next[node].values():
                    reached.setdefault(child, 1)
                    if c in self.next[child]:
                        reached.setdefault(self.next[child][c], 1)
        key = frozenset(reached.items())
        if key not in self.number:
            self.number[key] = len(self.states)
            self.states.append(key)
        return self.number[key]

    def kind(self, token: str) -> str:
        """"words", "stems", "misspelled", or "" for a token of no interest."""
        word = token.strip(EDGE)
        found = self._classify(word)
        return "" if found == "misspelled" and word in self.usual else found

    def hits(self, token: str) -> tuple[tuple[str, str], ...]:
        """(word, kind) of the token, or of each of its parts of interest."""
        found = self.known.get(token)
        if found is None:
            word = token.strip(EDGE)
            if whole := self.kind(word):
                found = ((word, whole),)
            else:
                found = tuple((part, kind) for part in JOINTS.split(word) if part != word and (kind := self.kind(part)))
            if len(self.known) < CACHED_WORDS:
                self.known[token] = found
        return found

    def misspelled(self, text: str | None) -> list[str]:
        """The distinct words of ``text`` that are one edit from a term."""
        return sorted({word for token in set((text or "").lower().split()) for word, kind in self.hits(token) if kind == "misspelled"})

    def _classify(self, word: str) -> str:
        state, stem = 1, ""
        for c in word:
            move = self.moves.get((state, c))
            if move is None:
                move = self.moves[state, c] = self._move(state, c)
            if not move:
                return stem
            state = move
            if not stem and any(not edits and node in self.stems for node, edits in self.states[state]):
                stem = "stems"
        if state == 1:
            return ""
        ends = [edits for node, edits in self.states[state] if node in self.words and (not edits or self.words[node])]
        if not ends and any(self.words.get(n) for node, edits in self.states[state] if not edits for n in self.next[node].values()):
            ends = [1]  # the last letter is missing
        return stem if not ends or stem and min(ends) else "misspelled" if min(ends) else "words"

    def features(self, text: str | None) -> list[float]:
        """The counts in ``FEATURES`` for one whole text."""
        tokens = (text or "").lower().split()
        if not any(map(self.hits, set(tokens))):
            return [0.0] * len(FEATURES)
        counts = dict.fromkeys(FEATURES, 0)
        opened, last = -CONTEXT - 1, -CONTEXT - 1
        for i, token in enumerate(tokens):
            if token[0] in OPENING:
                opened = i
            for _, kind in self.hits(token):
                counts["quoted" if i - opened <= CONTEXT else kind] += 1
                counts["clustered"] += i - last <= CONTEXT and i - opened > CONTEXT
                last = i
            if token.rstrip(".,;:!?")[-1:] in CLOSING and (len(token) > 1 or opened < i):
                opened = -CONTEXT - 1
        plain = counts["words"] + counts["stems"] + counts["misspelled"]
        return [*(log1p(counts[f]) for f in FEATURES[:-1]), min(1.0, 10 * plain / len(tokens))]


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, rounds: int = 50) -> np.ndarray:
    """Weights, the constant last, by Newton's method with a ridge penalty."""
    x = np.hstack([x, np.ones((len(x), 1))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def learn_lexicon(labelled: DataFrame) -> tuple[list[str], list[str]]:
    """Words and stems typical of toxic texts, for ``labelled`` (text, toxic)."""
    texts = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = texts.get(1, 0), texts.get(0, 0)
    if not toxic or not clean:
        return [], []
    word = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("term")
    side = [F.sum((F.col("toxic") == label).cast("long")).alias(name) for label, name in ((1, "toxic"), (0, "clean"))]
    words = save(labelled.select(word, "toxic").where("length(term) >= 3").groupBy("term").agg(*side), "words")
    size = F.explode(F.array(*[F.lit(n) for n in STEM_LETTERS])).alias("size")
    stems = words.select("*", size).where("length(term) > size").groupBy(F.expr("substring(term, 1, size)").alias("term")).agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))

    def typical(terms: DataFrame, least: int) -> list[tuple[str, int]]:
        lift = (F.col("toxic") / toxic) / ((F.col("clean") + 0.5) / clean)
        rows = terms.where((F.col("toxic") >= least) & (lift >= MIN_LIFT)).orderBy(F.desc("toxic"), "term").limit(LEXICON // 2)
        return [(r.term, r.toxic) for r in rows.collect()]

    found = dict(typical(stems, 3 * MIN_TEXTS))
    shortest = [s for s in found if not any(s[:n] in found for n in range(STEM_LETTERS[0], len(s)))]
    return [w for w, _ in typical(words, MIN_TEXTS)], shortest


def usual_variants(labelled: DataFrame, terms: tuple[list[str], list[str]]) -> list[str]:
    """Words one edit from a term that occur in clean texts and aren't typical of toxic ones."""
    texts = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if not any(terms):
        return []

    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon = Lexicon(*terms)
        for text in batches:
            yield pa.array([lexicon.misspelled(x.as_py()) for x in text], pa.list_(pa.string()))

    variants = labelled.select("toxic", F.arrow_udf(read, "array<string>")(F.col("text").cast("string")).alias("found"))
    counts = variants.select("toxic", F.explode("found").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    lift = (F.col("toxic") / texts[1]) / ((F.col("clean") + 0.5) / texts[0])
    return [r.word for r in counts.where((F.col("clean") > 0) & (lift < MIN_LIFT)).collect()]


_lexicons: dict[str, Lexicon] = {}


def toxicity_features(docs: DataFrame, terms: tuple[list[str], ...]) -> DataFrame:
    """``docs`` with an array ``features`` of their texts."""
    key = uuid.uuid4().hex

    def read(text: pa.Array) -> pa.Array:
        if key not in _lexicons:  # once for each Python process
            _lexicons.clear()
            _lexicons[key] = Lexicon(*terms)
        return pa.array([_lexicons[key].features(x.as_py()) for x in text], pa.list_(pa.float64()))

    return docs.withColumn("features", F.arrow_udf(read, "array<double>")(F.col("text").cast("string")))


def score_toxicity(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> DataFrame:
    """(doc_id, score) for all ``docs``, learned from ``labels`` (doc_id, toxic)."""
    docs = docs.select("doc_id", "text")
    chosen = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int")).dropDuplicates(["doc_id"])
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled)
    sample = save(docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled")
    terms = learn_lexicon(sample)
    terms = (*terms, usual_variants(sample, terms))
    rows = toxicity_features(sample, terms).select("features", "toxic").collect()
    x, y = np.array([r[0] for r in rows], float).reshape(-1, len(FEATURES)), np.array([r[1] for r in rows], float)
    *weights, constant = fit_logistic(x, y).tolist() if len(rows) else [0.0] * (len(FEATURES) + 1)
    total = sum((F.col("features")[i] * w for i, w in enumerate(weights)), F.lit(constant))
    return toxicity_features(docs, terms).select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A fifth of the ids is held out: their labels aren't used."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(~held_out)
    scored = score_toxicity(read_documents(spark, folder, "doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
