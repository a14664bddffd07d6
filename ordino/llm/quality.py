"""Document quality by weak supervision.

Several simple rules look at each document and vote "clean", "junk" or abstain.
No rule decides alone: expectation-maximisation estimates from all documents how
often each rule votes which way on clean and on junk text, and every document
gets the posterior probability of being clean given its votes. Documents with
the same votes share a posterior, so the fit needs only the number of documents
per vote pattern, at most 3 ** (number of rules) rows.

Null or empty text has no words: all counts are 0 and the document fails the
length check.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordino.llm.common import free_name, read_documents, save

COUNTS = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_distinct_words", "n_repeated_neighbours", "n_shouted_words", "n_exclaimed_words", "n_closed_words",
]
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Where the fit starts: chance of a rule's junk vote on its own kind of junk, on other junk and on clean text.
OWN_VOTE, OTHER_VOTE, FALSE_VOTE = 0.9, 0.3, 0.01


def covered_by_repeats(ids: np.ndarray, n_ids: int, width: int = WINDOW) -> int:
    """Words lying in ``width``-word windows that occur at least twice."""
    n = len(ids) - width + 1
    if n < 2 or n_ids == len(ids):
        return 0
    key, span = ids[:n].astype(np.int64), n_ids
    for i in range(1, width):
        if span > (1 << 62) // n_ids:
            values, key = np.unique(key, return_inverse=True)
            span = len(values)
        key = key * n_ids + ids[i : i + n]
        span *= n_ids
    order = np.sort(key)
    repeated = order[1:][order[1:] == order[:-1]]
    if not len(repeated):
        return 0
    edges = np.zeros(len(ids) + 1, np.int64)
    starts = np.flatnonzero(np.isin(key, repeated))
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int((np.cumsum(edges) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one whole text."""
    text = text or ""
    data = text.encode()
    words = data.split()
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - (len(data) - len(data.translate(None, b" \t\n\r\x0b\x0c"))),
        len(data) - len(data.translate(None, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        covered_by_repeats(ids, len(number)),
        len(lines),
        len(number),
        int((ids[1:] == ids[:-1]).sum()),
        sum(map(bytes.isupper, words)),
        sum(w.endswith(b"!") for w in words) if b"!" in data else 0,
        sum(map(bytes.endswith, words, [(b".", b",", b";", b":", b"?", b"!")] * len(words))),
    )


def _count_texts(text: pa.Array) -> pa.Array:
    rows = [text_counts(x.as_py()) for x in text]
    columns = zip(*rows) if rows else [[]] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], COUNTS)


def count_text(text: Column) -> Column:
    """A struct of the counts in ``COUNTS``."""
    return F.arrow_udf(_count_texts, "struct<" + ",".join(f"{c}:long" for c in COUNTS) + ">")(text)


def _vote(share: Column, clean_to: float, junk_from: float) -> Column:
    """Clean up to one share, junk from another, no opinion between or without words."""
    return F.when(share >= junk_from, -1).when(share <= clean_to, 1).otherwise(0)


def rule_votes(counts: str) -> dict[str, Column]:
    """The rules over a struct column of counts: 1 clean, -1 junk, 0 abstains."""
    c = {name: F.col(f"`{counts}`.{name}") for name in COUNTS}
    words, lines = F.greatest(c["n_words"], F.lit(1)), F.greatest(c["n_lines"], F.lit(1))
    long_enough = c["n_words"] >= 50
    return {
        "symbols": _vote(c["n_symbols"] / words, 0.02, 0.1),
        "mostly_symbols": _vote(c["n_symbols"] / words, 0.2, 0.3),
        "shouting": _vote(c["n_shouted_words"] / words, 0.15, 0.5),
        "exclaiming": _vote(c["n_exclaimed_words"] / words, 0.05, 0.3),
        "repeated_lines": _vote(c["n_dup_lines"] / lines, 0.1, 0.5),
        "repeated_phrases": _vote(c["n_repeat_words"] / words, 0.1, 0.3),
        "stuttering": _vote(c["n_repeated_neighbours"] / words, 0.05, 0.2),
        "mostly_stuttering": _vote(c["n_repeated_neighbours"] / words, 0.2, 0.3),
        "word_length": F.when(c["n_words"] == 0, 0).otherwise(_vote(F.abs(c["word_chars"] / words - 6.5), 3.5, 8.5)),
        "unpunctuated": F.when(long_enough, _vote(1 - c["n_closed_words"] / words, 0.97, 0.999)).otherwise(0),
    }


def fit_votes(votes: np.ndarray, weight: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Posterior probability of "clean" for each vote pattern.

    Junk comes in kinds that share no symptoms, so besides the clean class there is
    one class of junk for each rule. All chances of a junk vote are estimated, those
    on clean text too. One odd trait alone could be a rare kind of junk as well as a
    clean text; what decides is how often junk as a whole shows further symptoms, so
    no class of junk has less than that average for the other rules. Given the class,
    votes are taken as independent, and a rule that abstains says nothing.
    """
    n_rules = votes.shape[1]
    kinds = np.arange(n_rules)
    others = ~np.eye(n_rules, dtype=bool)
    junk, good = (votes < 0).astype(float), (votes > 0).astype(float)  # pattern x rule
    start = np.full((n_rules + 1, n_rules), OTHER_VOTE)  # chance of a junk vote; the last class is clean
    start[kinds, kinds] = OWN_VOTE
    start[-1] = FALSE_VOTE
    chance = start
    prior = np.array([0.2 / n_rules] * n_rules + [0.8])
    clean = np.ones(len(votes))
    for _ in range(rounds):
        log = np.log(prior) + junk @ np.log(chance).T + good @ np.log(1 - chance).T
        share = np.exp(log - log.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        if np.abs(share[:, -1] - clean).max() < 1e-9:
            break
        clean = share[:, -1]
        mass = weight[:, None] * share
        prior = (mass.sum(axis=0) + 1) / (weight.sum() + n_rules + 1)
        found, seen = mass.T @ junk + start, mass.T @ (junk + good) + 1
        chance = found / seen
        average = found[:-1][others].sum() / seen[:-1][others].sum()
        chance[:-1][others] = np.maximum(chance[:-1][others], average)
    return clean


def assess(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> tuple[DataFrame, str]:
    """The ``keep`` columns of ``docs`` (all by default) and one more struct column,
    whose name is returned too: the counts, ``p_clean``, ``base_failed`` (too short
    or mostly repeated phrases) and ``kept``. These columns are written once under
    the checkpoint directory between counting and judging."""
    spark, name, code = docs.sparkSession, free_name(docs, "quality"), free_name(docs, "votes")
    keep = docs.columns if keep is None else keep
    counted = docs.select(*[F.col(f"`{c}`") for c in keep], count_text(F.col(f"`{text}`").cast("string")).alias(name))
    rules = rule_votes(name)
    place = sum(((vote + 1) * 3**i for i, vote in enumerate(rules.values())), F.lit(0))
    counted = save(counted.withColumn(code, place.cast("int")), "quality")
    patterns = counted.groupBy(code).count().collect()
    codes = np.array([r[0] for r in patterns], np.int64)
    votes = codes[:, None] // 3 ** np.arange(len(rules)) % 3 - 1
    clean = fit_votes(votes, np.array([r[1] for r in patterns], float)) if len(codes) else []
    posterior = spark.createDataFrame([(int(c), float(p)) for c, p in zip(codes, clean)], "pattern int, p_clean double")
    words, repeated = F.col(f"`{name}`.n_words"), F.col(f"`{name}`.n_repeat_words")
    failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * words)
    joined = counted.join(F.broadcast(posterior), counted[code] == posterior["pattern"], "left")
    judged = F.struct(F.col(f"`{name}`.*"), posterior["p_clean"], failed.alias("base_failed"),
                      (~failed & (posterior["p_clean"] >= 0.5)).alias("kept"))
    return joined.select(*[counted[f"`{c}`"] for c in keep], judged.alias(name)), name


def keep_clean(docs: DataFrame) -> DataFrame:
    """The documents judged clean, unchanged."""
    judged, name = assess(docs)
    return judged.where(F.col(f"`{name}`.kept")).select(*[F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, its probability of being
    clean, and whether it is kept."""
    judged, name = assess(read_documents(spark, folder, "doc_id", "text"), keep=["doc_id"])
    return judged.select("doc_id", f"{name}.*")
