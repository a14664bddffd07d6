"""Secrets in text.

Three patterns find the usual forms: assignments to names such as ``password`` or
``token``, cloud access keys, and long hexadecimal strings. A battery of randomness
tests adds strings that no pattern names. Each long token is tested, in the
alphabet of its likely encoding, for equal use of all characters (chi-squared), for
runs above and below the middle, and for correlation between neighbours; its
score is the smallest of the three p-values.

Short strings pass such tests by chance, and ordinary words can look even. So
each token is paired with a decoy, an equally long stretch of the letters around it
(tokens without enough text around them aren't counted). For each encoding and length class, counted over all documents, the lowest score
limit is taken at which decoys pass at most ``FALSE_SHARE`` times as often as
tokens. Where there is none, nothing of that class is reported.

Null or empty text has no secrets.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordino.llm.common import free_name, read_documents, save

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGNED_WORDS = ("passw", "secret", "token", "key")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
NO_LETTER = re.compile(r"[^A-Za-z]+")
KINDS = ["assign", "access", "hex", "random"]

LOWEST_SCORE = 0.001
SCORE_STEPS = 12  # limits LOWEST_SCORE * 2 ** step
FALSE_SHARE = 0.05
NO_DECOY = -2

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = {
    "hex": (re.compile(r"(?=.*[0-9])(?=.*[a-f])[0-9a-f]+|(?=.*[0-9])(?=.*[A-F])[0-9A-F]+"), DIGITS + "abcdef"),
    "base32": (re.compile(r"(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+"), UPPER + "234567"),
    "letters": (re.compile(r"[A-Za-z]+"), LOWER),
    "alphanumeric": (re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9]+"), DIGITS + UPPER + LOWER),
    "base64": (re.compile(r"(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z]).+"), DIGITS + UPPER + LOWER + "+/-_"),
}


def infer_encoding(token: str) -> str | None:
    """The narrowest encoding that ``token`` fits; none for digits or separators alone."""
    return next((name for name, (form, _) in ENCODINGS.items() if form.fullmatch(token)), None)


@lru_cache(4096)
def _even_share(squares: int, length: int, letters: int) -> float:
    """P(chi-squared >= observed) for a sum of squared letter counts, by the
    Wilson-Hilferty approximation with the statistic's exact variance."""
    free = letters - 1
    value = squares * letters / length - length
    spread = math.sqrt(2 * free * (length - 1) / length)
    scaled = free + (value - free) * math.sqrt(2 * free) / spread
    z = ((max(scaled, 0) / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free))
    return 0.5 * math.erfc(z / math.sqrt(2))


def randomness(token: str, encoding: str) -> float:
    """Smallest p-value of the three tests for ``token`` in the alphabet of ``encoding``."""
    alphabet = ENCODINGS[encoding][1]
    folded = token.lower() if encoding in ("hex", "letters") else token.upper() if encoding == "base32" else token
    place = np.array([alphabet.find(c) for c in folded.rstrip("=")])
    n = len(place)
    if n < 2 or (place < 0).any():
        return 0.0
    even = _even_share(int((np.bincount(place) ** 2).sum()), n, len(alphabet))
    high = place >= len(alphabet) // 2
    a, b = int(high.sum()), int(n - high.sum())
    if not a or not b:
        return 0.0
    runs, expected = 1 + int((high[1:] != high[:-1]).sum()), 1 + 2 * a * b / n
    spread = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    p_runs = math.erfc(max(abs(runs - expected) - 0.5, 0) / spread / math.sqrt(2))
    centred = place - place.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / max((centred**2).sum(), 1e-9))
    p_serial = math.erfc(abs(serial + 1 / n) * math.sqrt(n) / math.sqrt(2))
    return min(even, p_runs, p_serial)


def score_step(score: float) -> int:
    """The highest limit that ``score`` reaches; -1 for none."""
    return min(SCORE_STEPS - 1, int(math.log2(score / LOWEST_SCORE) // 1)) if score >= LOWEST_SCORE else -1


def length_class(n: int) -> int:
    """Lengths in classes a quarter apart."""
    return int(math.log(n, 1.25))


def find_candidates(text: str | None) -> list[tuple[str, int, int, str | None, int, int, int]]:
    """(kind, start, end, encoding, length class, score step, decoy's score step);
    the last four only tell for kind "random"."""
    if not text:
        return []
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGNED_WORDS):
        found += [("assign", *m.span(), None, 0, 0, 0) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), None, 0, 0, 0) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span(), None, 0, 0, 0) for m in HEX.finditer(text)]
    named = [(start, end) for _, start, end, *_ in found]
    for m in TOKEN.finditer(text):
        token, (start, end) = m[0], m.span()
        encoding = infer_encoding(token)
        if not encoding or any(start < e and s < end for s, e in named):
            continue
        size, reach = len(token), 2 * len(token) + 50
        near = NO_LETTER.sub("", text[max(0, start - reach) : start])[-size:] + NO_LETTER.sub("", text[end : end + reach])
        found.append(("random", start, end, encoding, length_class(size), score_step(randomness(token, encoding)),
                      score_step(randomness(near[:size], encoding)) if len(near) >= size else NO_DECOY))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


SPAN = "struct<kind:string,start:int,end:int,encoding:string,length_class:int,step:int,decoy_step:int>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("encoding", pa.string()),
                   ("length_class", pa.int32()), ("step", pa.int32()), ("decoy_step", pa.int32())])


def _candidates(text: pa.Array) -> pa.Array:
    names = [f.name for f in _SPAN]
    return pa.array([[dict(zip(names, s)) for s in find_candidates(x.as_py())] for x in text], pa.list_(_SPAN))


def score_limits(counted: list[tuple[str, int, int, int, int]]) -> dict[tuple[str, int], int]:
    """For rows (encoding, length class, step, tokens, decoys): the lowest step of each
    class from which decoys pass at most FALSE_SHARE times as often as tokens."""
    passed: dict[tuple[str, int], np.ndarray] = {}
    for encoding, size, step, tokens, decoys in counted:
        if step >= 0:
            passed.setdefault((encoding, size), np.zeros((2, SCORE_STEPS)))[:, : step + 1] += [[tokens], [decoys]]
    limits = {}
    for key, (tokens, decoys) in passed.items():
        good = np.flatnonzero((tokens > 0) & (decoys <= FALSE_SHARE * tokens))
        if len(good):
            limits[key] = int(good[0])
    return limits


def find_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> tuple[DataFrame, str]:
    """The ``keep`` columns of ``docs`` (all by default) and an array of (kind, start, end) in
    order of start, in characters, whose name is returned too. These columns are
    written once under the checkpoint directory between testing and choosing."""
    keep, name = docs.columns if keep is None else keep, free_name(docs, "secrets")
    find = F.arrow_udf(_candidates, f"array<{SPAN}>")
    tested = save(docs.select(*[F.col(f"`{c}`") for c in keep], find(F.col(f"`{text}`").cast("string")).alias(name)), "secrets")
    tokens = tested.select(F.explode(name).alias("s")).where("s.kind = 'random'")
    steps = tokens.where(F.col("s.decoy_step") != NO_DECOY).select("s.encoding", "s.length_class", F.explode(F.array(
        F.struct(F.col("s.step").alias("step"), F.lit(1).alias("token"), F.lit(0).alias("decoy")),
        F.struct(F.col("s.decoy_step").alias("step"), F.lit(0).alias("token"), F.lit(1).alias("decoy")))).alias("t"))
    counted = steps.groupBy("encoding", "length_class", "t.step").agg(F.sum("t.token"), F.sum("t.decoy")).collect()
    limits = score_limits([tuple(r) for r in counted])
    limit_of = F.create_map(*[F.lit(x) for (encoding, size), step in limits.items() for x in (f"{encoding} {size}", step)]) if limits else None

    def reported(span: Column) -> Column:
        passes = F.lit(False) if limit_of is None else F.coalesce(
            span["step"] >= F.element_at(limit_of, F.concat_ws(" ", span["encoding"], span["length_class"])), F.lit(False))
        return (span["kind"] != "random") | passes

    spans = F.transform(F.filter(F.col(f"`{name}`"), reported), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return tested.select(*[F.col(f"`{c}`") for c in keep], spans.alias(name)), name


def hide(text: str | None, spans: list[dict] | None, mark: str) -> str | None:
    """``text`` with each stretch of overlapping or touching spans replaced by ``mark``."""
    if not spans:
        return text
    parts, at = [], -1
    for span in spans:
        if span["start"] > at:
            parts += [text[max(at, 0) : span["start"]], mark]
        at = max(at, span["end"])
    return "".join(parts) + text[at:]


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """All documents, with each secret in ``text`` replaced by ``mark``; texts without
    secrets stay as they are. A column ``n_chars`` follows the new text."""
    found, name = find_secrets(docs)

    def hide_all(text: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([hide(x.as_py(), s.as_py(), mark) for x, s in zip(text, spans)], pa.string())

    changed = {"text": F.arrow_udf(hide_all, "string")(F.col("text").cast("string"), F.col(f"`{name}`"))}
    hidden = found.select(*[changed.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns], (F.size(name) > 0).alias(name))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        hidden = hidden.withColumn("n_chars", F.when(F.col(f"`{name}`"), length).otherwise(F.col("n_chars")))
    return hidden.drop(name)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a checksum of the patterns' spans
    and all spans as ``kind:start:end``."""
    found, name = find_secrets(read_documents(spark, folder, "doc_id", "text"), keep=["doc_id"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter(name, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter(name, lambda s: s["kind"] != "random")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col(name)).alias("spans"))
