"""Divergence of sources against plain counting."""

import random
import re
from collections import Counter, defaultdict

from ordino.llm import source_divergence
from ordino.llm.source_divergence import divergence, frequent_terms

DOCS = "doc_id long, lang string, source string, text string, item string, n long"


def make_docs(rnd):
    """Made-up texts with terms of every length, among them long ones that share their beginning."""
    stems = ["Ab", "abcdef", "abcdefg", "abcdefghijkl", "abcdefghijklmnop", "x" * 40 + "y", "x" * 40 + "z", "Zürich", "日本語テキスト", "don't", "a1b"]
    rows = []
    for i in range(90):
        words = rnd.choices(stems, weights=range(len(stems), 0, -1), k=rnd.randrange(12)) + [f"rare{i}"]
        rows.append((i, rnd.choice(["en", "de", None]), rnd.choice(["a", "b", "ä", None]), " ".join(words)))
    rows += [(90, "en", "a", None), (91, "xx", "only", ""), (91, "xx", "other", "1 2 3"), (5, "en", "a", "\n\t")]
    return [(*row, "clash", 1) for row in rows]


def expected(rows, least, top):
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for _, lang, source, text, *_ in rows:
        lowered = (text or "").translate({c: c + 32 for c in range(65, 91)})
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        documents[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    result = set()
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= least]
        sources = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return [1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept]

        whole = shares(sum(sources.values(), Counter()))
        for source, count in sources.items():
            own = shares(count)
            pairs = [(-sum(abs(a - b) for a, b in zip(own, shares(c))), s.encode()) for s, c in sources.items() if s != source]
            terms = [(q - p, t.encode()) for t, p, q in zip(kept, own, whole) if count[t] and p > q]
            for part, values in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(values, 1)}
    return result


def test_divergence_equals_plain_counting(spark):
    rows = make_docs(random.Random(3))
    found = divergence(spark.createDataFrame(rows, DOCS), min_documents=6, top_terms=3).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(rows, 6, 3)


def test_false_positives_of_the_bitmap_do_no_harm(spark, changed_in_tasks):
    rows = make_docs(random.Random(4))
    docs = spark.createDataFrame(rows, DOCS)
    before = set(frequent_terms(docs, 5).collect())
    changed_in_tasks(source_divergence, BITMAP_BITS=64, HELD_ITEMS=3)
    assert set(frequent_terms(docs, 5).collect()) == before and before


def test_no_documents(spark):
    assert divergence(spark.createDataFrame([], DOCS)).count() == 0
