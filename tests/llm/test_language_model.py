"""The language model against its formula written out, and on held-out text."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from ordino.llm import language_model
from ordino.llm.hash_arrays import HashArrays, write_array
from ordino.llm.language_model import fit, score

DOCS = "doc_id long, text string, score string"


def make_texts(rnd, n):
    """Made-up sentences in which the next word depends on the last."""
    follow = {w: rnd.choices("abcdefghij", k=3) for w in "abcdefghij"}
    texts = []
    for _ in range(n):
        words = [rnd.choice("abcdefghij")]
        while rnd.random() < 0.95:
            words.append(rnd.choice(follow.get(words[-1], "a")) if rnd.random() < 0.9 else f"w{rnd.randrange(60)}")
        texts.append(" ".join(words))
    return texts


class Formula:
    """Interpolated modified Kneser-Ney probabilities from plain dictionaries."""

    def __init__(self, texts):
        tokens = [self.tokens(t) for t in texts]
        self.words = Counter(w for t in tokens for w in t)
        self.pairs = Counter(p for t in tokens for p in zip([None, *t], t))
        self.before = Counter(w for _, w in self.pairs)
        self.after = defaultdict(list)
        for (v, _), n in self.pairs.items():
            self.after[v].append(n)
        self.less = self.discounts(self.pairs.values())
        self.less_before = self.discounts(self.before.values())

    @staticmethod
    def tokens(text):
        return [*(text or "").encode().lower().split(), b""]

    @staticmethod
    def discounts(counts):
        n = Counter(counts)
        if min(n[1], n[2], n[3]) > 0:
            y = n[1] / (n[1] + 2 * n[2])
            found = [0, 1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]]
            if min(found[1:]) > 0:
                return lambda c: found[min(c, 3)]
        return lambda c: [0, 0.5, 1.0, 1.5][min(c, 3)]

    def alone(self, w):
        if not self.pairs:
            return 1.0
        spread = sum(map(self.less_before, self.before.values())) / (len(self.words) + 1)
        return (self.before[w] - self.less_before(self.before[w]) + spread) / len(self.pairs)

    def probability(self, v, w):
        total = sum(self.after.get(v, []))
        if not total:
            return self.alone(w)
        n = self.pairs[v, w]
        return (n - self.less(n) + sum(map(self.less, self.after[v])) * self.alone(w)) / total


def check(spark, train, test):
    formula = Formula(train)
    model = fit(spark.createDataFrame([(i, t, "x") for i, t in enumerate(train)], DOCS).repartition(3))
    rows = {r.doc_id: r for r in score(spark.createDataFrame([(i, t, "x") for i, t in enumerate(test)], DOCS), model).collect()}
    assert len(rows) == len(test)
    n, v = sum(formula.words.values()), len(formula.words)
    for i, text in enumerate(test):
        tokens, row = formula.tokens(text), rows[i]
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(w in formula.words for w in tokens))
        assert row.base_score == pytest.approx(sum(math.log10((formula.words[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens), abs=1e-9)
        assert row.score == pytest.approx(sum(math.log10(formula.probability(a, b)) for a, b in zip([None, *tokens], tokens)), rel=1e-5, abs=1e-9)
    return formula, rows


def test_scores_equal_the_formula_and_beat_single_words(spark):
    texts = make_texts(random.Random(1), 400)
    test = [*texts[300:], None, "", " \n\t", "never seen words", "É é É", "A " * 3000]
    formula, rows = check(spark, [*texts[:300], None, ""], test)
    assert sum(formula.probability(b"a", w) for w in [*formula.words, b"?"]) == pytest.approx(1)
    assert sum(rows[i].score for i in range(100)) > 0.8 * sum(rows[i].base_score for i in range(100))


def test_many_small_parts(spark, changed_in_tasks):
    changed_in_tasks(language_model, HELD_WORDS=5, HELD_PAIRS=20, BLOCK_WORDS=30, CACHED_WORDS=4, PART_TOKENS=50, PART_WORDS=7)
    texts = make_texts(random.Random(2), 40)
    check(spark, texts[:30], texts[30:])


def test_no_training_text(spark):
    check(spark, [], ["one word", None])


def test_hash_arrays_find_keys_across_parts(tmp_path):
    keys = np.array([-9, -2, 0, 5, 7, 8])
    parts = [{"n": len(k), "first_key": int(k[0]) if len(k) else None, "base": {}, "key": write_array(f"file:{tmp_path}", k), "double": write_array(str(tmp_path), 2 * k)}
             for k in (keys[:2], keys[2:2], keys[2:3], keys[3:])]
    arrays = HashArrays(parts, {"key": "i8", "double": "i8"})
    wanted = np.arange(-12, 12)
    found = arrays.find(wanted)
    assert found.tolist() == [keys.tolist().index(k) if k in keys else -1 for k in wanted]
    assert arrays.take("double", np.arange(6)).tolist() == (2 * keys).tolist()
