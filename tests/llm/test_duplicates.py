"""Near duplicates and repeated passages, against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordino.llm import near_duplicates, repeated_passages


def _groups(docs):
    sets = {}
    for i, text in docs:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("block", [500, 4])
def test_groups_match_all_pairs(spark, prose, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rnd, docs = random.Random(6), []
    for base in range(6):  # chains and clouds of copies with growing edits
        words = prose(120, base).split()
        for _ in range(25):
            copy = words[:]
            for _ in range(rnd.randrange(5)):
                copy[rnd.randrange(len(copy))] = "changed"
            docs.append(" ".join(copy))
            words = copy if base % 2 else words
    docs += [None, "", " ", "one two", "ONE two", "two one", prose(80, 50), prose(80, 50)]
    rnd.shuffle(docs)
    docs = list(enumerate(docs))
    found = near_duplicates.duplicate_groups(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == _groups(docs)


def test_deduplication_keeps_columns_and_rows_without_id(odd_docs, no_docs):
    kept = near_duplicates.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["1", "2", "3", "4", "5", "7", "9", "None"])
    assert near_duplicates.duplicate_groups(no_docs).count() == 0


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 105), (105, 103), (7, 7)]
    found = near_duplicates.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {i: 0 for i in range(1, 41)} | {105: 100, 103: 100}


def _repeats(docs, size):
    seen, removed = set(), {}
    for i, text in sorted(docs):
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for k in range(len(data) - size + 1):
            string = data[k : k + size]
            covered[k : k + size] |= string in seen
            seen.add(string)
        removed[i] = np.frombuffer(data, np.uint8)[~covered].tobytes(), int(covered.sum())
    return removed


@pytest.mark.parametrize("piece", [1 << 21, 150])
def test_removed_bytes_match_brute_force(spark, monkeypatch, piece):
    monkeypatch.setattr(repeated_passages, "PIECE", piece)
    rnd = random.Random(3)
    parts = ["".join(rnd.choice("ab") for _ in range(rnd.randrange(50, 400))) for _ in range(12)]
    docs = [(i, "".join(rnd.choice(parts)[: rnd.randrange(400)] for _ in range(rnd.randrange(5))) + rnd.choice(["", "x" * 300, " inwhorst" * 12, "é" * 90, "xyz é" * 70]))
            for i in range(120)] + [(999, None), (1000, ""), (1001, "a" * 99), (1002, "a" * 100), (1003, "a" * 101)]
    found = repeated_passages.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed) for r in found} == _repeats(docs, repeated_passages.MATCH)


def test_repeats_of_odd_and_no_rows(odd_docs, no_docs):
    assert repeated_passages.remove_repeats(no_docs).count() == 0
    rows = repeated_passages.remove_repeats(odd_docs.where("doc_id <> 6")).collect()
    assert len(rows) == 7 and repeated_passages.remove_repeats(odd_docs).where(F.col("doc_id").isNull()).first().n_removed == 0
