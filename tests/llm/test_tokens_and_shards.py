"""Token encoding, packing, the token store and sharding."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ordino.llm import packing, sharding, token_store
from ordino.llm.tokens import Encoder, read_vocabulary


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_vocabulary())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoding_in_pieces_equals_encoding_whole(ids_of, prose):
    encode, rnd = Encoder(read_vocabulary()).encode, random.Random(1)
    texts = ["a  b", "  x", " ", "a \n b", " \n \n x  \n y", "don't  'll x", "a <|endoftext|> b<|endoftext|>", "\x1c a \x85 b  ", prose(20_000, 1) + "  end  "]
    texts += ["".join(rnd.choice(" \n\tab'.1é\xa0") for _ in range(rnd.randrange(1, 30))) for _ in range(3000)]
    assert all(np.frombuffer(encode(t), "<u4").tolist() == ids_of(t) for t in texts)


def test_packing_loses_no_token(spark, ids_of, prose, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_TOKENS", 9000)
    docs = [(i, prose(50 + 37 * i, i)) for i in range(60)] + [(70, None), (71, "")]
    pieces = packing.pack(spark.createDataFrame(docs, "doc_id long, text string").coalesce(2)).toPandas()
    for doc_id, text in docs:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == [*ids_of(text), packing.END_TOKEN]
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= packing.SEQUENCE_TOKENS
    assert pieces.length.sum() > 0.95 * packing.SEQUENCE_TOKENS * pieces.sequence_id.nunique()
    assert packing.pack(odd_docs).where("start = 0").count() == odd_docs.count()
    assert packing.pack(no_docs).count() == 0


def test_placing_balances_cost():
    placed = packing.place([1000] * 4 + [100] * 40, room=2048)
    cost = np.zeros(4)
    for _, _, length, to, _ in placed:
        cost[to] += length + length**2 / packing.QUADRATIC
    assert cost.max() < 1.1 * cost.min()
    assert packing.place([]) == []


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    rnd = np.random.default_rng(1)
    for n in (1, 7, 8, 1000):
        for top in (1, 200, 50_000, 1 << 32):
            ids = rnd.integers(0, top, n, np.uint32)
            assert token_store.from_planes(token_store.to_planes(ids, bits), n, bits).tolist() == ids.tolist()


@pytest.mark.parametrize("bits", [False, True])
def test_store_returns_what_was_written(spark, ids_of, prose, odd_docs, no_docs, out_dir, bits, monkeypatch):
    monkeypatch.setattr(token_store, "CHUNK_IDS", 500)
    docs = [(i, prose(30 + i, i)) for i in range(80)] + [(81, None), (80, "")]
    token_store.write_tokens(spark.createDataFrame(docs[::-1], "doc_id long, text string").repartition(3), out_dir + "/a", bits=bits)
    start = 0
    for row, (doc_id, text) in zip(token_store.read_tokens(spark, out_dir + "/a").orderBy("doc_id").collect(), sorted(docs, key=lambda d: d[0])):
        expected = [*ids_of(text), token_store.END_ID]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(expected))
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        start += len(expected)
    token_store.write_tokens(odd_docs, out_dir + "/b")
    assert token_store.read_tokens(spark, out_dir + "/b").count() == odd_docs.count()
    token_store.write_tokens(no_docs, out_dir + "/c")
    assert token_store.read_tokens(spark, out_dir + "/c").count() == 0


def test_growing_moves_slots_only_to_the_new_shard(spark, out_dir):
    rnd = random.Random(1)
    size = {slot: rnd.randrange(1, 1000) for slot in range(500)}
    first = sharding.assign_slots(size, 8)
    slot_map = sharding.SlotMap(spark, out_dir)
    slot_map.write(1, first)
    version = slot_map.rebalance(1, size, 9)
    grown = {r.slot: r.shard for r in slot_map.read(version).collect()}
    assert {r.slot: r.shard for r in slot_map.read(1).collect()} == first
    assert {grown[s] for s in size if grown[s] != first[s]} == {8}
    for shard_of, n in ((first, 8), (grown, 9)):
        load = [sum(size[s] for s in size if shard_of[s] == shard) for shard in range(n)]
        assert max(load) < 1.05 * min(load)
    shrunk = sharding.rebalance_slots(grown, size, 8)
    assert set(shrunk.values()) == set(range(8))


def test_shards_hold_every_row_once(spark, tmp_path, prose, odd_docs, no_docs):
    for name, docs in (("odd", odd_docs), ("none", no_docs)):
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        rows = sharding.shard_documents(spark, f"{tmp_path}/{name}", shards=3).toPandas()
        assert len(rows) == docs.count()
        for _, shard in rows.groupby("shard"):
            assert sorted(shard.slot) == list(range(len(shard)))
