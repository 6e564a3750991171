"""Sharding and packing."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lensfold.llm.jobs import tokenizer_file
from lensfold.llm.packing import encoder, fullest, pack_documents, packing_plan
from lensfold.llm.sharding import add_shard, assign_shards, even_tree, shard_of


def test_rows_move_only_into_a_new_shard(spark):
    tree = even_tree(8)
    keys = spark.range(20_000).select(shard_of(F.col("id"), tree).alias("a"), shard_of(F.col("id"), add_shard(tree, 8)).alias("b"))
    moves = {(r["a"], r["b"]): r["count"] for r in keys.groupBy("a", "b").count().collect()}
    assert all(b in (a, 8) for a, b in moves)
    assert 1800 < sum(n for (_, b), n in moves.items() if b == 8) < 2700


def test_weights_set_shares_and_confine_movement(spark):
    tree = {"east": {"r1": {0: 1, 1: 3}, "r2": {2: 2}}, "west": {"r3": {3: 2, 4: 0}}}
    shifted = {"east": {"r1": {0: 3, 1: 1}, "r2": {2: 2}}, "west": tree["west"]}
    keys = spark.range(20_000).select(shard_of(F.col("id"), tree).alias("a"), shard_of(F.col("id"), shifted).alias("b"))
    rows = keys.collect()
    share = Counter(r["a"] for r in rows)
    assert 4 not in share and share[1] / 20_000 == pytest.approx(3 / 8, abs=0.02)
    assert {(r["a"], r["b"]) for r in rows if r["a"] != r["b"]} <= {(0, 1), (1, 0)}
    with pytest.raises(ValueError):
        shard_of(F.col("id"), {"r": {"k": {0: 0}}})


def test_slots_are_gapless(spark):
    rows = [(i, "é" * (i % 7)) for i in range(500)] + [(3, "x"), (3, "x"), (None, None)]
    found = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), even_tree(3)).collect()
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert len(found) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {(r["size"], r["text_crc32"]) for r in found if r["doc_id"] is None} == {(1, 0)}
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string"), even_tree(3)).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 4), min_size=1, max_size=6))
def test_fullest_combination(counts):
    longest, sums = max(counts), {0}
    for length, n in counts.items():
        sums = {s + k * length for s in sums for k in range(n - (length == longest) + 1)}
    chosen = Counter(fullest(Counter(counts), 30))
    assert all(n <= counts[k] for k, n in chosen.items()) and longest in chosen
    assert sum(k * n for k, n in chosen.items()) == longest + max(s for s in sums if s + longest <= 30)


def test_plan_places_every_piece_once():
    rng = random.Random(4)
    counts = Counter(rng.choice([rng.randrange(1, 400), rng.randrange(1, 4097)]) for _ in range(5000))
    plan = packing_plan(counts)
    placed, used = Counter(), defaultdict(int)
    firsts = plan.groupby("length")["first"].shift(-1)
    for row, after in zip(plan.itertuples(), firsts):
        n = int((counts[row.length] if np.isnan(after) else after) - row.first)
        placed[row.length] += n
        for k in range(n):
            used[row.sequence + k // row.uses] += row.length
    assert placed == counts and max(used.values()) <= 4096
    assert len(used) <= -(-sum(k * n for k, n in counts.items()) // 4096) * 1.01 + 1


@settings(max_examples=150, deadline=None)
@given(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("aB c.,'s\n\t<|>ÉéΣİ́\x1c\x85")), max_size=60))
def test_encoder_matches_the_tokenizer(text):
    expected = Tokenizer.from_file(tokenizer_file()).encode(text, add_special_tokens=False).ids if text else []
    assert np.frombuffer(encoder(tokenizer_file()).encode(text), "<u4").tolist() == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_documents(spark, name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    rows = [(i, "Some words, here. " * (i * 7 % 50)) for i in range(60)] + [(100, None), (101, "long text " * 3000), (102, "a"), (102, "a")]
    found = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file(name), 512).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in dict(rows).items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        cut = [ids[at : at + 512] for at in range(0, len(ids), 512)]
        expected = [(k, 512 * k, len(c), zlib.crc32(c.tobytes())) for k, c in enumerate(cut)]
        assert sorted(pieces[doc_id]) == sorted(expected * (2 if doc_id == 102 else 1))
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(own[-1]) <= 512
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file(name)).count() == 0
    assert os.path.basename(tokenizer_file(name)) == name
