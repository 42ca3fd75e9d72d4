"""Resampling, packing and the conversation tree against brute-force versions.

All texts and chats are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxilens.llm import conversation_trie, sequence_packing, target_resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sentence(rng: random.Random, count: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(7)
    rows = [(k, sentence(rng, rng.randint(1, 60)) + rng.choice([".", " 24x7", " ÉTÉ's", "\n"])) for k in range(1500)]
    odd = [None, "", " \n", "a" * 5000 + " b", "é ñ, ß é ́x \U0001f600 日本語", "<|endoftext|> a<|endoftext|>b 'Tis ''s !'s", sentence(rng, 9000)]
    return rows + [(2000 + k, t) for k, t in enumerate(odd)] + [rows[3], rows[3], (None, sentence(rng, 40))]


def test_resampling_equals_brute_force(spark, texts):
    rng = random.Random(8)
    target = [sentence(rng, 30) for _ in range(20)] + [None, ""]
    columns, buckets, seed = "doc_id long, text string", 997, 5

    def features(text):
        found = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        return [" ".join(found[k:k + n]) for n in (1, 2) for k in range(len(found) - n + 1)], len(found)

    def counts(all_texts):
        return Counter(zlib.crc32(f.encode()) % buckets for t in all_texts for f in features(t)[0])

    t, s = counts(target), counts(x for _, x in texts)
    gain = [math.floor(1000 * math.log((t[b] + 1.0) * (s.total() + buckets) / ((s[b] + 1.0) * (t.total() + buckets)))) for b in range(buckets)]
    want = []
    for key, text in texts:
        found, n_words = features(text)
        weight = sum(gain[zlib.crc32(f.encode()) % buckets] for f in found) // max(len(found), 1)
        drawn = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        score = None if key is None else weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
        want.append([key, len(found), weight, score, n_words])
    able = sorted((-x[3], x[0]) for x in want if x[0] is not None and x[4] >= 20)
    chosen = able[:len(able) * 30 // 100]

    documents = spark.createDataFrame(texts, columns).repartition(7).withColumn("rank", F.lit("clash"))
    got = target_resampling.resample(documents, spark.createDataFrame([(x,) for x in target], "text string"),
                                     percent=30, max_words=2, buckets=buckets, seed=seed).collect()
    assert sorted(map(str, [x[:4] for x in want])) == sorted(str(list(r[:4])) for r in got)
    assert [(-r["score"], r["doc_id"]) for r in sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])] == chosen
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, len(chosen) + 1))


def test_resampling_of_nothing(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert target_resampling.resample(nothing, nothing).count() == 0
    short = spark.createDataFrame([(1, "few words"), (2, None)], "doc_id long, text string")
    assert [r["rank"] for r in target_resampling.resample(short, nothing).collect()] == [None, None]


def test_cutoff_key_with_many_ties(spark):
    rng = random.Random(3)
    keys = [(rng.choice([-5, 0, 7]), rng.randint(0, 400)) for _ in range(5000)]
    frame = spark.createDataFrame(keys, "a long, b long").repartition(6)
    for place in (1, 1700, 2500, 5000):
        assert target_resampling.cutoff_key(frame, place) == sorted(keys)[place - 1]


def test_packing_keeps_every_token_once_without_padding(spark, texts, monkeypatch):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, size = Tokenizer.from_file(path), 256
    unique = [(k, t) for k, t in dict(texts[:-3]).items()]
    monkeypatch.setattr(sequence_packing, "MERGED_TASKS", 3)  # several rounds of merging
    documents = spark.createDataFrame(unique, "doc_id long, text string").repartition(7).withColumn("start", F.lit("clash"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in sequence_packing.pack_documents(documents, path, size).collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"]
        pieces[r["doc_id"]].append((r["start"], ids, r["doc_tokens"]))
        sequences[r["sequence_id"]].append((r["offset"], len(ids)))
    for key, text in unique:
        want = encoder.encode(text or "", add_special_tokens=False).ids + [1]
        own = sorted(pieces.pop(key))
        assert [i for _, ids, _ in own for i in ids] == want, key
        assert [s for s, _, _ in own] == np.cumsum([0, *(len(i) for _, i, _ in own)])[:-1].tolist()
        assert {n for _, _, n in own} == {len(want)}
    assert not pieces
    sizes = []
    for placed in sequences.values():
        placed.sort()
        assert [at for at, _ in placed] == np.cumsum([0, *(n for _, n in placed)])[:-1].tolist()
        sizes.append(sum(n for _, n in placed))
    short = [n for n in sizes if n != size]
    assert len(short) <= 8 and all(n & n - 1 == 0 and n < size for n in short)


def test_packing_of_nothing_and_of_repeated_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert sequence_packing.pack_documents(nothing, path).count() == 0
    rows = spark.createDataFrame([(None, None), (None, None), (3, "a"), (3, "a")], "doc_id long, text string")
    assert sum(r["length"] for r in sequence_packing.pack_documents(rows, path).collect()) == 6
    assert sum(r["length"] for r in sequence_packing.pack_documents(rows, path, end_id=None).collect()) == 2


def brute_trie(chats: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for key, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(key)
    out = []
    for node, own in members.items():
        below = [x for x in members if x[:len(node)] == node]
        leaves = [x for x in below if not any(len(y) == len(x) + 1 and y[:-1] == x for y in below)]
        ends = sorted(k for k in own if len(chats[k]) == len(node))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                    sum(len(x) == len(node) + 1 for x in below), len(leaves), sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_trie_equals_brute_force(spark, batch_rows):
    rng = random.Random(batch_rows)
    chats = {k * 3: [(rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "bé", "long text"])) for _ in range(rng.randint(0, 4))] for k in range(300)}
    chats |= {5000 + k: [("user", "same")] * 3 for k in range(80)}
    chats |= {7000: [("user", "x")] * 60}
    rows = [(k, None if n == 0 else n, role or None, text or None, 1) for k, turns in chats.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1)], "conv_id long, turn int, role string, text string, depth int").repartition(5)
    ids = spark.createDataFrame([(k,) for k in chats], "conv_id long")
    settings = {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows, "spark.sql.adaptive.coalescePartitions.enabled": False}  # many blocks
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        got = [tuple(r) for r in conversation_trie.prefix_trie(turns, ids).collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(got, key=str) == brute_trie(chats)


def test_trie_of_nothing(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie.prefix_trie(nothing).count() == 0
