"""Shards, sequences and exact search against brute force and round trips."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from accesslens.llm import packing, sharding, top_scores

DOCS = "doc_id long, text string, size string"


def test_shards_are_balanced_and_keep_equal_texts_together(spark):
    rng = random.Random(0)
    texts = ["x" * rng.randrange(200) + str(i) for i in range(3000)] + ["copy"] * 500 + [None, None, "", "é"]
    rows = [(i if i % 50 else None, t, "s") for i, t in enumerate(texts)]
    got = sharding.shard_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert len(got) == len(rows)
    total, slots = defaultdict(int), defaultdict(list)
    for r in got:
        total[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert set(total) == set(range(8)) and max(total.values()) - min(total.values()) < 2600
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    placed = {r.doc_id: r for r in got}
    assert len({placed[i].shard for i, t, _ in rows if t == "copy" and i is not None}) == 1
    assert sum(r["size"] for r in got) == sum(len((t or "").encode()) + 1 for t in texts)


def test_capacity_is_the_least_possible(spark):
    """Few groups, so that every way to cut them can be tried."""
    rng = random.Random(3)
    for _ in range(4):
        sizes = [rng.randrange(1, 30) for _ in range(9)]
        keys = sorted(rng.getrandbits(62) for _ in sizes)
        alone, last = sharding.balanced_ranges(spark.createDataFrame(list(zip(keys, sizes)), "key long, size long"), 3)
        best = min(max(sum(sizes[:a]), sum(sizes[a:b]), sum(sizes[b:])) for a in range(10) for b in range(a, 10))
        shards = defaultdict(int)
        for k, n in zip(keys, sizes):
            shards[k if k in alone else sum(k > x for x in last)] += n
        assert max(shards.values()) == best and not alone


def test_a_text_larger_than_an_even_share_is_alone(spark):
    rows = [(i, "hot" * 50, "") for i in range(300)] + [(300 + i, f"text {i}", "") for i in range(700)]
    got = sharding.shard_documents(spark.createDataFrame(rows, DOCS), 4).collect()
    shards = defaultdict(set)
    for r in got:
        shards[r.shard].add(r.doc_id < 300)
    assert len(shards) == 4 and sorted(map(len, shards.values())) == [1] * 4
    assert sharding.shard_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_packed_pieces_give_the_documents_back(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = [None, "", "Don't  STOP!!! a\x1cb İ' Σ", "<|endoftext|>x", "été, 12 ½", "lorem ipsum dolor " * 4000, *[f"text {i} " * (i % 40) for i in range(300)]]
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], DOCS)
    got = packing.pack_pieces(packing.token_pieces(docs, path, 2, 512), 512).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces[r.doc_id][r.start] = ids
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, t in enumerate(texts):
        assert sum((pieces[i][k] for k in sorted(pieces[i])), []) == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    assert sum(r.length for r in got) > 0.9 * 512 * len(sequences)
    assert packing.pack_pieces(packing.token_pieces(docs.limit(0), path, 2)).count() == 0


def test_top_scores_match_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = np.round(rng.normal(size=(300, 12)), 1)
    vectors[50:90] = vectors[50]  # ties
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, ""), (1010, [float("nan")] * 12, ""), (1020, [None] * 12, ""), (None, [1.0] * 12, ""), (1030, [2.0, 1.0], "")]
    table = spark.createDataFrame([*rows, rows[0], *odd], "vec_id long, embedding array<double>, score string")
    got = top_scores.top_scores(table, F.col("vec_id") % 10 == 0, k=7).orderBy("query_id", "rank").collect()
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v, _ in [*rows, odd[-1]]}
    wanted = []
    for q in [i for i in whole if i % 10 == 0]:
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:7]
        wanted += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert [tuple(r) for r in got] == wanted


def test_top_scores_of_few_and_large_vectors(spark):
    table = spark.createDataFrame([(0, [2.0**20, 1.0]), (1, [2.0**20, 3.0]), (2, [])], "vec_id long, embedding array<double>")
    got = top_scores.top_scores(table, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2**60 + 3 * 2**20), (0, 2, 2, 0)]
    assert top_scores.top_scores(table.limit(0), F.lit(True)).count() == 0


def test_few_entries_are_scored_in_full_and_none_of_the_best_is_missed():
    rng = np.random.default_rng(1)
    vectors = np.floor(1024 * rng.normal(size=(4000, 64)))
    queries, scores = vectors[:50], vectors[:50] @ vectors.T
    gathered = top_scores.gather_best(queries, vectors, None, 10)
    assert gathered.sum() <= 50 * 2 * 11
    cutoffs = np.sort(np.where(gathered, scores, -np.inf), axis=1)[:, -10]
    collected = top_scores.collect_sufficient(queries, vectors, cutoffs, 10)
    assert collected.mean() < 0.125 and collected[scores >= cutoffs[:, None]].all()
