"""SimHash groups, vector links and passage removal against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from accesslens.llm import embedding_codes, line_windows, simhash

DOCS = "doc_id long, text string, item string, first int"


def _groups(n, linked):
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    return label


def _simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(4)
    base = [f"w{rng.randrange(900)}" for _ in range(400)]
    texts = [None, "", " \t\n", "One", "one", "Ünder ünder\x0bx", "É a b", "é a b", "word " * 70_000]
    for _ in range(40):  # near copies, a few words changed
        near = list(base)
        near[rng.randrange(400)] = "other"
        texts.append(" ".join(near))
    texts += [texts[-1]] * 3
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)]
    got = simhash.near_duplicates(spark.createDataFrame([*rows, rows[0], (None, "One", None, None)], DOCS)).collect()
    marks = [_simhash(t) for t in texts]
    wanted = _groups(len(texts), lambda i, j: (marks[i] ^ marks[j]).bit_count() <= 3)
    assert len(got) == len(texts) + 2
    assert all(r.item & (1 << 64) - 1 == marks[r.doc_id] and r.component_id == wanted[r.doc_id] for r in got if r.doc_id is not None)
    assert [r.component_id for r in got if r.doc_id is None] == [3]


def test_every_pair_within_three_bits_is_found(spark):
    rng = random.Random(1)
    items = {rng.getrandbits(64) for _ in range(60)}
    for x in list(items):
        for _ in range(4):
            items.add(x ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 5))}))
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    got = simhash.close_pairs(spark.createDataFrame([(signed(x),) for x in items], "item long")).collect()
    wanted = {frozenset((signed(a), signed(b))) for a in items for b in items if 0 < (a ^ b).bit_count() <= 3}
    assert {frozenset((r.a, r.b)) for r in got} == wanted


@pytest.fixture
def broadcasts(spark):
    """Spark's own limit for broadcasts, below which a table goes to every task by way of the driver."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "10MB")
    yield
    spark.conf.set(name, before)


def test_probes_of_fingerprints_are_never_broadcast(spark, broadcasts, capsys):
    simhash.close_pairs(spark.range(1000).withColumnRenamed("id", "item")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_document_of_each_group_stays(spark):
    rows = [(5, "a b c d", "p", 1), (2, "A b c d", "q", 2), (2, "A b c d", "q", 2), (9, "quite another text", "r", 3), (None, "no id here", None, None)]
    got = simhash.one_of_each_group(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(tuple, got), key=str) == [(2, "A b c d", "q", 2), (9, "quite another text", "r", 3), (None, "no id here", None, None)]
    assert simhash.one_of_each_group(spark.createDataFrame([], DOCS)).count() == 0


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 48))
    near = [c + rng.normal(size=48) * 0.12 for c in centres for _ in range(5)]
    vectors = [*map(list, centres), *map(list, near), *[list(3 * centres[0])] * 2]
    unusable = [None, [], [0.0] * 48, [float("nan")] * 48, [float("inf")] + [0.0] * 47, [None] + [1.0] * 47]
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 1) for i, v in enumerate([*vectors, *unusable])]
    got = {r.vec_id: r for r in embedding_codes.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    label = _groups(len(vectors), lambda i, j: close[i, j])
    found, wanted = sum(got[i].n_links for i in range(len(vectors))), close.sum() - len(vectors)
    assert 0.95 * wanted <= found <= wanted
    assert sum(got[i].component_id == label[i] for i in range(len(vectors))) >= 0.95 * len(vectors)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())
    assert all((got[i].n_links, got[i].component_id) == (0, i) for i in range(len(vectors), len(rows)))


def test_links_just_above_the_threshold_are_found(spark):
    rng = np.random.default_rng(4)
    a, b = rng.normal(size=(2, 2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(1, keepdims=True) * a
    b *= np.sqrt(1 - 0.951**2) / np.linalg.norm(b, axis=1, keepdims=True)
    rows = [(i, v) for i, v in enumerate(np.concatenate([a, 0.951 * a + b]).tolist())]
    found = embedding_codes.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert found.filter("n_links = 1").count() >= 0.995 * len(rows)


def test_probes_of_codes_are_never_broadcast(spark, broadcasts, capsys):
    codes = spark.range(1000).selectExpr("id as item", "array(id, id * 3, id * 7) as codes")
    embedding_codes._candidates(codes, embedding_codes.CODE_BITS).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_vector_links_of_nothing(spark):
    schema = "vec_id long, embedding array<float>"
    assert embedding_codes.linked_vectors(spark.createDataFrame([], schema)).count() == 0
    assert embedding_codes.linked_vectors(spark.createDataFrame([(1, None)], schema)).first().n_links == 0


def _cut(docs):
    """The rule of the passage removal, line by line."""
    order = sorted(docs)
    runs = {}
    for i, text in order:
        lines = text.split("\n")
        for p in range(max(1, len(lines) - 2)):
            runs.setdefault(tuple(lines[p : p + 3]), []).append((i, p))
    gone = Counter()
    for run, at in runs.items():
        if "".join(run).strip():
            for i, p in at[1:]:
                if i != at[0][0] or p >= at[0][1] + 3:
                    gone.update({(i, p + k) for k in range(3)})
    return {i: "\n".join(x for p, x in enumerate(text.split("\n")) if (i, p) not in gone) for i, text in order}


@pytest.mark.parametrize("seed", range(3))
def test_passages_are_cut_as_by_the_rule(spark, seed):
    rng = random.Random(seed)
    docs = [(i, "\n".join(rng.choice(["a", "b", "", " ", "cc"]) for _ in range(rng.randrange(1, 14)))) for i in range(25)]
    got = line_windows.drop_repeated_passages(spark.createDataFrame([(i, t, "x", 1) for i, t in docs], DOCS)).collect()
    assert {r.doc_id: r.text for r in got} == _cut(docs)
    before = dict(docs)
    assert all(r.lines_removed == before[r.doc_id].count("\n") + 1 - (len(r.text.split("\n")) if r.text or r.lines_removed == 0 else 0) for r in got if r.text)


def test_copies_of_short_texts_are_cut(spark):
    one, two = "a long line " * 30, "first line\nsecond line"
    docs = [(1, one), (2, one), (3, two), (4, two), (5, f"{two}\nthird"), (6, "first line"), (7, " "), (8, " ")]
    got = line_windows.drop_repeated_passages(spark.createDataFrame([(i, t, "x", 1) for i, t in docs], DOCS)).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in got} == {i: (t, 0) for i, t in docs} | {2: ("", 1), 4: ("", 2)}


def test_passage_removal_of_odd_rows(spark):
    long = "\n".join(f"line {i}" for i in range(30_000))
    rows = [(1, None, "x", 1), (2, "", "x", 1), (3, long, "x", 1), (3, long, "x", 1), (4, long, "x", 1), (None, "p\nq\nr", "x", 1), (5, "p\nq\nr\ns", None, None)]
    got = {(r.doc_id, r.text): r.lines_removed for r in line_windows.drop_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {(1, None): 0, (2, ""): 0, (3, long): 0, (4, ""): 30_000, (None, "p\nq\nr"): 0, (5, "s"): 3}
    clash = spark.createDataFrame([(1, "a", 7, 8)], "doc_id long, text string, lines_removed int, row int")
    assert line_windows.drop_repeated_passages(clash).first().asDict() == {"doc_id": 1, "text": "a", "lines_removed": 0, "row": 8}
    assert line_windows.drop_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


def test_blank_lines_stay_whatever_their_white_space(spark):
    texts = ["a\r\n\r\n\r\n\r\nb", "c\r\n\r\n\r\n\r\nd", "e\n\t\n\u00a0\n \nf", "g\n\t\n\u00a0\n \nh"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in line_windows.drop_repeated_passages(docs).orderBy("doc_id").collect()] == texts
