import random

import numpy as np

from accesslens.llm.periodic_runs import find_runs, periodic_runs


def _every_run(words: list, least_words: int = 6, repeats: int = 4) -> list[tuple]:
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(least_words, repeats * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _texts() -> list[list[str]]:
    rng = random.Random(4)
    texts = []
    for _ in range(250):
        words = []
        while len(words) < rng.randint(1, 90):
            part = rng.choices("abc" if rng.random() < 0.5 else "abcdefghij", k=rng.randint(1, 7))
            words += part * rng.choice([1, 1, 2, 4, 5, 9])
        texts.append(words)
    return texts


def test_runs_equal_a_comparison_of_all_periods():
    for words in _texts():
        symbols = np.array([ord(w) - 96 for w in words])
        for repeats in (2, 4):
            assert [tuple(r) for r in find_runs(symbols, 6, repeats).tolist()] == _every_run(words, 6, repeats)


def test_documents_lose_the_words_that_runs_repeat(spark):
    texts = [" ".join(words) for words in _texts()]
    texts += ["\t\n ", "", None, "go " * 5, "go " * 6, "\x0bno\x1cbreak here " * 7, " x  y\r\n" * 5000 + "z " * 9, texts[0]]
    rows = [(k, t, [1]) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs array<int>").repartition(3)
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]
        runs = _every_run(words) if len(words) < 1000 else [(0, 10_000, 2), (10_000, 9, 1)]
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert [tuple(r) for r in found[doc_id].runs] == runs
        assert found[doc_id].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_an_empty_table_has_no_runs(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
