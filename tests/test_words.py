"""Normalised word counts against a plain-Python count; word laws."""

from __future__ import annotations

import math
import unicodedata
from collections import Counter

import duckdb
import regex

from accesslens import catalog
from accesslens.operators.words import word_count_normalized
from conftest import tables


def _python_counts(lines):
    counts = Counter()
    for line in lines:
        for token in regex.split(r"\p{White_Space}+", line):
            if not token:
                continue
            word = unicodedata.normalize("NFC", token).lower()
            word = regex.sub(r"^\p{P}+|\p{P}+$", "", word)
            if word:
                counts[word] += 1
    return counts


def test_normalized_counts_match_python(spark, data_root):
    tables_dir = tables(data_root, "sf0.01")
    lines = [r[0] for r in duckdb.sql(f"SELECT line FROM '{tables_dir}/text_lines.parquet'").fetchall()]
    got = {r.word: r.word_count for r in catalog.word_count_normalized(spark, tables_dir).collect()}
    assert got == dict(_python_counts(lines))


def test_normalization_laws(spark):
    texts = [
        "Café, CAFÉ!",  # precomposed and decomposed accent, case, punctuation
        " «café»　(time)\x0btime",
        "don't stop--",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    got = {r.word: r.word_count for r in word_count_normalized(df).collect()}
    assert got == {"café": 3, "time": 2, "don't": 1, "stop": 1}


def test_keywords_match_python(spark, data_root):
    tables_dir = tables(data_root, "sf0.001")
    files = {}
    for name, line in duckdb.sql(f"SELECT file_name, line FROM '{tables_dir}/text_lines.parquet'").fetchall():
        files.setdefault(name, []).append(line)
    counts = {name: _python_counts(lines) for name, lines in files.items()}
    spread = Counter(word for words in counts.values() for word in words)
    expected = set()
    for name, words in counts.items():
        weights = [(-round(n * math.log(len(files) / spread[w]), 6), w.encode(), w, n) for w, n in words.items()]
        for rank, (weight, _, w, n) in enumerate(sorted(x for x in weights if x[0] < 0)[:10], 1):
            expected.add((name, rank, w, n, spread[w], -weight))
    assert {tuple(r) for r in catalog.text_file_keywords(spark, tables_dir).collect()} == expected
