"""Phrases against a plain count over the same lines."""

import math
import os
import unicodedata
from collections import Counter

import pytest
import regex

from accesslens import catalog
from accesslens.operators.words import text_phrases


def _phrases(lines):
    pairs = Counter()
    for line in lines:
        words = [regex.sub(r"^\p{P}+|\p{P}+$", "", unicodedata.normalize("NFC", t).lower()) for t in regex.split(r"\p{White_Space}+", line)]
        words = [w for w in words if w]
        pairs.update(zip(words, words[1:]))
    total, first, second = sum(pairs.values()), Counter(), Counter()
    for (a, b), n in pairs.items():
        first[a] += n
        second[b] += n
    found = {}
    for (a, b), n in pairs.items():
        table = [[n, first[a] - n], [second[b] - n, total - first[a] - second[b] + n]]
        strength = 2 * sum(
            c * math.log(c * total / (sum(row) * (table[0][k] + table[1][k]))) for row in table for k, c in enumerate(row) if c
        )
        if n >= 5 and n * total > first[a] * second[b] and strength >= 10.83:
            found[a, b] = (n, pytest.approx(strength, rel=1e-6))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_phrases_equal_a_plain_count(spark, data_root, scale):
    lines = catalog.text_lines(spark, os.path.join(data_root, scale))
    expected = _phrases([r.line for r in lines.collect() if r.line is not None])
    assert {(r.first_word, r.second_word): (r.pair_count, r.strength) for r in text_phrases(lines).collect()} == expected


def test_phrases_skip_punctuation_and_stay_within_lines(spark):
    lines = ["New - York, is big"] * 6 + ["york new", "", "...", "is it"] * 3 + ["a b c d e f g"]
    frame = spark.createDataFrame([(t,) for t in lines], "line string")
    found = {(r.first_word, r.second_word): (r.pair_count, r.strength) for r in text_phrases(frame).collect()}
    assert found == _phrases(lines) and ("new", "york") in found
    assert text_phrases(frame.limit(0)).count() == 0
