"""Property test: the Spark tokenizer and field splitter equal a plain
statement of the single-separator rule on random text."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from accesslens.functions.text import tab_fields, whitespace_tokens

SEPARATORS = " \t\n\x0b\x0c\r"
# Separators, look-alike spaces that are not separators, and letters.
ALPHABET = SEPARATORS + " 　 ab.é"


def split_rule(text: str, separators: str) -> list[str]:
    if text == "":
        return [""]
    pieces = re.split("[" + re.escape(separators) + "]", text)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


@settings(max_examples=8, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=1, max_size=80))
def test_tokens_and_fields_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, line string")
    got = df.select("i", whitespace_tokens(F.col("line")).alias("w"), tab_fields(F.col("line")).alias("t")).collect()
    by_index = {r.i: (list(r.w), list(r.t)) for r in got}
    for i, text in enumerate(texts):
        assert by_index[i] == (split_rule(text, SEPARATORS), split_rule(text, "\t")), repr(text)
