"""Word statistics over free-text lines (file_name, byte_offset, line).

Tokens are the pieces between single whitespace characters (space, tab, LF,
VT, FF, CR) with trailing empty pieces dropped, as in
``accesslens.functions.text``: an empty line is one empty token, a
non-empty separator-only line has none, and doubled separators give empty
tokens. Tokens are exact strings unless a function says otherwise.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from accesslens.functions.text import whitespace_tokens
from accesslens.operators.ordering import top_k, top_k_per_group
from accesslens.session import work_dir

# A blank line: empty or only space, tab, VT, FF or CR.
BLANK_LINE = "\\A[ \\t\\x0B\\f\\r]*\\z"
# Tokens for normalised counting: runs without the Unicode White_Space property.
UNICODE_SPACE = "\\p{IsWhite_Space}+"
# Leading or trailing Unicode punctuation (general category P).
EDGE_PUNCTUATION = "\\A\\p{P}+|\\p{P}+\\z"


def explode_words(lines: DataFrame, col: str = "line") -> DataFrame:
    """One row per token occurrence: ``word``."""
    return lines.select(F.explode(whitespace_tokens(F.col(col))).alias("word"))


def word_tokens(lines: DataFrame) -> DataFrame:
    """One row per token with its line's location and 1-based position."""
    exploded = lines.select(
        "file_name", "byte_offset", F.posexplode(whitespace_tokens(F.col("line"))).alias("p", "word")
    )
    return exploded.select(
        "file_name", "byte_offset", (F.col("p") + 1).cast("bigint").alias("position"), "word"
    )


def word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """Occurrences per token, the empty token included."""
    return explode_words(lines, col).groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def word_count_by_file(lines: DataFrame) -> DataFrame:
    """Occurrences per (file, token)."""
    words = lines.select("file_name", F.explode(whitespace_tokens(F.col("line"))).alias("word"))
    return words.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("word_count"))


def word_file_index(lines: DataFrame) -> DataFrame:
    """Inverted index: each non-empty token, the files holding it (sorted)."""
    words = lines.select("file_name", F.explode(whitespace_tokens(F.col("line"))).alias("word"))
    postings = words.filter(F.col("word") != "").select("word", "file_name").distinct()
    return postings.groupBy("word").agg(
        F.count(F.lit(1)).alias("file_count"),
        F.sort_array(F.collect_list("file_name")).alias("files"),
    )


def _neighbour_pairs(tokens: Column, distance: int) -> Column:
    """Both orientations of every token pair ``distance`` positions apart."""
    n = F.size(tokens)
    length = F.greatest(n - F.lit(distance), F.lit(0))
    left = F.slice(tokens, 1, length)
    right = F.slice(tokens, distance + 1, length)
    forward = F.arrays_zip(left.alias("word"), right.alias("neighbor"))
    backward = F.arrays_zip(right.alias("word"), left.alias("neighbor"))
    return F.concat(forward, backward)


def word_cooccurrence(lines: DataFrame, window: int = 2) -> DataFrame:
    """Counts of (word, neighbor) within ``window`` positions in one line.

    Empty tokens are removed first. Pairs are built with array slices, so a
    line of n tokens yields about 2 * window * n rows, never n squared.
    """
    tokens = F.filter(whitespace_tokens(F.col("line")), lambda t: t != "")
    pairs = F.concat(*[_neighbour_pairs(F.col("_t"), d) for d in range(1, window + 1)])
    exploded = lines.select(tokens.alias("_t")).select(F.explode(pairs).alias("_p"))
    return exploded.groupBy(F.col("_p.word").alias("word"), F.col("_p.neighbor").alias("neighbor")).agg(
        F.count(F.lit(1)).alias("pair_count")
    )


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-empty tokens, ties by word bytes."""
    counts = word_count(lines).filter(F.col("word") != "")
    return top_k(counts, k, [F.col("word_count").desc(), F.col("word").asc()]).select(
        "rank", "word", "word_count"
    )


def _nfc_lower_function():
    # A closure, so that it ships to Python workers by value.
    def nfc_lower(tokens: pd.Series) -> pd.Series:
        """Unicode NFC form, then the default full lower-case mapping."""
        return tokens.map(lambda t: unicodedata.normalize("NFC", t).lower())

    return nfc_lower


nfc_lower = pandas_udf(_nfc_lower_function(), StringType())


def normalized_counts(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``word_count`` per normalised word and the columns in ``by``.

    Words are tokens split at Unicode white space, in NFC, lower-cased and
    stripped of leading and trailing punctuation; empty ones are dropped.
    Tokens are counted as they stand first, so that each is normalised once.
    """
    raw = lines.select(*by, F.explode(F.split(F.col("line"), UNICODE_SPACE, -1)).alias("t")).filter(F.col("t") != "")
    counted = raw.groupBy(*by, "t").agg(F.count(F.lit(1)).alias("n"))
    named = counted.select(*by, F.regexp_replace(nfc_lower("t"), EDGE_PUNCTUATION, "").alias("word"), "n")
    return named.filter(F.col("word") != "").groupBy(*by, "word").agg(F.sum("n").cast("bigint").alias("word_count"))


def word_count_normalized(lines: DataFrame) -> DataFrame:
    """Occurrences per normalised word."""
    return normalized_counts(lines)


def text_phrases(lines: DataFrame, least_count: int = 5, least_strength: float = 10.83) -> DataFrame:
    """(first_word, second_word, pair_count, strength): neighbouring words that follow each other more often than by chance.

    Words are those of ``normalized_counts``; tokens of nothing but punctuation
    are skipped. ``strength`` is the log-likelihood ratio of the pair against
    independent words; 10.83 is exceeded by chance once in a thousand.
    Pairs are counted as they stand first, so that each is normalised once.
    """
    tokens = F.filter(F.split(F.col("line"), UNICODE_SPACE, -1), lambda t: ~t.rlike("\\A\\p{P}*\\z"))
    following = F.arrays_zip(F.slice("t", 1, F.greatest(F.size("t") - 1, F.lit(0))).alias("a"), F.slice("t", 2, F.size("t")).alias("b"))
    raw = lines.select(tokens.alias("t")).filter(F.size("t") > 1).select(F.explode(following).alias("p"))
    counted = raw.groupBy("p.a", "p.b").agg(F.count(F.lit(1)).alias("n"))
    word = lambda c: F.regexp_replace(nfc_lower(c), EDGE_PUNCTUATION, "")
    named = counted.select(word("a").alias("first_word"), word("b").alias("second_word"), "n")
    work_dir(lines.sparkSession)
    pairs = named.groupBy("first_word", "second_word").agg(F.sum("n").cast("bigint").alias("pair_count")).checkpoint()
    total = F.lit(float(pairs.agg(F.sum("pair_count")).first()[0] or 0))
    known = pairs.filter(F.col("pair_count") >= least_count)
    for side in ("first", "second"):
        known = known.join(pairs.groupBy(f"{side}_word").agg(F.sum("pair_count").cast("double").alias(side)), f"{side}_word")
    both, first, second = F.col("pair_count").cast("double"), F.col("first"), F.col("second")
    cells = [
        (both, first, second), (first - both, first, total - second),
        (second - both, total - first, second), (total - first - second + both, total - first, total - second),
    ]
    parts = [F.when(n > 0, n * F.log(n * total / (row * column))).otherwise(0.0) for n, row, column in cells]
    judged = known.filter(both * total > first * second).withColumn("strength", 2 * sum(parts, F.lit(0.0)))
    return judged.filter(F.col("strength") >= least_strength).select("first_word", "second_word", "pair_count", "strength")


def text_file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` normalised words of each file that are frequent in it and rare elsewhere.

    A word weighs its occurrences in the file times the logarithm of how many
    times more files there are than files with the word, to six decimals.
    """
    files = lines.agg(F.count_distinct("file_name")).first()[0]
    terms = normalized_counts(lines, ["file_name"]).withColumnRenamed("word_count", "term_count")
    # Words of every file weigh nothing; without them no word's rows reach every file.
    spread = terms.groupBy("word").agg(F.count(F.lit(1)).alias("file_count")).filter(F.col("file_count") < files)
    weight = F.round(F.col("term_count") * F.log(F.lit(files) / F.col("file_count")), 6)
    weighed = terms.join(spread, "word").withColumn("weight", weight).filter(F.col("weight") > 0)
    ranked = top_k_per_group(weighed, k, ["file_name"], [F.col("weight").desc(), F.col("word").asc()])
    return ranked.select("file_name", "rank", "word", "term_count", "file_count", "weight")


def repeated_text_lines(lines: DataFrame, min_files: int = 2) -> DataFrame:
    """Non-blank line texts found verbatim in at least ``min_files`` files."""
    return (
        lines.filter(~F.col("line").rlike(BLANK_LINE))
        .groupBy("line")
        .agg(
            F.count_distinct("file_name").alias("file_count"),
            F.count(F.lit(1)).alias("copies"),
        )
        .filter(F.col("file_count") >= min_files)
    )


# The same results as DuckDB SQL over the raw ``text_lines`` view, for the tests.
TEXT_TOKENS_CTE = r"""
stripped AS (
  SELECT file_name, byte_offset, line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS s FROM text_lines
),
tokenized AS (
  SELECT file_name, byte_offset, line,
         CASE WHEN line = '' THEN ['']
              WHEN s = '' THEN []::VARCHAR[]
              ELSE string_split_regex(s, '[ \t\n\x0B\f\r]') END AS t
  FROM stripped
),
tokens AS (
  SELECT file_name, byte_offset, CAST(generate_subscripts(t, 1) AS BIGINT) AS position, unnest(t) AS word
  FROM tokenized
)"""

WORD_COUNT_SQL = f"WITH {TEXT_TOKENS_CTE}\nSELECT word, count(*) AS word_count FROM tokens GROUP BY word"
WORD_TOKENS_SQL = f"WITH {TEXT_TOKENS_CTE}\nSELECT file_name, byte_offset, position, word FROM tokens"
WORD_COUNT_BY_FILE_SQL = (
    f"WITH {TEXT_TOKENS_CTE}\nSELECT file_name, word, count(*) AS word_count FROM tokens GROUP BY ALL"
)
WORD_FILE_INDEX_SQL = f"""WITH {TEXT_TOKENS_CTE}
SELECT word, count(DISTINCT file_name) AS file_count, list_sort(list(DISTINCT file_name)) AS files
FROM tokens WHERE word <> '' GROUP BY word"""
TOP_WORDS_SQL = f"""WITH {TEXT_TOKENS_CTE}, c AS (
  SELECT word, count(*) AS word_count FROM tokens WHERE word <> '' GROUP BY word
)
SELECT CAST(row_number() OVER (ORDER BY word_count DESC, word) AS BIGINT) AS rank, word, word_count
FROM c ORDER BY rank LIMIT 100"""
REPEATED_TEXT_LINES_SQL = r"""
SELECT line, count(DISTINCT file_name) AS file_count, count(*) AS copies
FROM text_lines WHERE NOT regexp_full_match(line, '[ \t\x0B\f\r]*')
GROUP BY line HAVING count(DISTINCT file_name) >= 2"""
WORD_COOCCURRENCE_SQL = f"""WITH {TEXT_TOKENS_CTE}, kept AS (
  SELECT file_name, byte_offset, word,
         row_number() OVER (PARTITION BY file_name, byte_offset ORDER BY position) AS i
  FROM tokens WHERE word <> ''
)
SELECT a.word, b.word AS neighbor, count(*) AS pair_count
FROM kept a JOIN kept b ON a.file_name = b.file_name AND a.byte_offset = b.byte_offset
 AND abs(a.i - b.i) BETWEEN 1 AND 2
GROUP BY ALL"""
