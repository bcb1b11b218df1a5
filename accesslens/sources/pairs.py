"""Stored ``user provider`` pair files and the customer tag history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.text import whitespace_tokens
from accesslens.functions.values import piece, wall_clock_micros
from accesslens.sources.access_log import TIMED_CTE, WS_JUDGED_CTE

PAIR_COLUMNS = ["file_name", "byte_offset", "user_id", "sp_name"]


def parse_pair_lines(lines: DataFrame) -> DataFrame:
    """Pairs of (user_id, sp_name) from lines of stored pair files.

    Token 1 is the user and token 2 the provider, split as whitespace
    tokens; further tokens are ignored, so ``u1 my portal`` names ``my``.
    Lines with fewer than two tokens are left out. Repeated pairs stay.
    """
    tokens = lines.select("file_name", "byte_offset", whitespace_tokens(F.col("line")).alias("_t"))
    return tokens.filter(F.size("_t") >= 2).select(
        "file_name",
        "byte_offset",
        piece(F.col("_t"), 1).alias("user_id"),
        piece(F.col("_t"), 2).alias("sp_name"),
    )


def current_user_tags(tags: DataFrame) -> DataFrame:
    """Each user's current segment tag, withdrawn tags dropped.

    The current row is the one with the greatest ``tagged_at``; among rows
    sharing it a null tag wins (the tag was withdrawn), else the least tag.
    One aggregate picks it: the least (-time, tag) struct, where a null tag
    sorts before every string. A long history is combined map-side.
    """
    age = -wall_clock_micros(F.col("tagged_at"))
    current = tags.groupBy("user_id").agg(
        F.min(F.struct(age.alias("age"), F.col("tag"), F.col("tagged_at"))).alias("cur")
    )
    return current.filter(F.col("cur.tag").isNotNull()).select(
        "user_id", F.col("cur.tag").alias("tag"), F.col("cur.tagged_at").alias("tagged_at")
    )


def with_tag_at_time(records: DataFrame, tags: DataFrame, time: str) -> DataFrame:
    """``records`` with ``tag``: the one their user had at ``time``, or null.

    Rows sharing a ``tagged_at`` count as one, picked as in ``current_user_tags``.
    Each tag then holds until the user's next one, so a record meets one at most.
    """
    changes = tags.filter(F.col("tagged_at").isNotNull()).groupBy("user_id", "tagged_at").agg(F.min(F.struct("tag")).alias("_t"))
    held = changes.select(
        F.col("user_id").alias("_user"),
        F.col("tagged_at").alias("_from"),
        F.lead("tagged_at").over(Window.partitionBy("user_id").orderBy("tagged_at")).alias("_until"),
        F.col("_t.tag").alias("tag"),
    )
    at_time = (F.col(time) >= F.col("_from")) & (F.col("_until").isNull() | (F.col(time) < F.col("_until")))
    return records.join(held, (F.col("user_id") == F.col("_user")) & at_time, "left").drop("_user", "_from", "_until")


# The same results as DuckDB SQL over the raw tables (views of the same names), for the tests.
PAIR_PIECES_CTE = r"""
pair_pieces AS (
  SELECT file_name, byte_offset,
         string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') AS p
  FROM pair_lines
),
pairs AS (
  SELECT file_name, byte_offset, p[1] AS user_id, p[2] AS sp_name FROM pair_pieces WHERE len(p) >= 2
)"""
PAIR_LINES_PARSE_SQL = f"WITH {PAIR_PIECES_CTE}\nSELECT * FROM pairs"
PAIR_FILE_COUNT_SQL = f"WITH {PAIR_PIECES_CTE}\nSELECT sp_name, count(*) AS row_count FROM pairs GROUP BY sp_name"
PAIR_FILE_DISTINCT_USERS_SQL = (
    f"WITH {PAIR_PIECES_CTE}\nSELECT sp_name, count(DISTINCT user_id) AS user_count FROM pairs GROUP BY sp_name"
)
CURRENT_USER_TAGS_SQL = """
WITH ranked AS (
  SELECT DISTINCT user_id, tag, tagged_at FROM user_tags
), pick AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY tagged_at DESC, tag ASC NULLS FIRST) AS r
  FROM ranked
)
SELECT user_id, tag, tagged_at FROM pick WHERE r = 1 AND tag IS NOT NULL"""

LOG_WITH_TAGS_SQL = f"""{TIMED_CTE}, records AS (
  SELECT *, row_number() OVER () AS id FROM timed
), picked AS (
  SELECT t.*, g.tag, row_number() OVER (PARTITION BY id ORDER BY g.tagged_at DESC NULLS LAST, g.tag ASC NULLS FIRST) AS i
  FROM records t LEFT JOIN user_tags g ON g.user_id = t.user_id AND g.tagged_at <= t.ts
)
SELECT file_name, byte_offset, CAST(ts AS DATE) AS day, ts AS time, user_id, sp_name, upload, download, tag
FROM picked WHERE i = 1"""
PAIR_STORE_REPAIR_SQL = f"""WITH {WS_JUDGED_CTE}, {PAIR_PIECES_CTE},
l AS (SELECT DISTINCT user_id, sp_name FROM ws_log WHERE sp_name <> ''),
s AS (SELECT DISTINCT user_id, sp_name FROM pairs WHERE sp_name <> '')
SELECT *, 'missing' AS status FROM (FROM l EXCEPT FROM s) UNION ALL SELECT *, 'stale' FROM (FROM s EXCEPT FROM l)"""
