"""Rankings and sorted reports over the typed access log."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.sources.access_log import TAB_JUDGED_CTE, WS_JUDGED_CTE

from accesslens.operators.ordering import ordered_positions, top_k, top_k_per_group
from accesslens.operators.traffic import distinct_users


def pair_totals(log: DataFrame) -> DataFrame:
    """64-bit upload + download per (user, provider)."""
    return log.groupBy("user_id", "sp_name").agg(
        F.sum(F.col("upload") + F.col("download")).cast("bigint").alias("total")
    )


def user_totals(log: DataFrame) -> DataFrame:
    """64-bit upload + download per user."""
    return log.groupBy("user_id").agg(
        F.sum(F.col("upload") + F.col("download")).cast("bigint").alias("total")
    )


def top_providers_by_users(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` providers with the most distinct users (ties by name)."""
    ranked = top_k(distinct_users(log), k, [F.col("user_count").desc(), F.col("sp_name").asc()])
    return ranked.select("rank", "sp_name", "user_count")


def top_users_per_provider(log: DataFrame, k: int = 10) -> DataFrame:
    """For every provider, the ``k`` users with the most traffic to it."""
    ranked = top_k_per_group(
        pair_totals(log), k, ["sp_name"], [F.col("total").desc(), F.col("user_id").asc()]
    )
    return ranked.select("sp_name", "rank", "user_id", "total")


def user_provider_rank(log: DataFrame) -> DataFrame:
    """Each user's providers ranked by traffic, with their share of it.

    The window runs over per-pair totals, so a user's group holds one row
    per provider it visited, not its raw records.
    """
    totals = pair_totals(log)
    by_user = Window.partitionBy("user_id")
    ordered = by_user.orderBy(F.col("total").desc(), F.col("sp_name").asc())
    user_sum = F.sum("total").over(by_user)
    return totals.select(
        "user_id",
        "sp_name",
        "total",
        F.row_number().over(ordered).cast("bigint").alias("rank"),
        F.when(user_sum != 0, F.col("total") / user_sum).alias("share"),
    )


def heavy_users(log: DataFrame, fraction: float = 0.01) -> DataFrame:
    """The top ``fraction`` of users by traffic (at least one), with shares.

    Positions come from a range-partitioned sort, so no single task sees
    all users; the user count and grand total are one-row aggregates.
    """
    totals = user_totals(log)
    # Two scalars reach the driver: the user count and the grand total.
    n, grand = totals.agg(F.count(F.lit(1)), F.sum("total").cast("bigint")).first()
    keep = math.ceil(Fraction(str(fraction)) * n)
    ranked = ordered_positions(totals, [F.col("total").desc(), F.col("user_id").asc()], name="rank")
    share = F.col("total") / F.lit(grand) if grand else F.lit(None).cast("double")
    return ranked.filter(F.col("rank") <= keep).select("rank", "user_id", "total", share.alias("share"))


def sort_by_user_traffic(log: DataFrame, dedup: bool = True) -> DataFrame:
    """Each user's lines ascending by total traffic, ties by line bytes.

    With ``dedup`` identical lines count once. ``pos`` numbers a user's lines
    from 1; a gateway account's lines are spread over many partitions.
    """
    rows = log.select(
        "user_id", "line", (F.col("upload") + F.col("download")).cast("bigint").alias("total")
    )
    if dedup:
        rows = rows.distinct()
    return ordered_positions(rows, ["total", "line"], group=["user_id"], name="pos").select(
        "user_id", "line", "total", "pos"
    )


# The same results as DuckDB SQL over the raw ``access_lines`` view, for the tests.
TOP_PROVIDERS_BY_USERS_SQL = f"""WITH {TAB_JUDGED_CTE}, u AS (
  SELECT sp_name, count(DISTINCT user_id) AS user_count FROM tab_log GROUP BY sp_name
)
SELECT CAST(row_number() OVER (ORDER BY user_count DESC, sp_name) AS BIGINT) AS rank, sp_name, user_count
FROM u ORDER BY rank LIMIT 20"""

TOP_USERS_PER_PROVIDER_SQL = f"""WITH {TAB_JUDGED_CTE}, t AS (
  SELECT sp_name, user_id, CAST(sum(upload + download) AS BIGINT) AS total FROM tab_log GROUP BY ALL
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY sp_name ORDER BY total DESC, user_id) AS BIGINT) AS rank FROM t
)
SELECT sp_name, rank, user_id, total FROM r WHERE rank <= 10"""

USER_PROVIDER_RANK_SQL = f"""WITH {TAB_JUDGED_CTE}, t AS (
  SELECT user_id, sp_name, CAST(sum(upload + download) AS BIGINT) AS total FROM tab_log GROUP BY ALL
)
SELECT user_id, sp_name, total,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY total DESC, sp_name) AS BIGINT) AS rank,
       CASE WHEN sum(total) OVER (PARTITION BY user_id) = 0 THEN NULL
            ELSE total / sum(total) OVER (PARTITION BY user_id) END AS share
FROM t"""

HEAVY_USERS_SQL = f"""WITH {TAB_JUDGED_CTE}, t AS (
  SELECT user_id, CAST(sum(upload + download) AS BIGINT) AS total FROM tab_log GROUP BY user_id
), r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY total DESC, user_id) AS BIGINT) AS rank,
         count(*) OVER () AS n, sum(total) OVER () AS grand FROM t
)
SELECT rank, user_id, total, CASE WHEN grand = 0 THEN NULL ELSE total / grand END AS share
FROM r WHERE rank <= ceil(n / 100.0)"""

USER_TRAFFIC_SORT_SQL = f"""WITH {WS_JUDGED_CTE}, d AS (
  SELECT DISTINCT user_id, line, CAST(upload + download AS BIGINT) AS total FROM ws_log
)
SELECT user_id, line, total,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY total, line) AS BIGINT) AS pos
FROM d"""
