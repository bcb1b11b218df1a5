"""Providers that many users have in common, as sets and as paths through a session."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.operators.sessions import session_steps
from accesslens.session import work_dir

SESSION = ["user_id", "session_start"]


def _checkpoint(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _least_count(share: float, total: int, least: int) -> int:
    """The smallest whole number that is at least ``share`` of ``total``, despite rounding, and ``least``."""
    return max(least, math.ceil(round(share * total, 6)))


def provider_sets(log: DataFrame, share: float = 0.1, least_users: int = 3) -> DataFrame:
    """(providers, user_count, share): every set of two or more providers that enough users have all visited.

    Enough is at least ``share`` of all users, and ``least_users``. Frequent-pattern
    growth only keeps providers that are frequent by themselves, so users
    of nearly every provider, like gateway accounts, add little.
    """
    baskets = _checkpoint(log.groupBy("user_id").agg(F.collect_set("sp_name").alias("items")))
    users = baskets.count()
    # Half a user below the whole number, so that rounding cannot move the limit.
    support = min(1.0, (_least_count(share, users, least_users) - 0.5) / max(1, users))
    found = FPGrowth(itemsCol="items", minSupport=support).fit(baskets.select("items")).freqItemsets
    kept = found.filter((F.size("items") > 1) & (F.col("freq") >= least_users))
    return kept.select(
        F.sort_array("items").alias("providers"), F.col("freq").alias("user_count"), (F.col("freq") / F.lit(users)).alias("share")
    )


def _next_visits(ends: DataFrame, steps: DataFrame) -> DataFrame:
    """``ends`` (user_id, session_start, path, sp_name, at) with ``at`` moved on to the session's next step at ``sp_name``.

    Both are put in one order per session and provider and read once from the
    end, so a session of any length costs its steps once, however many paths it takes.
    """
    asked = ends.select(*SESSION, "sp_name", "at", "path")
    seen = steps.select(*SESSION, "sp_name", "at", F.lit(None).cast("array<string>").alias("path"))
    # At equal places a path comes first, so that it only sees later steps.
    back = Window.partitionBy(*SESSION, "sp_name").orderBy(F.desc("at"), F.col("path").isNull())
    later = F.min(F.when(F.col("path").isNull(), F.col("at"))).over(back.rowsBetween(Window.unboundedPreceding, 0))
    return asked.unionByName(seen).withColumn("next", later).filter("path is not null").select(
        *SESSION, "path", "sp_name", F.col("next").alias("at")
    )


def provider_paths(log: DataFrame, share: float = 0.002, least_sessions: int = 3) -> DataFrame:
    """(path, session_count, user_count): every path of two or more providers that enough sessions take.

    A session takes a path if it visits its providers in this order, with any
    others between. Paths grow by one provider at a time. Each session keeps
    the earliest step at which it completes a path, and takes a longer one if
    its last visit to the added provider comes after that. Only frequent paths
    grow on, since no path is more frequent than its beginning.
    """
    steps = _checkpoint(session_steps(log))
    enough = _least_count(share, steps.filter("begins").count(), least_sessions)
    spans = _checkpoint(steps.groupBy(*SESSION, "sp_name").agg(F.min("second").alias("first"), F.max("second").alias("last")))
    # A session adds to few providers, so those that a fixed share of sessions visit are few as well.
    frequent = spans.groupBy("sp_name").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= enough)
    names = _checkpoint(frequent.select("sp_name", F.row_number().over(Window.orderBy("sp_name")).alias("number")))
    # Steps are in order of time and, at equal times, of provider.
    places = names.count() + 1
    place = lambda second: F.col(second) * F.lit(places) + F.col("number")
    steps = _checkpoint(steps.join(F.broadcast(names), "sp_name").select(*SESSION, "sp_name", place("second").alias("at")))
    spans = spans.join(F.broadcast(names), "sp_name")
    last = _checkpoint(spans.select(*SESSION, "sp_name", place("last").alias("last")))
    taken = spans.select(*SESSION, F.array("sp_name").alias("path"), place("first").alias("at"))
    found = None
    while True:
        longer = taken.hint("merge").join(last, SESSION).filter(F.col("last") > F.col("at")).drop("last")
        counts = longer.groupBy("path", "sp_name").agg(F.count(F.lit(1)).alias("session_count"))
        counts = _checkpoint(counts.filter(F.col("session_count") >= enough))
        grown = _checkpoint(longer.join(counts, ["path", "sp_name"]))
        whole = F.concat("path", F.array("sp_name")).alias("path")
        paths = _checkpoint(
            grown.groupBy(whole).agg(F.first("session_count").alias("session_count"), F.count_distinct("user_id").alias("user_count"))
        )
        found = paths if found is None else found.unionByName(paths)
        if paths.isEmpty():
            return found
        ahead = steps.join(counts.select("sp_name").distinct(), "sp_name", "left_semi")
        taken = _checkpoint(_next_visits(grown, ahead).select(*SESSION, whole, "at"))
