"""Approximate answers whose cost stays flat as the log grows.

* Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): a few
  kilobytes per group, whatever the number of users or words.
* Quantiles use ``percentile_approx``, whose rank error is 1/accuracy.
* Heavy hitters and frequent words come from a frequent-items sketch
  (``approx_top_k``) of fixed size per task.
* Samples are chosen by hashing a record's identity with a seed, so the
  same seed and input give the same sample under any partitioning.
"""

from __future__ import annotations

import math
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.text import whitespace_tokens
from accesslens.functions.values import parse_event_time

HASH_RESOLUTION = 1 << 53


def hash_fraction(*cols: Column | str, seed: int = 0) -> Column:
    """A uniform value in [0, 1) determined by the columns and the seed."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(HASH_RESOLUTION)).cast("double") / F.lit(float(HASH_RESOLUTION))


def bernoulli_sample(df: DataFrame, fraction: float, id_cols: list[str], seed: int = 42) -> DataFrame:
    """Keep each row, identified by ``id_cols``, independently with ``fraction``."""
    return df.filter(hash_fraction(*id_cols, seed=seed) < F.lit(fraction))


def approx_distinct_users(log: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct users per provider from an HLL sketch."""
    return log.groupBy("sp_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias(
            "approx_user_count"
        )
    )


def approx_traffic_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per provider: exact record count and approximate p50 and p95 traffic."""
    total = (F.col("upload") + F.col("download")).cast("bigint")
    agg = log.groupBy("sp_name").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.percentile_approx(total, [0.5, 0.95], accuracy).alias("_q"),
    )
    return agg.select(
        "sp_name",
        "record_count",
        F.get("_q", 0).cast("bigint").alias("p50"),
        F.get("_q", 1).cast("bigint").alias("p95"),
    )


def frequent_items(items: DataFrame, key: str, share: float, slack: float) -> DataFrame:
    """Keys with at least ``share`` of the rows, estimated within ``slack``.

    One pass builds a frequent-items sketch and counts the rows. An estimate
    is never below the true count and at most 2.7/size of all rows above it,
    so no frequent key is missed, and none below ``share - slack`` is named.
    """
    size, most = math.ceil(5.4 / slack), math.ceil(1 / (share - slack)) + 1
    found = items.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k({key}, {most}, {size})").alias("top"))
    keys = found.select("n", F.explode("top").alias("t"))
    return keys.filter(F.col("t.count") >= share * F.col("n")).select(
        F.col("t.item").alias(key), F.col("t.count").cast("bigint").alias("approx_count")
    )


def approx_heavy_hitter_users(log: DataFrame, share: float = 0.01, slack: float = 0.005) -> DataFrame:
    """Users with at least about ``share`` of all records."""
    return frequent_items(log.select("user_id"), "user_id", share, slack).select("user_id", "approx_count")


def approx_top_words(lines: DataFrame, share: float = 0.001, slack: float = 0.0005) -> DataFrame:
    """Tokens making up at least about ``share`` of all tokens."""
    tokens = lines.select(F.explode(whitespace_tokens(F.col("line"))).alias("word"))
    return frequent_items(tokens, "word", share, slack).select("word", "approx_count")


def approx_distinct_words(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated number of distinct tokens, from one HLL sketch."""
    words = lines.select(F.explode(whitespace_tokens(F.col("line"))).alias("word"))
    return words.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_config_k)).cast("double").alias(
            "approx_distinct_words"
        )
    )


def sample_records(log: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of records keyed by (file, offset)."""
    return bernoulli_sample(log, fraction, ["file_name", "byte_offset"], seed)


def daily_user_sketches(log: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per (provider, day of event time): an HLL sketch of its users.

    Sketches of different days merge into the sketch of their union, so a
    table of daily sketches, appended to day by day, answers distinct-user
    questions over any range of days without reading the log again.
    """
    timed = log.withColumn("_t", parse_event_time(F.col("time"))).filter(F.col("_t").isNotNull())
    return timed.groupBy("sp_name", F.to_date("_t").alias("day")).agg(
        F.hll_sketch_agg("user_id", lg_config_k).alias("users_sketch")
    )


def distinct_users_from_sketches(sketches: DataFrame, first_day=None, last_day=None) -> DataFrame:
    """Estimated distinct users per provider over [first_day, last_day]
    (all days when unset), by merging the daily sketches."""
    if first_day is not None:
        sketches = sketches.filter(F.col("day") >= F.lit(first_day).cast("date"))
    if last_day is not None:
        sketches = sketches.filter(F.col("day") <= F.lit(last_day).cast("date"))
    return sketches.groupBy("sp_name").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).cast("double").alias("approx_user_count")
    )


def daily_user_summaries(log: DataFrame, lg_entries: int = 14) -> DataFrame:
    """(sp_name, day, users): a theta sketch of each provider's users per day of event time.

    Unlike HLL sketches, these can be intersected and subtracted. One holds up
    to 2 ** ``lg_entries`` hashes: below that many users it is exact, above it
    errors are about 1% of the users compared.
    """
    timed = log.withColumn("_t", parse_event_time(F.col("time"))).filter(F.col("_t").isNotNull())
    # Users go in by their hash, since a sketch takes no empty string.
    return timed.groupBy("sp_name", F.to_date("_t").alias("day")).agg(F.theta_sketch_agg(F.xxhash64("user_id"), lg_entries).alias("users"))


def _user_changes(earlier: Column, later: Column) -> list[Column]:
    """Estimated users in both sketches, only in the earlier and only in the later one; a null sketch has none."""
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    only = lambda one, other: F.coalesce(size(F.theta_difference(one, other)), size(one), F.lit(0.0))
    return [
        F.coalesce(size(F.theta_intersection(earlier, later)), F.lit(0.0)).alias("returning_users"),
        only(earlier, later).alias("lost_users"),
        only(later, earlier).alias("gained_users"),
    ]


def compare_user_periods(summaries: DataFrame, earlier: tuple, later: tuple, lg_entries: int = 14) -> DataFrame:
    """(sp_name, returning_users, lost_users, gained_users) between two periods, each a first and a last day."""

    def users(period: tuple) -> Column:
        first, last = (F.lit(day).cast("date") for day in period)
        return F.theta_union_agg(F.when(F.col("day").between(first, last), F.col("users")), lg_entries)

    read = [F.col("day").between(*(F.lit(day).cast("date") for day in period)) for period in (earlier, later)]
    merged = summaries.filter(read[0] | read[1]).groupBy("sp_name").agg(users(earlier).alias("earlier"), users(later).alias("later"))
    return merged.select("sp_name", *_user_changes(F.col("earlier"), F.col("later")))


def returning_users_by_day(summaries: DataFrame) -> DataFrame:
    """(sp_name, day, returning_users, lost_users, gained_users): each day against the day before.

    A provider has a row if it had users on either day. The first day of the
    summaries has no day before it and gets none.
    """
    first, last = summaries.agg(F.min("day"), F.max("day")).first()
    before = summaries.select("sp_name", F.date_add("day", 1).alias("day"), F.col("users").alias("earlier"))
    both = summaries.withColumnRenamed("users", "later").join(before, ["sp_name", "day"], "full")
    inside = (F.col("day") > F.lit(first).cast("date")) & (F.col("day") <= F.lit(last).cast("date"))
    return both.filter(inside).select("sp_name", "day", *_user_changes(F.col("earlier"), F.col("later")))
