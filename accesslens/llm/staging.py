"""Intermediate tables in the session's shared folder, and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    Later steps then read the same rows however often they run, and a lost
    executor costs only the tasks it held.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, key: Column, per_class: int, by: str) -> DataFrame:
    """About ``per_class`` rows of each value of ``by``, chosen by a hash of
    ``key``, so the choice is the same in every run. ``by`` must have few
    values; their counts are read first, from that column alone."""
    counts = {r[0]: r[1] for r in df.groupBy(by).count().collect() if r[0] is not None}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(by) == F.lit(value), F.lit(min(1.0, per_class / n))).otherwise(share)
    return df.filter(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < share * (1 << 30)).limit(2 * per_class * max(1, len(counts)))


def first_by_hash(df: DataFrame, column: str, count: int) -> list[str]:
    """``count`` different texts of ``column``, the first ones in the order of a hash.

    The hashes are put in order first, so only the texts that are chosen reach the driver.
    """
    hashed = df.filter(F.col(column).isNotNull()).select(F.col(column).alias("text"), F.xxhash64(column).alias("h"))
    last = hashed.select("h").distinct().orderBy("h").limit(count).agg(F.max("h")).first()[0]
    chosen = hashed.filter(F.col("h") <= last).groupBy("h").agg(F.min("text").alias("text")).collect() if last is not None else []
    return [r["text"] for r in sorted(chosen, key=lambda r: r["h"])]
