"""Event-time reports over the typed access log.

The time field stays text in the log; these reports parse it as
``yyyy-MM-dd HH:mm:ss`` without time zone and leave out records whose time
does not parse. A late line counts at its own time, not at its arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.values import hour_of, parse_event_time, wall_clock_seconds
from accesslens.operators.ordering import running_aggregate
from accesslens.sources.access_log import TIMED_CTE

# Files are scanned in blocks of this many bytes of offsets.
FILE_BLOCK_BYTES = 1 << 26


def with_event_time(log: DataFrame, name: str = "event_time") -> DataFrame:
    """Records whose time parses, with it as ``timestamp_ntz``."""
    return log.withColumn(name, parse_event_time(F.col("time"))).filter(F.col(name).isNotNull())


def _hour(ts: str) -> F.Column:
    return hour_of(F.col(ts))


def _seconds_between(later: F.Column, earlier: F.Column) -> F.Column:
    return wall_clock_seconds(later) - wall_clock_seconds(earlier)


def hourly_provider_traffic(log: DataFrame) -> DataFrame:
    """Per provider and hour of event time: visits, distinct users, traffic."""
    timed = with_event_time(log).withColumn("hour", _hour("event_time"))
    return timed.groupBy("sp_name", "hour").agg(
        F.count(F.lit(1)).alias("access_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.sum("upload").cast("bigint").alias("upload"),
        F.sum("download").cast("bigint").alias("download"),
    )


def daily_active_users(log: DataFrame) -> DataFrame:
    """Per day: active users, users first seen that day, and records."""
    daily = with_event_time(log).withColumn("day", F.to_date("event_time"))
    per_user_day = daily.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n"))
    first_day = per_user_day.groupBy("user_id").agg(F.min("day").alias("day"))
    new_users = first_day.groupBy("day").agg(F.count(F.lit(1)).alias("new_users"))
    active = per_user_day.groupBy("day").agg(
        F.count(F.lit(1)).alias("active_users"), F.sum("n").cast("bigint").alias("access_count")
    )
    return active.join(new_users, "day", "left").select(
        "day",
        "active_users",
        F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"),
        "access_count",
    )


def user_provider_first_last_seen(log: DataFrame) -> DataFrame:
    """Per (user, provider): first and last visit, active days, records."""
    timed = with_event_time(log)
    return timed.groupBy("user_id", "sp_name").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count_distinct(F.to_date("event_time")).alias("active_days"),
        F.count(F.lit(1)).alias("access_count"),
    )


def user_daily_traffic(log: DataFrame) -> DataFrame:
    """Per user and day of event time: visits, providers and traffic."""
    daily = with_event_time(log).withColumn("day", F.to_date("event_time"))
    return daily.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("access_count"),
        F.count_distinct("sp_name").alias("provider_count"),
        F.sum("upload").cast("bigint").alias("upload"),
        F.sum("download").cast("bigint").alias("download"),
    )


def user_traffic_anomalies(log: DataFrame, min_hours: int = 24, sigmas: float = 3.0) -> DataFrame:
    """User-hours whose traffic exceeds the user's hourly mean by > ``sigmas`` std.

    Mean and population standard deviation are over the hours with records,
    for users with at least ``min_hours`` of them. Both are per-user
    aggregates joined back, so no window holds a user's hours.
    """
    timed = with_event_time(log).withColumn("hour", _hour("event_time"))
    hourly = timed.groupBy("user_id", "hour").agg(
        F.sum(F.col("upload") + F.col("download")).cast("bigint").alias("total")
    )
    stats = (
        hourly.groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("hours"),
            F.avg(F.col("total").cast("double")).alias("mean"),
            F.stddev_pop(F.col("total").cast("double")).alias("stddev"),
        )
        .filter((F.col("hours") >= min_hours) & (F.col("stddev") > 0))
    )
    return (
        hourly.join(stats, "user_id")
        .filter(F.col("total") > F.col("mean") + F.lit(sigmas) * F.col("stddev"))
        .select("user_id", "hour", "total", "mean", "stddev")
    )


def provider_bill(log: DataFrame, interval_seconds: int = 300, free_intervals: int = 14) -> DataFrame:
    """Billable traffic per provider and day: the greatest five-minute sum left
    once the ``free_intervals`` greatest of the day are set aside (the 95th percentile).

    Resent lines must have been removed. Intervals without records count as 0.
    """
    per_day = 86400 // interval_seconds
    second = wall_clock_seconds(F.col("event_time"))
    sums = with_event_time(log).groupBy("sp_name", F.floor(second / interval_seconds).alias("interval")).agg(
        F.sum("upload").alias("up"), F.sum("download").alias("down")
    )
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("interval") / per_day).cast("int"))
    days = sums.groupBy("sp_name", day.alias("day")).agg(F.collect_list("up").alias("up"), F.collect_list("down").alias("down"))

    def charged(sums: F.Column) -> F.Column:
        idle = F.array_repeat(F.lit(0).cast("bigint"), F.lit(per_day) - F.size(sums))
        return F.get(F.sort_array(F.concat(sums, idle), asc=False), free_intervals)

    bill = days.select("sp_name", "day", charged(F.col("up")).alias("upload_p95"), charged(F.col("down")).alias("download_p95"))
    return bill.withColumn("billable_bytes", F.greatest("upload_p95", "download_p95"))


def late_lines_report(log: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Records stamped more than ``max_lag_seconds`` before a record that
    arrived earlier in the same file (arrival order = byte offset order).

    The running maximum time is computed per 64 MiB block of each file and
    carried across blocks, so a large file is not scanned by one task.
    """
    timed = with_event_time(log)
    block = F.floor(F.col("byte_offset") / F.lit(FILE_BLOCK_BYTES)).cast("bigint")
    scanned = running_aggregate(
        timed, "event_time", "max", ["byte_offset"], group=["file_name"], name="_latest", block=block
    )
    lag = _seconds_between(F.col("_latest"), F.col("event_time"))
    return (
        scanned.filter(F.col("_latest").isNotNull() & (lag > max_lag_seconds))
        .select(
            "file_name",
            "byte_offset",
            "user_id",
            "sp_name",
            F.col("event_time").alias("time"),
            lag.cast("bigint").alias("lag_seconds"),
        )
    )


# The same results as DuckDB SQL over the raw ``access_lines`` view, for the tests.
HOURLY_PROVIDER_TRAFFIC_SQL = f"""{TIMED_CTE}
SELECT sp_name, date_trunc('hour', ts) AS hour, count(*) AS access_count, count(DISTINCT user_id) AS user_count,
       CAST(sum(upload) AS BIGINT) AS upload, CAST(sum(download) AS BIGINT) AS download
FROM timed GROUP BY ALL"""

DAILY_ACTIVE_USERS_SQL = f"""{TIMED_CTE}, firsts AS (
  SELECT user_id, min(CAST(ts AS DATE)) AS day FROM timed GROUP BY user_id
), active AS (
  SELECT CAST(ts AS DATE) AS day, count(DISTINCT user_id) AS active_users, count(*) AS access_count
  FROM timed GROUP BY ALL
)
SELECT a.day, a.active_users, CAST(coalesce(n.new_users, 0) AS BIGINT) AS new_users, a.access_count
FROM active a LEFT JOIN (SELECT day, count(*) AS new_users FROM firsts GROUP BY day) n USING (day)"""

USER_PROVIDER_FIRST_LAST_SEEN_SQL = f"""{TIMED_CTE}
SELECT user_id, sp_name, min(ts) AS first_seen, max(ts) AS last_seen,
       count(DISTINCT CAST(ts AS DATE)) AS active_days, count(*) AS access_count
FROM timed GROUP BY ALL"""

USER_DAILY_TRAFFIC_SQL = f"""{TIMED_CTE}
SELECT user_id, CAST(ts AS DATE) AS day, count(*) AS access_count, count(DISTINCT sp_name) AS provider_count,
       CAST(sum(upload) AS BIGINT) AS upload, CAST(sum(download) AS BIGINT) AS download
FROM timed GROUP BY ALL"""

USER_TRAFFIC_ANOMALIES_SQL = f"""{TIMED_CTE}, hourly AS (
  SELECT user_id, date_trunc('hour', ts) AS hour, CAST(sum(upload + download) AS BIGINT) AS total
  FROM timed GROUP BY ALL
), stats AS (
  SELECT user_id, count(*) AS hours, avg(total) AS mean, stddev_pop(total) AS stddev FROM hourly GROUP BY user_id
)
SELECT h.user_id, h.hour, h.total, s.mean, s.stddev
FROM hourly h JOIN stats s USING (user_id)
WHERE s.hours >= 24 AND s.stddev > 0 AND h.total > s.mean + 3 * s.stddev"""

LATE_LINES_REPORT_SQL = f"""{TIMED_CTE}, scanned AS (
  SELECT *, max(ts) OVER (PARTITION BY file_name ORDER BY byte_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM timed
)
SELECT file_name, byte_offset, user_id, sp_name, ts AS time,
       CAST(date_diff('second', ts, latest) AS BIGINT) AS lag_seconds
FROM scanned WHERE latest IS NOT NULL AND date_diff('second', ts, latest) > 3600"""

PROVIDER_BILL_SQL = f"""{TIMED_CTE}, days AS (
  SELECT DISTINCT sp_name, CAST(ts AS DATE) AS day FROM timed
), slots AS (
  SELECT sp_name, day, unnest(range(288)) AS slot FROM days
), sums AS (
  SELECT sp_name, CAST(ts AS DATE) AS day, (hour(ts) * 60 + minute(ts)) // 5 AS slot, sum(upload) AS up, sum(download) AS down
  FROM (SELECT DISTINCT line, sp_name, ts, upload, download FROM timed) GROUP BY ALL
), ranked AS (
  SELECT sp_name, day, coalesce(up, 0) AS up, coalesce(down, 0) AS down,
         row_number() OVER (PARTITION BY sp_name, day ORDER BY coalesce(up, 0) DESC) AS by_up,
         row_number() OVER (PARTITION BY sp_name, day ORDER BY coalesce(down, 0) DESC) AS by_down
  FROM slots LEFT JOIN sums USING (sp_name, day, slot)
)
SELECT sp_name, day, CAST(max(up) FILTER (by_up = 15) AS BIGINT) AS upload_p95,
       CAST(max(down) FILTER (by_down = 15) AS BIGINT) AS download_p95,
       greatest(upload_p95, download_p95) AS billable_bytes
FROM ranked GROUP BY sp_name, day"""
