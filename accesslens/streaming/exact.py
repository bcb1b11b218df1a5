"""Windowed reports over arriving log files whose result does not depend on batches.

Files arrive in the order of their names (the part after the last ``/``);
files of one name arrive together. A record is too late, and dropped, if its
time is more than an hour before the greatest time in files that arrived
earlier. A watermark moves with the micro-batches instead, so what it drops
depends on how files fall into them.

Every micro-batch writes three folders under ``root``, each named by the batch
and replaced if the batch is repeated: ``open`` holds what later records may
still change, ``marks`` the greatest times so far, and ``closed`` the rows that
are final. ``read_closed`` reads those; at the end of the input, ``read_all``
adds what is still open.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslens.functions.values import hour_of, wall_clock_seconds
from accesslens.operators.sessions import SESSION_GAP_SECONDS, joined_spans, merge_runs, session_runs, sessions_cte, summarised
from accesslens.operators.timeline import with_event_time
from accesslens.session import work_dir
from accesslens.sources.access_log import TIMED_CTE, classify_access_lines
from accesslens.streaming.jobs import quarantine_stream, read_line_stream, start_stream

LATENESS_SECONDS = 3600
#: A user who shows no record for longer than this has fallen silent.
SILENCE_SECONDS = 86400
#: At about 200 bytes a name, this many file names take some 20 MB.
BROADCAST_FILES = 100_000
MARKS = "name string, latest bigint"


@dataclass
class Report:
    """How records become open rows, how those merge, when they close and what they show."""

    begin: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    ends: Callable[[], Column]
    result: Callable[[DataFrame], DataFrame]
    #: Whether an open row counts when the input ends at that second. By default all do.
    counts: Callable[[int], Column] = lambda end: F.lit(True)


def _traffic(rows: DataFrame, count: Column) -> DataFrame:
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("upload", "download")]
    return rows.groupBy("sp_name", "hour", "user_id").agg(count.cast("bigint").alias("access_count"), *sums)


def _hours(rows: DataFrame) -> DataFrame:
    sums = {c: F.sum(c).cast("bigint").alias(c) for c in ("access_count", "upload", "download")}
    return rows.groupBy("sp_name", "hour").agg(
        sums["access_count"], F.count(F.lit(1)).alias("user_count"), sums["upload"], sums["download"]
    )


HOURLY = Report(
    begin=lambda log: _traffic(log.withColumn("hour", hour_of(F.col("event_time"))), F.count(F.lit(1))),
    merge=lambda rows: _traffic(rows, F.sum("access_count")),
    ends=lambda: wall_clock_seconds(F.col("hour")) + 3600,
    result=_hours,
)

SESSIONS = Report(
    begin=session_runs,
    merge=merge_runs,
    # A record that comes exactly one gap after the last one still joins.
    ends=lambda: wall_clock_seconds(F.col("last")) + SESSION_GAP_SECONDS + 1,
    result=summarised,
)

SILENCES = Report(
    # Visits within an hour cannot be a silence apart.
    begin=lambda log: log.groupBy("user_id", hour_of(F.col("event_time")).alias("hour")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last")
    ).drop("hour"),
    merge=lambda spans: joined_spans(spans, SILENCE_SECONDS),
    ends=lambda: wall_clock_seconds(F.col("last")) + SILENCE_SECONDS + 1,
    result=lambda spans: spans.select("user_id", F.col("last").alias("silent_since")),
    counts=lambda end: wall_clock_seconds(F.col("last")) + SILENCE_SECONDS < end,
)


def _in_time(records: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame, int | None]:
    """Records in time, the marks to carry on, and the second before which nothing can follow."""
    own = records.groupBy("name").agg(F.max("second").alias("latest"))
    by_name = marks.unionByName(own).groupBy("name").agg(F.max("latest").alias("latest"))
    # One row per file of the batch, not of the whole log.
    earlier = Window.orderBy("name").rowsBetween(Window.unboundedPreceding, -1)
    limits = by_name.withColumn("before", F.max("latest").over(earlier)).checkpoint()
    if limits.isEmpty():
        return records, marks, None
    last = limits.orderBy(F.col("name").desc()).first()
    # More files of the last name may still come, so its own greatest time does not count yet.
    carried = [(last["name"], last["latest"])] + ([("", last["before"])] if last["before"] is not None else [])
    names = limits.select("name", "before")
    few = limits.count() <= BROADCAST_FILES
    joined = records.join(F.broadcast(names) if few else names, "name")
    kept = joined.filter(F.col("before").isNull() | (F.col("second") >= F.col("before") - LATENESS_SECONDS))
    bound = None if last["before"] is None else last["before"] - LATENESS_SECONDS
    return kept, records.sparkSession.createDataFrame(carried, MARKS), bound


def _advance(report: Report, root: str) -> Callable[[DataFrame, int], None]:
    def step(log: DataFrame, batch: int) -> None:
        spark = log.sparkSession
        timed = with_event_time(log).withColumn("second", wall_clock_seconds(F.col("event_time")))
        records = timed.withColumn("name", F.substring_index("file_name", "/", -1))
        marks = spark.read.schema(MARKS).parquet(f"{root}/marks/batch={batch - 1}") if batch else spark.createDataFrame([], MARKS)
        kept, carried, bound = _in_time(records, marks)
        rows = report.begin(kept)
        if batch:
            before = spark.read.schema(rows.schema).parquet(f"{root}/open/batch={batch - 1}")
            rows = before.unionByName(rows)
        rows = report.merge(rows).checkpoint()
        final = report.ends() <= F.lit(bound) if bound is not None else F.lit(False)
        report.result(rows.filter(final)).write.mode("overwrite").parquet(f"{root}/closed/batch={batch}")
        rows.filter(~final).write.mode("overwrite").parquet(f"{root}/open/batch={batch}")
        carried.coalesce(1).write.mode("overwrite").parquet(f"{root}/marks/batch={batch}")

    return step


def start_report(
    spark: SparkSession,
    report: Report,
    source: str,
    root: str,
    input_format: str = "text",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Keep ``report`` (``HOURLY``, ``SESSIONS`` or ``SILENCES``) under ``root`` as files land in ``source``.

    Subfolders are read too. Malformed lines go to ``<root>/malformed``.
    """
    work_dir(spark)
    root = root.rstrip("/")
    lines = read_line_stream(spark, source, input_format, max_files_per_trigger)
    log = classify_access_lines(lines, "tab", statuses=["valid"])
    writer = log.writeStream.foreachBatch(_advance(report, root))
    return [
        start_stream(writer, f"{root}/checkpoint/report", trigger),
        quarantine_stream(lines, f"{root}/malformed", f"{root}/checkpoint/malformed", trigger, "tab"),
    ]


def read_closed(spark: SparkSession, root: str) -> DataFrame:
    """Rows that no record in time can change any more."""
    return spark.read.parquet(f"{root.rstrip('/')}/closed").drop("batch")


def read_all(spark: SparkSession, report: Report, root: str) -> DataFrame:
    """All rows once the input has ended: the closed ones and those still open that count."""
    rows = spark.read.parquet(f"{root.rstrip('/')}/open")
    marks = spark.read.parquet(f"{root.rstrip('/')}/marks")
    last, end = marks.groupBy("batch").agg(F.max("latest")).orderBy(F.col("batch").desc()).first() or (0, 0)
    left = rows.filter((F.col("batch") == last) & report.counts(end))
    return read_closed(spark, root).unionByName(report.result(left.drop("batch")))


# The same results as DuckDB SQL over the raw ``access_lines`` view, for the tests.
_IN_TIME = f"""{TIMED_CTE}, named AS (
  SELECT *, regexp_extract(file_name, '[^/]*$') AS name FROM timed
), limits AS (
  SELECT name, max(max(ts)) OVER (ORDER BY name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM named GROUP BY name
), in_time AS (
  SELECT named.* FROM named JOIN limits USING (name) WHERE before IS NULL OR ts >= before - INTERVAL 1 HOUR
)"""

HOURLY_IN_TIME_SQL = f"""{_IN_TIME}
SELECT sp_name, date_trunc('hour', ts) AS hour, count(*) AS access_count, count(DISTINCT user_id) AS user_count,
       CAST(sum(upload) AS BIGINT) AS upload, CAST(sum(download) AS BIGINT) AS download
FROM in_time GROUP BY ALL"""

SESSIONS_IN_TIME_SQL = f"{_IN_TIME}, {sessions_cte('in_time')}\nSELECT * FROM sessions"

SILENCES_SQL = f"""{_IN_TIME}, followed AS (
  SELECT user_id, ts, coalesce(lead(ts) OVER (PARTITION BY user_id ORDER BY ts), (SELECT max(ts) FROM in_time)) AS next
  FROM (SELECT DISTINCT user_id, ts FROM in_time)
)
SELECT user_id, ts AS silent_since FROM followed WHERE next > ts + INTERVAL 86400 SECOND"""
