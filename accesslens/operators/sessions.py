"""User sessions: visits with no gap longer than thirty minutes between them.

A gateway account can hold a large share of the log. Visits are therefore
combined per second first, and cut per user and day, so that a task sees one
day of a user at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.values import instant_wall_clock, wall_clock_seconds
from accesslens.operators.timeline import with_event_time
from accesslens.session import work_dir
from accesslens.sources.access_log import TIMED_CTE

SESSION_GAP_SECONDS = 1800
DAY_SECONDS = 86400
HOUR_SECONDS = 3600


def _checkpoint(df: DataFrame) -> DataFrame:
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _numbered(df: DataFrame, keys: list[str], start: str, end: str, gap_seconds: int) -> DataFrame:
    """``_run`` counts the rows so far that start over a gap after everything before them."""
    order = Window.partitionBy(*keys).orderBy(start)
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    gap = wall_clock_seconds(F.col(start)) - wall_clock_seconds(reached)
    flagged = df.withColumn("_new", F.when(gap <= gap_seconds, 0).otherwise(1))
    return flagged.withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))


def joined_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """(user_id, first, last): time spans of a user joined where no gap lies between them."""
    runs = _numbered(spans, ["user_id"], "first", "last", gap_seconds).groupBy("user_id", "_run")
    return runs.agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_run")


def session_runs(timed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Visits with an ``event_time``, cut into runs without a gap within each user and day."""
    visits = timed.groupBy("user_id", "event_time", "sp_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("upload").alias("up"), F.sum("download").alias("down")
    )
    days = visits.withColumn("day", F.to_date("event_time"))
    runs = _numbered(days, ["user_id", "day"], "event_time", "event_time", gap_seconds).groupBy("user_id", "day", "_run")
    return runs.agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        F.sum("n").alias("n"),
        F.sum("up").alias("up"),
        F.sum("down").alias("down"),
        F.collect_set("sp_name").alias("providers"),
    ).drop("day", "_run")


def merge_runs(runs: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Runs of a user joined where no gap lies between them."""
    merged = _numbered(runs, ["user_id"], "first", "last", gap_seconds).groupBy("user_id", "_run").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n").alias("n"),
        F.sum("up").alias("up"),
        F.sum("down").alias("down"),
        F.array_distinct(F.flatten(F.collect_list("providers"))).alias("providers"),
    )
    return merged.drop("_run")


def summarised(runs: DataFrame) -> DataFrame:
    """One row per session from its run."""
    return runs.select(
        "user_id",
        F.col("first").alias("session_start"),
        F.col("last").alias("session_end"),
        F.col("n").alias("access_count"),
        F.size("providers").cast("bigint").alias("provider_count"),
        F.col("up").cast("bigint").alias("upload"),
        F.col("down").cast("bigint").alias("download"),
    )


def user_sessions(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Each user's activity cut at gaps longer than ``gap_seconds``.

    Days are cut into runs first. Runs that touch across midnight are then
    merged from their first and last times, over one row per run.
    """
    return summarised(merge_runs(session_runs(with_event_time(log), gap_seconds), gap_seconds))


def _with_visit_before(visits: DataFrame, gap_seconds: int) -> DataFrame:
    """Distinct visits (user_id, event_time, sp_name) with ``from_sp``, the provider of the user's visit
    before within ``gap_seconds``, or null, and with their ``second`` and ``day`` on the calendar.

    Each day only needs the last ``gap_seconds`` of the day before, so a task
    sees one day of a user at a time.
    """
    second = wall_clock_seconds(F.col("event_time"))
    day = F.floor(second / DAY_SECONDS)
    days = F.array_distinct(F.array(day, F.floor((second + gap_seconds) / DAY_SECONDS)))
    placed = visits.select("*", second.alias("second"), day.alias("own_day"), F.explode(days).alias("day"))
    order = Window.partitionBy("user_id", "day").orderBy("second", "sp_name")
    near = F.col("second") - F.lag("second").over(order) <= gap_seconds
    before = placed.withColumn("from_sp", F.when(near, F.lag("sp_name").over(order)))
    return before.filter(F.col("day") == F.col("own_day")).drop("own_day")


def provider_transitions(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Moves from one provider to the next within sessions, per pair of providers."""
    visits = with_event_time(log).select("user_id", "event_time", "sp_name").distinct()
    moves = _with_visit_before(visits, gap_seconds).select("user_id", "from_sp", F.col("sp_name").alias("to_sp")).filter(
        "from_sp <> to_sp"
    )
    per_user = moves.groupBy("from_sp", "to_sp", "user_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = per_user.groupBy("from_sp", "to_sp").agg(
        F.sum("n").cast("bigint").alias("move_count"), F.count(F.lit(1)).alias("user_count")
    )
    away = F.sum("move_count").over(Window.partitionBy("from_sp"))
    return pairs.withColumn("share", F.col("move_count") / away)


def session_steps(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Steps (user_id, session_start, second, sp_name, begins) of the sessions that ``user_sessions`` finds.

    Visits of a session are in order of time and, at equal times, of provider; directly repeated
    providers are one step. ``begins`` marks the first step of each session. ``session_start`` and
    ``second`` count from 1970 on the calendar.
    """
    visits = with_event_time(log).select("user_id", "event_time", "sp_name").distinct()
    placed = _with_visit_before(visits, gap_seconds).withColumn("begins", F.col("from_sp").isNull())
    so_far = Window.partitionBy("user_id", "day").orderBy("second", "sp_name").rowsBetween(Window.unboundedPreceding, 0)
    started = placed.withColumn("started", F.max(F.when(F.col("begins"), F.col("second"))).over(so_far))
    steps = _checkpoint(
        started.filter("begins or from_sp <> sp_name").select("user_id", "day", "started", "second", "sp_name", "begins")
    )
    # A session that is open at midnight started on the last day before that has a start.
    earlier = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = steps.groupBy("user_id", "day").agg(F.max("started").alias("last")).select(
        "user_id", "day", F.last("last", ignorenulls=True).over(earlier).alias("open")
    )
    found = steps.join(days.hint("merge"), ["user_id", "day"])
    return found.select("user_id", F.coalesce("started", "open").alias("session_start"), "second", "sp_name", "begins")


def peak_concurrent_sessions(log: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """For every hour, the most sessions open in one second, and the first such second.

    Sessions become +1 at their first second and -1 after their last. Each
    hour adds these up from the number open when it began, which comes from
    one row per hour. Hours in which nothing starts or ends are filled in.
    """
    sessions = user_sessions(log, gap_seconds)
    start, end = wall_clock_seconds(F.col("session_start")), wall_clock_seconds(F.col("session_end"))
    step = F.explode(F.array(F.struct(start.alias("s"), F.lit(1).alias("d")), F.struct((end + 1).alias("s"), F.lit(-1).alias("d"))))
    hour = F.floor(F.col("second") / HOUR_SECONDS)
    steps = sessions.select(step.alias("e")).groupBy(F.col("e.s").alias("second")).agg(F.sum("e.d").alias("change"))
    steps = steps.withColumn("hour", hour)
    # One row per hour of the calendar that the log covers, whatever its size.
    hours = Window.orderBy("hour")
    opened = steps.groupBy("hour").agg(F.sum("change").alias("change")).select(
        "hour", F.sum("change").over(hours).alias("after"), "change", F.lead("hour").over(hours).alias("next")
    )
    quiet = F.when((F.col("after") > 0) & (F.col("next") > F.col("hour") + 1), F.sequence(F.col("hour") + 1, F.col("next") - 1))
    begun = opened.select("hour", (F.col("after") - F.col("change")).alias("change")).unionByName(
        opened.select(F.explode(quiet).alias("hour"), F.col("after").alias("change"))
    )
    # What is open when an hour begins counts as a step in its first second.
    all_steps = steps.unionByName(begun.withColumn("second", F.col("hour") * HOUR_SECONDS)).groupBy("hour", "second").agg(
        F.sum("change").alias("change")
    )
    running = F.sum("change").over(Window.partitionBy("hour").orderBy("second"))
    peaks = all_steps.select("hour", "second", running.alias("open")).groupBy("hour").agg(
        F.max(F.struct(F.col("open"), (-F.col("second")).alias("before"))).alias("peak")
    )
    clock = lambda seconds: instant_wall_clock(F.timestamp_seconds(seconds))
    return peaks.filter("peak.open > 0").select(
        clock(F.col("hour") * HOUR_SECONDS).alias("hour"),
        F.col("peak.open").cast("bigint").alias("peak_sessions"),
        clock(-F.col("peak.before")).alias("peak_at"),
    )


# The same results as DuckDB SQL over the raw ``access_lines`` view, for the tests.
def sessions_cte(records: str) -> str:
    """The CTEs ``numbered`` (records with their session) and ``sessions`` over the CTE ``records``."""
    return f"""ordered AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR date_diff('second', lag(ts) OVER w, ts) > 1800
                 THEN 1 ELSE 0 END AS starts
  FROM {records} WINDOW w AS (PARTITION BY user_id ORDER BY ts)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY ts, starts DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM ordered
), sessions AS (
  SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS access_count,
         count(DISTINCT sp_name) AS provider_count,
         CAST(sum(upload) AS BIGINT) AS upload, CAST(sum(download) AS BIGINT) AS download
  FROM numbered GROUP BY user_id, sid
)"""


_SESSIONS = f"{TIMED_CTE}, {sessions_cte('timed')}"

USER_SESSIONS_SQL = f"{_SESSIONS}\nSELECT * FROM sessions"

PROVIDER_TRANSITIONS_SQL = f"""{_SESSIONS}, steps AS (
  SELECT user_id, lag(sp_name) OVER w AS from_sp, sp_name AS to_sp
  FROM numbered WINDOW w AS (PARTITION BY user_id, sid ORDER BY ts, sp_name)
), moves AS (
  SELECT from_sp, to_sp, count(*) AS move_count, count(DISTINCT user_id) AS user_count
  FROM steps WHERE from_sp <> to_sp GROUP BY ALL
)
SELECT *, move_count / sum(move_count) OVER (PARTITION BY from_sp) AS share FROM moves"""

# The number of open sessions can only rise when one starts, so an hour's peak
# lies at its first second or at a session's start.
PEAK_CONCURRENT_SESSIONS_SQL = f"""{_SESSIONS}, moments AS (
  SELECT session_start AS moment FROM sessions
  UNION
  SELECT unnest(generate_series(date_trunc('hour', session_start), session_end, INTERVAL 1 HOUR)) FROM sessions
), opened AS (
  SELECT moment, count(*) AS n FROM moments JOIN sessions ON session_start <= moment AND session_end >= moment GROUP BY moment
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date_trunc('hour', moment) ORDER BY n DESC, moment) AS i FROM opened
)
SELECT date_trunc('hour', moment) AS hour, n AS peak_sessions, moment AS peak_at FROM ranked WHERE i = 1"""
