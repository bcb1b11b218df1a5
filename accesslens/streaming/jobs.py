"""Structured Streaming jobs over arriving log and text files.

Sources are folders where collectors land files: line tables
(file_name, byte_offset, line) in Parquet, or raw text files in any subfolder
(``input_format="text"``). Every job keeps its progress (and aggregation
state) in a checkpoint folder and can be stopped and restarted at any
point:

* Running totals use Spark's state store in ``update`` mode. Each
  micro-batch writes the keys it changed to ``<table>/batch_id=<n>/``,
  replacing that folder if the batch is replayed after a failure, so a key's
  current row is its row from the greatest batch (``read_latest``).
* Routed and ingested lines go to file sinks, which commit each batch's
  files together with the progress, so a restart writes nothing twice.
* Windowed reports close hours and sessions with an event-time watermark
  and drop lines that arrive later than it allows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslens.functions.text import whitespace_tokens
from accesslens.functions.values import instant_wall_clock, parse_event_time, wall_clock_instant
from accesslens.operators.traffic import provider_bucket
from accesslens.sources.access_log import QUARANTINE_COLUMNS, RECORD_COLUMNS, classify_access_lines
from accesslens.sources.lines import LINE_SCHEMA, read_or_empty
from accesslens.sources.raw_files import arriving_files, file_lines

SUMMARY_KEYS = ["user_id", "sp_name"]


def read_line_stream(
    spark: SparkSession, path: str, input_format: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Arriving files as a stream of (file_name, byte_offset, line) rows.

    Line tables keep their own locations; for raw text they come from the files.
    """
    if input_format == "text":
        files = arriving_files(spark, path, max_files_per_trigger)
        return file_lines(files, F.col("_metadata.file_path"), any_end=False)
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.schema(LINE_SCHEMA).format(input_format).load(path)


def start_stream(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Start a stream writer that keeps its progress in ``checkpoint``."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _write_changed_keys(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/batch_id={batch_id}")

    return write


def current_rows(
    spark: SparkSession,
    root: str,
    schema: str,
    keys: Sequence[str],
    before: int | None = None,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Per key, the row of its greatest batch (below ``before``, if given), with that batch.

    ``keep`` may filter the rows first, by columns that never change for a key.
    """
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(root)
    upto = read_or_empty(spark, f"{root}/_compacted/done", "upto bigint").agg(F.max("upto")).first()[0]
    if upto is not None:
        stored = spark.read.schema(rows.schema).parquet(f"{root}/_compacted/upto={upto}")
        rows = rows.filter(F.col("batch_id") > upto).unionByName(stored)
    if before is not None:
        rows = rows.filter(F.col("batch_id") < before)
    rows = keep(rows) if keep else rows
    values = [c for c in rows.columns if c not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_latest(spark: SparkSession, table_path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """Current rows of a table kept by ``update``-mode streams: per key, the
    row written by the greatest batch."""
    return current_rows(spark, table_path.rstrip("/"), schema, keys).drop("batch_id")


def compact_latest(spark: SparkSession, table_path: str, schema: str, keys: Sequence[str]) -> None:
    """Store the current rows, so that ``read_latest`` only adds the batches after them.

    The last batch may still be repeated and is left out. Folders of the
    batches before it are not read again and may be removed.
    """
    root = table_path.rstrip("/")
    last = spark.read.schema(f"{schema}, batch_id bigint").parquet(root).agg(F.max("batch_id")).first()[0]
    if last:
        current_rows(spark, root, schema, keys, before=last).write.mode("overwrite").parquet(f"{root}/_compacted/upto={last - 1}")
        done = spark.range(last - 1, last).toDF("upto")
        done.coalesce(1).write.mode("append").parquet(f"{root}/_compacted/done")


def _updating_totals(
    totals: DataFrame, table_path: str, checkpoint: str, trigger: dict | None
) -> StreamingQuery:
    writer = totals.writeStream.outputMode("update").foreachBatch(_write_changed_keys(table_path))
    return start_stream(writer, checkpoint, trigger)


def quarantine_stream(lines: DataFrame, path: str, checkpoint: str, trigger: dict | None, layout: str) -> StreamingQuery:
    """Append malformed lines, with reasons, to ``path``."""
    bad = classify_access_lines(lines, layout, statuses=["malformed"]).select(*QUARANTINE_COLUMNS)
    return start_stream(bad.writeStream.format("parquet").option("path", path), checkpoint, trigger)


def access_summary_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    input_format: str = "parquet",
) -> list[StreamingQuery]:
    """Per-(user, provider) visits and traffic, updated every micro-batch;
    malformed lines are appended to ``quarantine_path``."""
    lines = read_line_stream(spark, source, input_format, max_files_per_trigger)
    log = classify_access_lines(lines, "tab", statuses=["valid"])
    totals = log.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("access_count"),
        F.sum("upload").cast("bigint").alias("upload"),
        F.sum("download").cast("bigint").alias("download"),
    )
    root = checkpoint.rstrip("/")
    return [
        _updating_totals(totals, table_path, f"{root}/summary", trigger),
        quarantine_stream(lines, quarantine_path, f"{root}/quarantine", trigger, "tab"),
    ]


def distinct_users_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    input_format: str = "parquet",
) -> StreamingQuery:
    """Exact distinct users per provider: pairs are deduplicated in the state
    store, so a user seen again never counts twice."""
    lines = read_line_stream(spark, source, input_format, max_files_per_trigger)
    log = classify_access_lines(lines, "tab", statuses=["valid"])
    counts = log.select(*SUMMARY_KEYS).dropDuplicates(SUMMARY_KEYS).groupBy("sp_name").agg(
        F.count(F.lit(1)).alias("user_count")
    )
    return _updating_totals(counts, table_path, checkpoint, trigger)


def word_count_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    input_format: str = "parquet",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running token counts (whitespace tokens, exact strings)."""
    lines = read_line_stream(spark, source, input_format, max_files_per_trigger)
    counts = lines.select(F.explode(whitespace_tokens(F.col("line"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("word_count")
    )
    return _updating_totals(counts, table_path, checkpoint, trigger)


def provider_binning_stream(
    spark: SparkSession,
    source: str,
    output_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    input_format: str = "parquet",
) -> list[StreamingQuery]:
    """Route arriving valid lines (whitespace layout) into one folder per
    provider bucket, each line with its source location."""
    lines = read_line_stream(spark, source, input_format, max_files_per_trigger)
    log = classify_access_lines(lines, "whitespace", statuses=["valid"])
    routed = log.select(
        "line", "file_name", "byte_offset", provider_bucket(F.col("sp_name")).alias("bucket")
    )
    root = checkpoint.rstrip("/")
    def write(batch: DataFrame, batch_id: int) -> None:
        # Small buckets get one file each; a hot one is split over several writers.
        batch.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(
            f"{output_path.rstrip('/')}/batch_id={batch_id}"
        )

    sink = routed.writeStream.foreachBatch(write)
    return [
        start_stream(sink, f"{root}/bins", trigger),
        quarantine_stream(lines, quarantine_path, f"{root}/quarantine", trigger, "whitespace"),
    ]


def read_bins(spark: SparkSession, output_path: str) -> DataFrame:
    """Routed lines back as (bucket, line, file_name, byte_offset); bucket
    names stay strings and the empty bucket reads back as ''."""
    rows = spark.read.schema("line string, file_name string, byte_offset bigint, bucket string").parquet(
        output_path
    )
    return rows.select(F.coalesce("bucket", F.lit("")).alias("bucket"), "line", "file_name", "byte_offset")


def access_ingest_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    input_format: str = "parquet",
) -> list[StreamingQuery]:
    """Append typed records and quarantined lines as files arrive."""
    lines = read_line_stream(spark, source, input_format, max_files_per_trigger)
    typed = classify_access_lines(lines, "tab", statuses=["valid"]).select(*RECORD_COLUMNS)
    root = checkpoint.rstrip("/")
    return [
        start_stream(typed.writeStream.format("parquet").option("path", table_path), f"{root}/typed", trigger),
        quarantine_stream(lines, quarantine_path, f"{root}/quarantine", trigger, "tab"),
    ]


def _timed_log(lines: DataFrame, lateness: str) -> DataFrame:
    log = classify_access_lines(lines, "tab", statuses=["valid"])
    timed = log.withColumn("event_time", wall_clock_instant(parse_event_time(F.col("time"))))
    return timed.filter(F.col("event_time").isNotNull()).withWatermark("event_time", lateness)


def hourly_traffic_watermarked(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint: str,
    lateness: str = "2 hours",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    input_format: str = "parquet",
) -> StreamingQuery:
    """Each provider's hourly visits and traffic, emitted once the watermark
    (latest event time minus ``lateness``) passes the hour's end; lines
    older than the watermark are dropped."""
    lines = read_line_stream(spark, source, input_format, max_files_per_trigger)
    hourly = _timed_log(lines, lateness).groupBy(F.window("event_time", "1 hour"), "sp_name").agg(
        F.count(F.lit(1)).alias("access_count"),
        F.approx_count_distinct("user_id").alias("approx_users"),
        F.sum("upload").cast("bigint").alias("upload"),
        F.sum("download").cast("bigint").alias("download"),
    )
    out = hourly.select(
        "sp_name",
        instant_wall_clock(F.col("window.start")).alias("hour"),
        "access_count",
        "approx_users",
        "upload",
        "download",
    )
    return start_stream(out.writeStream.outputMode("append").format("parquet").option("path", output_path), checkpoint, trigger)


def _session_gap(gap_seconds: int) -> Column:
    # Session windows are half-open: a record exactly ``gap_seconds`` after
    # the previous one must still join, so the window reaches one second on.
    return F.session_window("event_time", f"{gap_seconds + 1} seconds")


def user_sessions_stream(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint: str,
    gap_seconds: int = 1800,
    lateness: str = "2 hours",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    input_format: str = "parquet",
) -> StreamingQuery:
    """Finished user sessions (inactivity gap ``gap_seconds``), emitted once
    the watermark passes a session's end."""
    lines = read_line_stream(spark, source, input_format, max_files_per_trigger)
    sessions = _timed_log(lines, lateness).groupBy("user_id", _session_gap(gap_seconds)).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).alias("access_count"),
        F.size(F.collect_set("sp_name")).cast("bigint").alias("provider_count"),
        F.sum("upload").cast("bigint").alias("upload"),
        F.sum("download").cast("bigint").alias("download"),
    )
    out = sessions.select(
        "user_id",
        instant_wall_clock(F.col("session_start")).alias("session_start"),
        instant_wall_clock(F.col("session_end")).alias("session_end"),
        "access_count",
        "provider_count",
        "upload",
        "download",
    )
    return start_stream(out.writeStream.outputMode("append").format("parquet").option("path", output_path), checkpoint, trigger)
