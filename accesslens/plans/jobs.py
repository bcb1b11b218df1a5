"""Path-to-path batch jobs: read log or text files, compute, write text.

Each job takes an input path (raw text files by default, or a landed line
table with ``input_format="parquet"``) and an output path, writes its result
and returns the result as a DataFrame. Jobs that parse access logs write the
lines they could not parse to ``<output>/_malformed`` (file name, offset,
line, reason); Spark readers skip folders starting with ``_``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.functions.text import whitespace_tokens
from accesslens.functions.values import parse_event_time
from accesslens.operators.ranking import sort_by_user_traffic
from accesslens.operators.timeline import provider_bill, with_event_time
from accesslens.operators.traffic import (
    access_summary,
    count_by_provider,
    distinct_pairs,
    pair_count,
    user_provider_profile,
    with_provider_bucket,
)
from accesslens.operators.words import word_count
from accesslens.session import work_dir
from accesslens.sources.access_log import QUARANTINE_COLUMNS, classify_access_lines, parse_access_lines
from accesslens.sources.lines import read_lines
from accesslens.sources.pairs import parse_pair_lines, with_tag_at_time
from accesslens.sources.writers import (
    guard_output,
    read_by_provider,
    write_by_provider,
    write_key_value,
    write_records,
)

REJECTS = "_malformed"
PROFILE_COLUMNS = ["access_count", "user_id", "server_ip", "host_name", "sp_name", "upload", "download"]
TAGGED_COLUMNS = ["file_name", "byte_offset", "day", "time", "user_id", "sp_name", "upload", "download", "tag"]


def _read_log(
    spark: SparkSession, path: str, layout: str, input_format: str, with_offsets: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Valid records and malformed lines. Only the malformed lines carry their
    byte offsets, unless the job returns those of the records too."""
    log = parse_access_lines(read_lines(spark, path, input_format, with_offsets), layout)
    malformed = read_lines(
        spark, path, input_format, keep=lambda lines: classify_access_lines(lines, layout, statuses=["malformed"])
    )
    return log, malformed.select(*QUARANTINE_COLUMNS)


def _set_aside(malformed: DataFrame, output_path: str) -> None:
    malformed.write.mode("errorifexists").parquet(f"{output_path.rstrip('/')}/{REJECTS}")


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path)


def _split_tab(df: DataFrame) -> DataFrame:
    return df.select(F.split("value", "\t", -1).alias("_f"))


def word_count_job(
    spark: SparkSession, input_path: str, output_path: str, mode: str = "errorifexists", input_format: str = "text"
) -> DataFrame:
    """Token counts over every text file, as one ``word<TAB>count`` file
    ordered by the word's UTF-8 bytes. Returns the written rows."""
    lines = read_lines(spark, input_path, input_format, with_offsets=False)
    counts = word_count(lines)
    write_key_value(counts, output_path, ["word"], ["word_count"], mode, order_by_key=True, single_file=True)
    back = _split_tab(_read_text(spark, output_path))
    return back.select(F.get("_f", 0).alias("word"), F.get("_f", 1).cast("bigint").alias("word_count"))


def pair_count_job(
    spark: SparkSession, input_path: str, output_path: str, mode: str = "overwrite", input_format: str = "text"
) -> DataFrame:
    """Visits per (user, provider) as ``user provider<TAB>count`` lines,
    replacing earlier output. Returns the written rows."""
    log, malformed = _read_log(spark, input_path, "whitespace", input_format)
    write_key_value(pair_count(log), output_path, ["user_id", "sp_name"], ["access_count"], mode)
    _set_aside(malformed, output_path)
    back = _split_tab(_read_text(spark, output_path))
    key = F.split(F.get("_f", 0), " ", 2)
    return back.select(
        F.get(key, 0).alias("user_id"),
        F.get(key, 1).alias("sp_name"),
        F.get("_f", 1).cast("bigint").alias("access_count"),
    )


def access_count_job(
    spark: SparkSession, input_path: str, output_path: str, mode: str = "errorifexists", input_format: str = "text"
) -> DataFrame:
    """Visits and traffic per (user, provider) as one key-ordered file of
    ``user provider<TAB>count upload download`` lines."""
    log, malformed = _read_log(spark, input_path, "whitespace", input_format)
    write_key_value(
        access_summary(log),
        output_path,
        ["user_id", "sp_name"],
        ["access_count", "upload", "download"],
        mode,
        order_by_key=True,
        single_file=True,
    )
    _set_aside(malformed, output_path)
    back = _split_tab(_read_text(spark, output_path))
    key = F.split(F.get("_f", 0), " ", 2)
    value = F.split(F.get("_f", 1), " ", -1)
    return back.select(
        F.get(key, 0).alias("user_id"),
        F.get(key, 1).alias("sp_name"),
        F.get(value, 0).cast("bigint").alias("access_count"),
        F.get(value, 1).cast("bigint").alias("upload"),
        F.get(value, 2).cast("bigint").alias("download"),
    )


def stripe_profile_job(
    spark: SparkSession, input_path: str, output_path: str, mode: str = "overwrite", input_format: str = "text"
) -> DataFrame:
    """Per-(user, provider) profiles as seven tab-separated fields:
    count, user, first server IP, first host, provider, upload, download."""
    log, malformed = _read_log(spark, input_path, "tab", input_format)
    write_records(user_provider_profile(log), output_path, PROFILE_COLUMNS, "\t", mode)
    _set_aside(malformed, output_path)
    back = _split_tab(_read_text(spark, output_path))
    return back.select(
        F.get("_f", 0).cast("bigint").alias("access_count"),
        F.get("_f", 1).alias("user_id"),
        F.get("_f", 2).alias("server_ip"),
        F.get("_f", 3).alias("host_name"),
        F.get("_f", 4).alias("sp_name"),
        F.get("_f", 5).cast("bigint").alias("upload"),
        F.get("_f", 6).cast("bigint").alias("download"),
    )


def distinct_counting_job(
    spark: SparkSession,
    input_path: str,
    pairs_path: str,
    stage_two_path: str,
    result_path: str,
    mode: str = "errorifexists",
    input_format: str = "text",
) -> DataFrame:
    """Distinct users per provider in two stored stages.

    Stage one writes each distinct pair as a ``user provider`` line to
    ``pairs_path``. Stage two reads ``stage_two_path`` (normally the same
    folder) back as pair lines and writes ``provider<TAB>count`` lines to
    ``result_path``. A failure in stage one raises before stage two starts.
    """
    log, malformed = _read_log(spark, input_path, "whitespace", input_format)
    write_records(distinct_pairs(log), pairs_path, ["user_id", "sp_name"], " ", mode)
    _set_aside(malformed, pairs_path)
    # Stage one wrote ``user provider`` with one space; the provider never
    # contains white space but may be empty, so split at the first space.
    stored = spark.read.option("lineSep", "\n").text(stage_two_path)
    parts = stored.select(F.split("value", " ", 2).alias("_p")).filter(F.size("_p") == 2)
    pairs = parts.select(F.get("_p", 0).alias("user_id"), F.get("_p", 1).alias("sp_name"))
    counts = count_by_provider(pairs).withColumnRenamed("row_count", "user_count")
    write_key_value(counts, result_path, ["sp_name"], ["user_count"], mode)
    back = _split_tab(_read_text(spark, result_path))
    return back.select(F.get("_f", 0).alias("sp_name"), F.get("_f", 1).cast("bigint").alias("user_count"))


def _short_pair_lines(spark: SparkSession, path: str, input_format: str) -> DataFrame:
    short = read_lines(
        spark, path, input_format, keep=lambda lines: lines.filter(F.size(whitespace_tokens(F.col("line"))) < 2)
    )
    return short.select("file_name", "byte_offset", "line", F.lit("too_few_tokens").alias("reason"))


def pair_file_count_job(
    spark: SparkSession, input_path: str, output_path: str, mode: str = "errorifexists", input_format: str = "text"
) -> DataFrame:
    """Stored lines per provider in pair files, repeats kept, as
    ``provider<TAB>count`` lines; lines with fewer than two tokens go to
    ``<output>/_malformed``."""
    counts = count_by_provider(parse_pair_lines(read_lines(spark, input_path, input_format, with_offsets=False)))
    write_key_value(counts, output_path, ["sp_name"], ["row_count"], mode)
    _set_aside(_short_pair_lines(spark, input_path, input_format), output_path)
    back = _split_tab(_read_text(spark, output_path))
    return back.select(F.get("_f", 0).alias("sp_name"), F.get("_f", 1).cast("bigint").alias("row_count"))


def user_traffic_sort_job(
    spark: SparkSession, input_path: str, output_path: str, mode: str = "overwrite", input_format: str = "text"
) -> DataFrame:
    """Each user's distinct lines ascending by total traffic, written as
    ``line total`` with a user's lines together and in order.

    The output is range-partitioned on (user, total, line) and sorted, so
    the part files read in name order give the lines in order, and a busy
    user's lines span several files instead of one task.
    """
    log, malformed = _read_log(spark, input_path, "whitespace", input_format, with_offsets=True)
    guard_output(log, output_path, mode)
    ordered = sort_by_user_traffic(log)
    # The positions come out range-partitioned and sorted on (user, total,
    # line), and the broadcast join that adds them keeps that layout; a
    # partition-local sort makes it explicit without another shuffle, and
    # part files in name order then hold the lines in order.
    text = ordered.sortWithinPartitions("user_id", "pos").select(
        F.concat(F.col("line"), F.lit(" "), F.col("total").cast("string")).alias("value")
    )
    text.write.mode(mode).option("lineSep", "\n").text(output_path)
    _set_aside(malformed, output_path)
    return ordered


def provider_binning_job(
    spark: SparkSession, input_path: str, output_path: str, mode: str = "overwrite", input_format: str = "text"
) -> DataFrame:
    """Raw lines routed to one folder per provider bucket, CRLF-terminated.

    Returns the routed lines with their source location.
    """
    log, malformed = _read_log(spark, input_path, "whitespace", input_format, with_offsets=True)
    write_by_provider(log, output_path, mode)
    _set_aside(malformed, output_path)
    return with_provider_bucket(log).select("bucket", "line", "file_name", "byte_offset")


def untimed_lines(lines: DataFrame) -> DataFrame:
    """Malformed lines, and records whose time is not one."""
    judged = classify_access_lines(lines, "tab", statuses=["valid", "malformed"])
    bad = judged.filter((F.col("status") == "malformed") | parse_event_time(F.col("time")).isNull())
    return bad.withColumn("reason", F.coalesce("reason", F.lit("bad_time")))


def _set_untimed_aside(spark: SparkSession, input_path: str, output_path: str, input_format: str) -> None:
    _set_aside(read_lines(spark, input_path, input_format, keep=untimed_lines).select(*QUARANTINE_COLUMNS), output_path)


def provider_billing_job(
    spark: SparkSession, input_path: str, output_path: str, mode: str = "overwrite", input_format: str = "text"
) -> DataFrame:
    """Each provider's billable traffic per day as a Parquet table.

    Identical lines are resends and count once, so only distinct lines are parsed.
    """
    lines = read_lines(spark, input_path, input_format, with_offsets=False)
    nowhere = [F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("byte_offset")]
    log = parse_access_lines(lines.select("line").distinct().select(*nowhere, "line"), "tab")
    guard_output(lines, output_path, mode)
    provider_bill(log).write.mode(mode).parquet(output_path)
    _set_untimed_aside(spark, input_path, output_path, input_format)
    return spark.read.parquet(output_path)


def log_tag_enrichment_job(
    spark: SparkSession,
    input_path: str,
    tags: DataFrame,
    output_path: str,
    mode: str = "overwrite",
    input_format: str = "text",
) -> DataFrame:
    """Every record with the tag its user had at that moment, stored by day."""
    log = parse_access_lines(read_lines(spark, input_path, input_format), "tab")
    guard_output(log, output_path, mode)
    guard_output(tags, output_path, mode)
    timed = with_event_time(log.drop("line")).withColumn("time", F.col("event_time"))
    tagged = with_tag_at_time(timed.withColumn("day", F.to_date("time")), tags, "time").select(*TAGGED_COLUMNS)
    # A day with much traffic is split over several writers.
    tagged.hint("rebalance", "day").write.mode(mode).partitionBy("day").parquet(output_path)
    _set_untimed_aside(spark, input_path, output_path, input_format)
    return spark.read.schema(tagged.schema).parquet(output_path).select(*TAGGED_COLUMNS)


def pair_store_repair_job(
    spark: SparkSession,
    pairs_path: str,
    log_path: str,
    output_path: str,
    mode: str = "errorifexists",
    input_format: str = "text",
) -> DataFrame:
    """Pairs that the stored pair files lack or should not hold, going by the log.

    They are written as ``user provider`` lines to ``<output>/missing`` and
    ``<output>/stale``; the stored files stay as they are. Pairs with an empty
    provider are left out, since they cannot be read back as pairs.
    """
    log, malformed = _read_log(spark, log_path, "whitespace", input_format)
    stored = parse_pair_lines(read_lines(spark, pairs_path, input_format, with_offsets=False))
    guard_output(log, output_path, mode)
    guard_output(stored, output_path, mode)
    sides = log.select("user_id", "sp_name", F.lit(True).alias("logged")).unionByName(
        stored.select("user_id", "sp_name", F.lit(False).alias("logged"))
    )
    either = sides.filter("sp_name <> ''").groupBy("user_id", "sp_name").agg(
        F.max("logged").alias("logged"), F.min("logged").alias("only_logged")
    )
    one_sided = either.filter(F.col("logged") == F.col("only_logged")).select(
        "user_id", "sp_name", F.when(F.col("logged"), "missing").otherwise("stale").alias("status")
    )
    work_dir(spark)
    changes = one_sided.checkpoint()
    root = output_path.rstrip("/")
    for status in ("missing", "stale"):
        write_records(changes.filter(F.col("status") == status), f"{root}/{status}", ["user_id", "sp_name"], " ", mode)
    _set_aside(malformed, f"{root}/missing")
    _set_aside(_short_pair_lines(spark, pairs_path, input_format), f"{root}/stale")
    return changes


__all__ = [
    "word_count_job",
    "pair_count_job",
    "access_count_job",
    "stripe_profile_job",
    "distinct_counting_job",
    "pair_file_count_job",
    "user_traffic_sort_job",
    "provider_binning_job",
    "provider_billing_job",
    "log_tag_enrichment_job",
    "pair_store_repair_job",
    "read_by_provider",
]
