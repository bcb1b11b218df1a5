"""Arriving log records with the tag their user had at that moment, while tags arrive too.

Records and tags come in any order. Each micro-batch stores its new records,
and stores earlier ones again whose tag it changed, in a folder that is replaced
if the batch is repeated. A record's row in the latest batch counts. Only
records of users with new tags, from the first of these on, are looked at again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from accesslens.operators.timeline import with_event_time
from accesslens.plans.jobs import TAGGED_COLUMNS, untimed_lines
from accesslens.session import work_dir
from accesslens.sources.access_log import QUARANTINE_COLUMNS, classify_access_lines
from accesslens.sources.pairs import with_tag_at_time
from accesslens.streaming.jobs import compact_latest, current_rows, read_latest, read_line_stream, start_stream

TAG_SCHEMA = "user_id string, tag string, tagged_at timestamp_ntz"
TAGGED_SCHEMA = (
    "file_name string, byte_offset bigint, day date, time timestamp_ntz, user_id string, sp_name string, "
    "upload bigint, download bigint, tag string"
)
KEYS = ["file_name", "byte_offset"]


def _store(root: str) -> Callable[[DataFrame, int], None]:
    def step(arrived: DataFrame, batch: int) -> None:
        spark, place = arrived.sparkSession, f"batch_id={batch}"
        held = arrived.persist()
        held.filter("tagged_at is not null").select("user_id", "tag", "tagged_at").distinct().write.mode("overwrite").parquet(
            f"{root}/tags/{place}"
        )
        new_tags = spark.read.schema(TAG_SCHEMA).parquet(f"{root}/tags/{place}")
        records = held.filter("tagged_at is null").select(*TAGGED_COLUMNS[:-1], F.lit(None).cast("string").alias("old"), F.lit(True).alias("new"))
        if batch and not new_tags.isEmpty():
            since = new_tags.groupBy("user_id").agg(F.min("tagged_at").alias("since"))
            touched = lambda rows: rows.join(since, "user_id").filter(F.col("time") >= F.col("since")).drop("since")
            earlier = current_rows(spark, f"{root}/tagged", TAGGED_SCHEMA, KEYS, before=batch, keep=touched)
            records = records.unionByName(earlier.select(*TAGGED_COLUMNS[:-1], F.col("tag").alias("old"), F.lit(False).alias("new")))
        tags = spark.read.schema(f"{TAG_SCHEMA}, batch_id bigint").parquet(f"{root}/tags").filter(F.col("batch_id") <= batch)
        tagged = with_tag_at_time(records, tags.drop("batch_id"), "time")
        changed = tagged.filter(F.col("new") | ~F.col("tag").eqNullSafe(F.col("old")))
        changed.select(*TAGGED_COLUMNS).write.mode("overwrite").parquet(f"{root}/tagged/{place}")
        held.unpersist()

    return step


def start_tagging(
    spark: SparkSession,
    log_source: str,
    tag_source: str,
    root: str,
    input_format: str = "text",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Keep the tagged log under ``root`` as log files land in ``log_source`` and tag files (Parquet) in ``tag_source``.

    Malformed lines and those without a valid time go to ``<root>/set_aside``.
    """
    work_dir(spark)
    root = root.rstrip("/")
    lines = read_line_stream(spark, log_source, input_format, max_files_per_trigger)
    log = with_event_time(classify_access_lines(lines, "tab", statuses=["valid"]).drop("line"))
    records = log.withColumn("time", F.col("event_time")).withColumn("day", F.to_date("time")).select(*TAGGED_COLUMNS[:-1])
    reader = spark.readStream.schema(TAG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    tags = reader.parquet(tag_source).filter("tagged_at is not null")
    writer = records.unionByName(tags, allowMissingColumns=True).writeStream.foreachBatch(_store(root))
    aside = untimed_lines(lines).select(*QUARANTINE_COLUMNS).writeStream.format("parquet").option("path", f"{root}/set_aside")
    return [start_stream(writer, f"{root}/checkpoint/tagged", trigger), start_stream(aside, f"{root}/checkpoint/set_aside", trigger)]


def read_tagged(spark: SparkSession, root: str) -> DataFrame:
    """Every record so far with its tag."""
    return read_latest(spark, f"{root.rstrip('/')}/tagged", TAGGED_SCHEMA, KEYS).select(*TAGGED_COLUMNS)


def compact_tagged(spark: SparkSession, root: str) -> None:
    """Store the current rows, so that later reads only add the batches after them. Run it between two runs of the stream."""
    compact_latest(spark, f"{root.rstrip('/')}/tagged", TAGGED_SCHEMA, KEYS)
