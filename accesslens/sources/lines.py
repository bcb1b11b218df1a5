"""Line sources: every job starts from rows of (file_name, byte_offset, line).

Two layouts of the same data are supported:

* a folder of raw text files, read with ``read_text_lines``. Lines end at LF
  only, so a CR before the LF stays part of the line, as the parsers expect.
  ``byte_offset`` is the position of the line's first byte in its file.
* a line table already landed in a columnar format (Parquet) with exactly
  those three columns, read with ``read_line_table``.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_SCHEMA = "file_name string, byte_offset bigint, line string"
LINE_COLUMNS = ["file_name", "byte_offset", "line"]


def read_line_table(spark: SparkSession, path: str, fmt: str = "parquet", partitions: int | None = None) -> DataFrame:
    """A landed line table, read with an explicit schema.

    With ``partitions`` the lines are dealt round-robin over that many, which
    helps when a file was written as one row group and cannot be split.
    """
    df = spark.read.schema(LINE_SCHEMA).format(fmt).load(path).select(*LINE_COLUMNS)
    return df.repartition(partitions) if partitions else df


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A Parquet table of this job's own making, empty if it has not been written yet."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def read_text_lines(
    spark: SparkSession, path: str, with_offsets: bool = True, keep: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Every file under ``path`` as one row per LF-terminated line.

    ``file_name`` is the file's full path as Spark reports it. With
    ``with_offsets`` the byte offset of each line is derived without moving
    whole files into one task: a running sum of UTF-8 line sizes inside each
    input split is computed where the split is read (no shuffle), a per-file
    running sum over the split totals (one row per split) gives each split's
    first offset, and the two are joined on the split. A byte-order mark that
    opens a file counts in the offsets after the first line. Without it
    ``byte_offset`` is null, which saves that work when only line content
    matters. ``keep`` may filter the lines and add columns; it is applied
    before the join, so that only the lines it keeps are moved.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("_metadata.file_size").alias("file_bytes"),
            F.col("value").alias("line"),
        )
    )
    if not with_offsets:
        lines = raw.select("file_name", F.lit(None).cast("bigint").alias("byte_offset"), "line")
        return keep(lines) if keep else lines

    sized = raw.withColumn("line_bytes", (F.octet_length("line") + F.lit(1)).cast("bigint"))
    split_totals = sized.groupBy("file_name", "split_start").agg(
        F.sum("line_bytes").alias("split_bytes"), F.max("file_bytes").alias("file_bytes")
    )
    earlier_splits = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(
        Window.unboundedPreceding, -1
    )
    split_offsets = split_totals.select(
        "file_name",
        "split_start",
        F.coalesce(F.sum("split_bytes").over(earlier_splits), F.lit(0)).alias("split_offset"),
        # The reader leaves out a byte-order mark. Its three bytes are missing from the lines, of which the last may lack its end.
        F.when(F.col("file_bytes") - F.sum("split_bytes").over(Window.partitionBy("file_name")) > 1, 3).otherwise(0).alias("mark"),
    )
    schema = "file_name string, split_start bigint, line string, within_offset bigint"
    within = sized.mapInPandas(_offsets_within_splits(), schema)
    kept = keep(within) if keep else within
    added = [c for c in kept.columns if c not in within.columns]
    offset = F.col("split_offset") + F.col("within_offset")
    return kept.join(split_offsets, ["file_name", "split_start"]).select(
        "file_name",
        F.when(offset > 0, offset + F.col("mark")).otherwise(0).cast("bigint").alias("byte_offset"),
        "line",
        *added,
    )


def _offsets_within_splits():
    """Byte offset of each line from the start of its split's first line.

    A scan partition reads its splits one after another and each split's
    lines in file order, so one split's rows form one contiguous run; the
    running sum continues across Arrow batches. (Built as a closure so that
    it ships to Python workers by value.)
    """

    def offsets(batches):
        last_key, last_total = None, 0
        for pdf in batches:
            if pdf.empty:
                continue
            key = pdf["file_name"] + "\x00" + pdf["split_start"].astype(str)
            starts = key.ne(key.shift())
            starts.iloc[0] = key.iloc[0] != last_key
            run = starts.cumsum()
            through = pdf["line_bytes"].groupby(run).cumsum()
            # Rows before the first start continue the previous batch's split.
            through = through.where(run != 0, through + last_total)
            last_key, last_total = key.iloc[-1], int(through.iloc[-1])
            yield pd.DataFrame(
                {
                    "file_name": pdf["file_name"],
                    "split_start": pdf["split_start"],
                    "line": pdf["line"],
                    "within_offset": (through - pdf["line_bytes"]).astype("int64"),
                }
            )

    return offsets


def read_lines(
    spark: SparkSession,
    path: str,
    input_format: str = "text",
    with_offsets: bool = True,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Lines from raw text files (``input_format="text"``) or a landed line table,
    those that ``keep`` leaves if it is given."""
    if input_format == "text":
        return read_text_lines(spark, path, with_offsets, keep)
    lines = read_line_table(spark, path, fmt=input_format)
    return keep(lines) if keep else lines
