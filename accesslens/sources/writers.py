"""Delimited text sinks.

* ``write_key_value``: ``key<TAB>value`` lines, the parts of each side
  joined by single spaces.
* ``write_records``: one delimited record per line, no header.
* ``write_by_provider``: raw lines routed to one folder per bucket.

Every sink writes NULL as an empty field in its position, refuses to replace
a folder that holds its own input, and by default fails when the output
already exists (``mode="overwrite"`` replaces it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.operators.ordering import order_by_key
from accesslens.operators.traffic import provider_bucket

MODES = ("errorifexists", "overwrite")


def guard_output(df: DataFrame, path: str, mode: str) -> None:
    """Raise unless ``mode`` is known and ``path`` holds none of df's input.

    Both sides are resolved by the file system they are on, so relative and
    encoded spellings of a path are recognised.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    jvm, conf = df.sparkSession._jvm, df.sparkSession._jsc.hadoopConfiguration()

    def resolved(name) -> str:
        place = jvm.org.apache.hadoop.fs.Path(name)
        uri = place.getFileSystem(conf).makeQualified(place).toUri()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}{uri.getPath().rstrip('/')}/"

    target = resolved(path)
    for f in df.inputFiles():
        if resolved(jvm.java.net.URI(f)).startswith(target):
            raise ValueError(f"refusing to write to {path}: it holds the input file {f}")


def text_field(col: str | Column) -> Column:
    """A column as text, NULL as the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(""))


def key_value_line(keys: Sequence[str], values: Sequence[str]) -> Column:
    """``k1 k2<TAB>v1 v2`` for the given columns."""
    return F.concat(
        F.concat_ws(" ", *[text_field(k) for k in keys]),
        F.lit("\t"),
        F.concat_ws(" ", *[text_field(v) for v in values]),
    )


def record_line(cols: Sequence[str], sep: str = "\t") -> Column:
    """Columns joined by ``sep``."""
    return F.concat_ws(sep, *[text_field(c) for c in cols])


def _write_lines(lines: DataFrame, path: str, mode: str, single_file: bool, order: Sequence[str] | None) -> None:
    if order:
        lines = order_by_key(lines, order, single_file)
    elif single_file:
        lines = lines.coalesce(1)
    lines.select("value").write.mode(mode).option("lineSep", "\n").text(path)


def write_key_value(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    values: Sequence[str],
    mode: str = "errorifexists",
    order_by_key: bool = False,
    single_file: bool = False,
) -> None:
    """Write ``key<TAB>value`` lines, optionally ordered by the key's bytes."""
    guard_output(df, path, mode)
    key_text = F.concat_ws(" ", *[text_field(k) for k in keys])
    lines = df.select(key_value_line(keys, values).alias("value"), key_text.alias("_key"))
    _write_lines(lines, path, mode, single_file, ["_key"] if order_by_key else None)


def write_records(
    df: DataFrame,
    path: str,
    cols: Sequence[str],
    sep: str = "\t",
    mode: str = "errorifexists",
    single_file: bool = False,
) -> None:
    """Write one ``sep``-delimited record per line, without a header."""
    guard_output(df, path, mode)
    _write_lines(df.select(record_line(cols, sep).alias("value")), path, mode, single_file, None)


def write_by_provider(
    log: DataFrame, path: str, mode: str = "errorifexists", line_sep: str = "\r\n"
) -> None:
    """Route each raw line, unchanged, to ``<path>/bucket=<bucket>/``.

    ``rebalance`` on the bucket lets adaptive execution split a large bucket
    over several writers instead of one.
    """
    guard_output(log, path, mode)
    routed = log.select(provider_bucket(F.col("sp_name")).alias("bucket"), F.col("line").alias("value"))
    (
        routed.hint("rebalance", "bucket")
        .write.mode(mode)
        .partitionBy("bucket")
        .option("lineSep", line_sep)
        .text(path)
    )


def read_by_provider(spark, path: str, line_sep: str = "\r\n") -> DataFrame:
    """Read binned output back as (bucket, line); bucket names stay strings."""
    df = (
        spark.read.schema("value string, bucket string")
        .option("lineSep", line_sep)
        .option("basePath", path)
        .text(path)
    )
    return df.select(F.coalesce("bucket", F.lit("")).alias("bucket"), F.col("value").alias("line"))
