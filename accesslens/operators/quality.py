"""Data-quality reports over raw access-log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.sources.access_log import TAB_JUDGED_CTE, classify_access_lines


def duplicate_lines_report(log: DataFrame) -> DataFrame:
    """Line texts carried by two or more valid records.

    Per text: copies, distinct files, and the least (file_name, byte_offset)
    where it occurs. Grouping by the text combines copies map-side.
    """
    return (
        log.groupBy("line")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_name").alias("file_count"),
            F.min(F.struct("file_name", "byte_offset")).alias("_first"),
        )
        .filter(F.col("copies") >= 2)
        .select(
            "line",
            "copies",
            "file_count",
            F.col("_first.file_name").alias("first_file"),
            F.col("_first.byte_offset").alias("first_offset"),
        )
    )


def file_quality_report(lines: DataFrame, layout: str = "tab") -> DataFrame:
    """Per file: headers, valid, malformed and repeated lines, and time range.

    A repeated line is a valid line whose text occurs earlier in the same
    file, so per file the repeats are the valid lines minus their distinct
    texts; no ordering is needed.
    """
    judged = classify_access_lines(lines, layout)
    valid = F.col("status") == "valid"
    return judged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("status") == "header", 1)).alias("header_count"),
        F.count(F.when(valid, 1)).alias("valid_count"),
        F.count(F.when(F.col("status") == "malformed", 1)).alias("malformed_count"),
        (F.count(F.when(valid, 1)) - F.count_distinct(F.when(valid, F.col("line")))).alias("repeat_count"),
        F.min(F.when(valid, F.col("time"))).alias("first_time"),
        F.max(F.when(valid, F.col("time"))).alias("last_time"),
    )


# The same results as DuckDB SQL over the raw ``access_lines`` view, for the tests.
DUPLICATE_LINES_REPORT_SQL = f"""WITH {TAB_JUDGED_CTE}
SELECT line, count(*) AS copies, count(DISTINCT file_name) AS file_count,
       arg_min(file_name, (file_name, byte_offset)) AS first_file,
       arg_min(byte_offset, (file_name, byte_offset)) AS first_offset
FROM tab_log GROUP BY line HAVING count(*) >= 2"""

FILE_QUALITY_REPORT_SQL = f"""WITH {TAB_JUDGED_CTE}, v AS (
  SELECT *, row_number() OVER (PARTITION BY file_name, line ORDER BY byte_offset) AS k
  FROM tab_judged WHERE status = 'valid'
)
SELECT j.file_name, count(*) AS line_count,
       count(*) FILTER (WHERE status = 'header') AS header_count,
       count(*) FILTER (WHERE status = 'valid') AS valid_count,
       count(*) FILTER (WHERE status = 'malformed') AS malformed_count,
       (SELECT count(*) FROM v WHERE v.file_name = j.file_name AND v.k > 1) AS repeat_count,
       min(time) FILTER (WHERE status = 'valid') AS first_time,
       max(time) FILTER (WHERE status = 'valid') AS last_time
FROM tab_judged j GROUP BY j.file_name"""
