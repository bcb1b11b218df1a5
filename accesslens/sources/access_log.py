"""Parsing raw access-log lines into typed records.

A data line carries seven fields: time (``yyyy-MM-dd HH:mm:ss``), user id,
server IP, host name, service provider name, upload bytes and download
bytes. Two layouts read the same files:

* ``tab``: the fields are the pieces between tab characters. Providers may
  contain spaces; a trailing CR spoils the download field.
* ``whitespace``: the pieces between single whitespace characters (see
  ``accesslens.functions.text``). The time takes two tokens and is rejoined
  with one space; a provider with a space makes the line malformed, while
  space-separated lines and trailing CRs are fine.

Each line is a ``header`` (first piece exactly ``time``, wherever it
occurs), ``valid`` (enough pieces and both traffic fields strict 64-bit
integers; extra pieces ignored) or ``malformed``, with reason
``too_few_fields`` or ``bad_number``. Values are kept verbatim.

The line is split once per row and the verdict is built from the pieces
in whole-stage generated code (see ``classify_access_lines``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.text import TAB, WHITESPACE
from accesslens.functions.values import strict_long

HEADER_WORD = "time"
RECORD_FIELDS = ["time", "user_id", "server_ip", "host_name", "sp_name", "upload", "download"]
ACCESS_COLUMNS = ["file_name", "byte_offset", *RECORD_FIELDS, "line"]
RECORD_COLUMNS = ["file_name", "byte_offset", *RECORD_FIELDS]
QUARANTINE_COLUMNS = ["file_name", "byte_offset", "line", "reason"]
LAYOUTS = ("tab", "whitespace")
VERDICT_FIELDS = ["status", "reason", *RECORD_FIELDS]


def _pieces(line: Column, separator: str) -> Column:
    # Trailing separators are stripped before splitting. Unlike the exact
    # tokenizer, a separator-only line gives one empty piece instead of none;
    # either way it has too few fields and no header word.
    return F.split(F.regexp_replace(line, f"(?:{separator})+\\z", ""), separator, -1)


def _judge(p: Column, layout: str) -> Column:
    """Struct of status, reason and typed fields from the pieces ``p``."""
    tab = layout == "tab"
    needed = 7 if tab else 8
    base = 0 if tab else 1
    first = F.get(p, 0)
    time = first if tab else F.concat(first, F.lit(" "), F.get(p, 1))
    upload = strict_long(F.get(p, base + 5))
    download = strict_long(F.get(p, base + 6))
    is_header = F.coalesce(first == F.lit(HEADER_WORD), F.lit(False))
    too_few = F.size(p) < F.lit(needed)
    bad_number = upload.isNull() | download.isNull()
    status = (
        F.when(is_header, F.lit("header"))
        .when(too_few | bad_number, F.lit("malformed"))
        .otherwise(F.lit("valid"))
    )
    reason = F.when(is_header, F.lit(None).cast("string")).when(too_few, F.lit("too_few_fields")).when(
        bad_number, F.lit("bad_number")
    )
    return F.struct(
        status.alias("status"),
        reason.alias("reason"),
        time.alias("time"),
        F.get(p, base + 1).alias("user_id"),
        F.get(p, base + 2).alias("server_ip"),
        F.get(p, base + 3).alias("host_name"),
        F.get(p, base + 4).alias("sp_name"),
        upload.alias("upload"),
        download.alias("download"),
    )


def _check_layout(layout: str) -> None:
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}, not {layout!r}")


def classify_access_lines(
    lines: DataFrame,
    layout: str = "tab",
    statuses: Iterable[str] | None = None,
    line_col: str = "line",
) -> DataFrame:
    """Input rows with ``status``, ``reason`` and the parsed fields.

    The pieces are computed once in a projection; the verdict struct is
    produced by a one-element ``explode``, and the status filter sits above
    that generator, where the optimizer cannot push it down and copy the
    split into it. All of it stays in whole-stage code generation.
    """
    _check_layout(layout)
    keep = [c for c in lines.columns if c not in VERDICT_FIELDS]
    separator = TAB if layout == "tab" else WHITESPACE
    pieces = lines.select(*keep, _pieces(F.col(line_col), separator).alias("_p"))
    judged = pieces.select(*keep, F.explode(F.array(_judge(F.col("_p"), layout))).alias("_v"))
    if statuses is not None:
        judged = judged.filter(F.col("_v.status").isin(list(statuses)))
    return judged.select(*keep, *[F.col(f"_v.{f}").alias(f) for f in VERDICT_FIELDS])


def drop_headers(lines: DataFrame, layout: str = "tab", line_col: str = "line") -> DataFrame:
    """The lines whose first piece is not the header word, wherever they sit."""
    _check_layout(layout)
    separator = TAB if layout == "tab" else WHITESPACE
    first = F.get(_pieces(F.col(line_col), separator), 0)
    return lines.filter(~F.coalesce(first == F.lit(HEADER_WORD), F.lit(False)))


def parse_access_lines(lines: DataFrame, layout: str = "tab", on_malformed: str = "drop") -> DataFrame:
    """Typed records of the valid lines, in the columns of ``ACCESS_COLUMNS``.

    Headers never yield a row. Malformed lines are left out with
    ``on_malformed="drop"``; ``"fail"`` makes the query raise on the first one.
    """
    if on_malformed == "drop":
        return classify_access_lines(lines, layout, statuses=["valid"]).select(*ACCESS_COLUMNS)
    if on_malformed != "fail":
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    checked = classify_access_lines(lines, layout, statuses=["valid", "malformed"])
    return checked.filter(
        F.when(
            F.col("status") == "malformed",
            F.raise_error(F.concat(F.lit("malformed access-log line: "), F.col("line"))),
        ).isNull()
    ).select(*ACCESS_COLUMNS)


def malformed_access_lines(lines: DataFrame, layout: str = "tab") -> DataFrame:
    """Lines that are neither headers nor valid records, with the reason."""
    return classify_access_lines(lines, layout, statuses=["malformed"]).select(*QUARANTINE_COLUMNS)


def layout_disagreements(lines: DataFrame) -> DataFrame:
    """Lines on which the tab and the whitespace layouts disagree.

    A row appears when the statuses differ, or both are valid with any
    differing field. Both verdicts come from one pass over the lines.
    """

    def differs(pair: Column) -> Column:
        t, w = pair["t"], pair["w"]
        field_differs = F.lit(False)
        for c in RECORD_FIELDS:
            field_differs = field_differs | ~t[c].eqNullSafe(w[c])
        both_valid = (t["status"] == "valid") & (w["status"] == "valid")
        return (t["status"] != w["status"]) | (both_valid & field_differs)

    pieces = lines.select(
        "file_name",
        "byte_offset",
        "line",
        _pieces(F.col("line"), TAB).alias("_tp"),
        _pieces(F.col("line"), WHITESPACE).alias("_wp"),
    )
    pair = F.struct(_judge(F.col("_tp"), "tab").alias("t"), _judge(F.col("_wp"), "whitespace").alias("w"))
    judged = pieces.select("file_name", "byte_offset", "line", F.explode(F.array(pair)).alias("_d"))
    found = judged.filter(differs(F.col("_d")))
    return found.select(
        "file_name",
        "byte_offset",
        "line",
        F.col("_d.t.status").alias("tab_status"),
        F.col("_d.w.status").alias("ws_status"),
    )


# DuckDB statements of the same parsing, used by the tests. They assume
# the raw table is registered as view ``access_lines``.
TAB_JUDGED_CTE = r"""
tab_pieces AS (
  SELECT file_name, byte_offset, line,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS p
  FROM access_lines
),
tab_judged AS (
  SELECT file_name, byte_offset, line,
         CASE WHEN p[1] = 'time' THEN 'header'
              WHEN len(p) < 7 THEN 'malformed'
              WHEN NOT (coalesce(regexp_full_match(p[6], '[+-]?[0-9]+') AND TRY_CAST(p[6] AS BIGINT) IS NOT NULL, false)
                    AND coalesce(regexp_full_match(p[7], '[+-]?[0-9]+') AND TRY_CAST(p[7] AS BIGINT) IS NOT NULL, false))
                THEN 'malformed'
              ELSE 'valid' END AS status,
         CASE WHEN p[1] = 'time' THEN NULL
              WHEN len(p) < 7 THEN 'too_few_fields'
              ELSE 'bad_number' END AS reason,
         p[1] AS time, p[2] AS user_id, p[3] AS server_ip, p[4] AS host_name, p[5] AS sp_name,
         TRY_CAST(p[6] AS BIGINT) AS upload, TRY_CAST(p[7] AS BIGINT) AS download
  FROM tab_pieces
),
tab_log AS (
  SELECT file_name, byte_offset, time, user_id, server_ip, host_name, sp_name, upload, download, line
  FROM tab_judged WHERE status = 'valid'
)"""

# Records whose time parses, with it as ``ts``.
TIMED_CTE = f"""WITH {TAB_JUDGED_CTE}, timed AS (
  SELECT *, TRY_CAST(time AS TIMESTAMP) AS ts FROM tab_log
  WHERE regexp_full_match(time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND TRY_CAST(time AS TIMESTAMP) IS NOT NULL
)"""

WS_JUDGED_CTE = r"""
ws_pieces AS (
  SELECT file_name, byte_offset, line,
         string_split_regex(regexp_replace(line, '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') AS p
  FROM access_lines
),
ws_judged AS (
  SELECT file_name, byte_offset, line,
         CASE WHEN p[1] = 'time' THEN 'header'
              WHEN len(p) < 8 THEN 'malformed'
              WHEN NOT (coalesce(regexp_full_match(p[7], '[+-]?[0-9]+') AND TRY_CAST(p[7] AS BIGINT) IS NOT NULL, false)
                    AND coalesce(regexp_full_match(p[8], '[+-]?[0-9]+') AND TRY_CAST(p[8] AS BIGINT) IS NOT NULL, false))
                THEN 'malformed'
              ELSE 'valid' END AS status,
         p[1] || ' ' || p[2] AS time, p[3] AS user_id, p[4] AS server_ip, p[5] AS host_name, p[6] AS sp_name,
         TRY_CAST(p[7] AS BIGINT) AS upload, TRY_CAST(p[8] AS BIGINT) AS download
  FROM ws_pieces
),
ws_log AS (
  SELECT file_name, byte_offset, time, user_id, server_ip, host_name, sp_name, upload, download, line
  FROM ws_judged WHERE status = 'valid'
)"""

PARSE_ACCESS_LINES_TAB_SQL = f"WITH {TAB_JUDGED_CTE}\nSELECT * FROM tab_log"
PARSE_ACCESS_LINES_WHITESPACE_SQL = f"WITH {WS_JUDGED_CTE}\nSELECT * FROM ws_log"
MALFORMED_ACCESS_LINES_SQL = (
    f"WITH {TAB_JUDGED_CTE}\nSELECT file_name, byte_offset, line, reason FROM tab_judged WHERE status = 'malformed'"
)
ACCESS_LOG_INGEST_SQL = (
    f"WITH {TAB_JUDGED_CTE}\nSELECT file_name, byte_offset, time, user_id, server_ip, host_name, sp_name, "
    "upload, download FROM tab_log"
)
LAYOUT_DISAGREEMENTS_SQL = f"""WITH {TAB_JUDGED_CTE}, {WS_JUDGED_CTE}
SELECT t.file_name, t.byte_offset, t.line, t.status AS tab_status, w.status AS ws_status
FROM tab_judged t JOIN ws_judged w USING (file_name, byte_offset)
WHERE t.status <> w.status
   OR (t.status = 'valid' AND w.status = 'valid' AND (
       t.time IS DISTINCT FROM w.time OR t.user_id IS DISTINCT FROM w.user_id
       OR t.server_ip IS DISTINCT FROM w.server_ip OR t.host_name IS DISTINCT FROM w.host_name
       OR t.sp_name IS DISTINCT FROM w.sp_name OR t.upload IS DISTINCT FROM w.upload
       OR t.download IS DISTINCT FROM w.download))"""
