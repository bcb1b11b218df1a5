"""Readers of the raw inputs and writers of delimited results."""

from accesslens.sources.lines import read_line_table, read_text_lines, read_lines, LINE_SCHEMA
from accesslens.sources.access_log import (
    ACCESS_COLUMNS,
    classify_access_lines,
    drop_headers,
    parse_access_lines,
    malformed_access_lines,
    layout_disagreements,
)
from accesslens.sources.pairs import parse_pair_lines, current_user_tags

__all__ = [
    "LINE_SCHEMA",
    "ACCESS_COLUMNS",
    "read_line_table",
    "read_text_lines",
    "read_lines",
    "classify_access_lines",
    "drop_headers",
    "parse_access_lines",
    "malformed_access_lines",
    "layout_disagreements",
    "parse_pair_lines",
    "current_user_tags",
]
