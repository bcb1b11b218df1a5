"""Column expressions shared by the operators: splitting, number and time parsing."""

from accesslens.functions.text import (
    TAB,
    WHITESPACE,
    split_pieces,
    whitespace_tokens,
    tab_fields,
)
from accesslens.functions.values import strict_long, parse_event_time, piece

__all__ = [
    "TAB",
    "WHITESPACE",
    "split_pieces",
    "whitespace_tokens",
    "tab_fields",
    "strict_long",
    "parse_event_time",
    "piece",
]
