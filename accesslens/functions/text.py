"""Splitting lines into fields and tokens.

A line is cut at every single separator character, so doubled separators
give empty pieces and shift the pieces after them. Trailing empty pieces are
dropped, while leading and inner ones stay: an empty line is one empty
piece, and a non-empty line made only of separators has no pieces at all.

The whitespace separators are exactly space, tab, LF, vertical tab, form
feed and CR. No-break space (U+00A0), ideographic space (U+3000) and other
Unicode spaces belong to the pieces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator regex for tab-separated fields.
TAB = "\\t"
# Separator regex for whitespace tokens: space, tab, LF, VT, FF, CR.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def split_pieces(line: Column, separator: str) -> Column:
    """Array of the pieces of ``line`` between single ``separator`` matches.

    ``\\z`` anchors the strip of trailing separators at the true end of the
    text (``$`` would also match before a final line terminator).
    """
    stripped = F.regexp_replace(line, f"(?:{separator})+\\z", "")

    def pieces(s: Column) -> Column:
        return F.when(s == F.lit(""), F.array().cast("array<string>")).otherwise(
            F.split(s, separator, -1)
        )

    # The lambda binds the stripped text once instead of repeating the regex.
    return F.when(line == F.lit(""), F.array(F.lit(""))).otherwise(
        F.get(F.transform(F.array(stripped), pieces), 0)
    )


def whitespace_tokens(line: Column) -> Column:
    """Tokens of a line split at single whitespace characters."""
    return split_pieces(line, WHITESPACE)


def tab_fields(line: Column) -> Column:
    """Fields of a line split at single tab characters."""
    return split_pieces(line, TAB)
