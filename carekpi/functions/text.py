"""Text normalisation shared by every cleaning step."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a text value: the Unicode White_Space
# characters (tab, line breaks, space, next line, no-break space, ogham space,
# the en quad to hair space range, line and paragraph separators, narrow
# no-break space, medium mathematical space, ideographic space) plus the ASCII
# separators \x1c-\x1f that Python's str.strip() also removes.
OUTER_WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)


def strip_outer_whitespace(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay.

    Values whose first and last characters are printable ASCII (the common,
    already clean case) skip the character-set trim.
    """
    first, last = F.substring(col, 1, 1), F.substring(col, -1, 1)
    plain = (first > F.lit(" ")) & (first <= F.lit("~")) & (last > F.lit(" ")) & (last <= F.lit("~"))
    return F.when(plain, col).otherwise(F.trim(col, F.lit(OUTER_WHITESPACE_CHARS)))


def _sql_string(text: str) -> str:
    return "'" + "".join(f"\\u{ord(ch):04x}" for ch in text) + "'"


def normalize_text_sql(column: str) -> str:
    """Spark SQL text of :func:`normalize_text` for a column name."""
    c = f"`{column}`"
    first, last = f"substring({c}, 1, 1)", f"substring({c}, -1, 1)"
    plain = f"{first} > ' ' AND {first} <= '~' AND {last} > ' ' AND {last} <= '~'"
    return f"upper(CASE WHEN {plain} THEN {c} ELSE trim(BOTH {_sql_string(OUTER_WHITESPACE_CHARS)} FROM {c}) END)"


def normalized_column(column: str) -> Column:
    """:func:`normalize_text` of a named column, built from one SQL string."""
    return F.expr(normalize_text_sql(column))


def normalize_text(col: Column) -> Column:
    """Strip outer white space and upper-case; accents and Unicode form stay, null stays null."""
    return F.upper(strip_outer_whitespace(col))
