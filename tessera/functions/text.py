"""Column expressions over text: stripping, blank tests and token lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() understands it: Unicode white space plus the
# ASCII information separators.
WHITE_SPACE = r"[\s\x1c-\x1f]"
_EDGE_SPACE = rf"(?U)^{WHITE_SPACE}+|{WHITE_SPACE}+$"


def strip(col: Column | str) -> Column:
    """Remove surrounding white space, tabs included (Spark's trim only removes blanks)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _EDGE_SPACE, "")


def has_visible_char(col: Column | str) -> Column:
    """True when the text holds at least one non-white-space character; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(rf"(?U)[^\s\x1c-\x1f]")


def tokens(col: Column | str, sep: str = " ") -> Column:
    """Split on a single separator character and drop empty tokens; repeats are kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, _regex_literal(sep)), lambda t: t != F.lit(""))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in sep)
