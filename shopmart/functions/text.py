"""Text expressions: trimming, blank detection and the customer's full name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing run of Unicode space separators (class Zs: U+0020, U+00A0,
# U+2000-U+200A, U+3000, ...). Tabs are control characters, not Zs, so they stay.
# \A and \z anchor at the very ends: "$" would also match before a final newline.
_EDGE_SPACES = r"\A\p{Zs}+|\p{Zs}+\z"

# Whole value made only of blank characters: space, tab and no-break space (U+00A0).
_ONLY_SPACE = "\\A[ \t\u00a0]*\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip surrounding Unicode space separators, keeping tabs and case; NULL stays NULL."""
    return F.regexp_replace(_col(c), _EDGE_SPACES, "")


def is_blank(c: Column | str) -> Column:
    """True for an empty or white-space-only text, false otherwise, NULL for NULL."""
    return _col(c).rlike(_ONLY_SPACE)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))
