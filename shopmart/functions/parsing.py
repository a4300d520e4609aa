"""Strict parsing of exported text and strict narrowing casts.

Every parser keeps NULL as NULL and stops the job on a value it cannot read, whatever
the session's ANSI setting: the value is parsed with a ``try_`` function and a
non-NULL input that gives NULL raises through ``raise_error``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(10,2)"

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), value.cast("string")))


def parse_money(c: Column | str, name: str = "amount") -> Column:
    """Decimal text ('75', '75.0', '-99.99', '120.500') as decimal(10,2).

    Equal amounts written differently parse to the same value.
    """
    raw = _col(c)
    text = raw.cast("string")
    parsed = text.try_cast(MONEY_TYPE)
    plain = text.rlike(r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z")
    return (
        F.when(raw.isNull(), F.lit(None).cast(MONEY_TYPE))
        .when(plain & parsed.isNotNull(), parsed)
        .otherwise(_fail(f"not a number in {name}: ", raw))
    )


def parse_iso_date(c: Column | str, name: str = "date") -> Column:
    """ISO 'YYYY-MM-DD' text as a date."""
    raw = _col(c)
    parsed = F.try_to_date(raw.cast("string"), "yyyy-MM-dd")
    return (
        F.when(raw.isNull(), F.lit(None).cast("date"))
        .when(parsed.isNotNull(), parsed)
        .otherwise(_fail(f"not an ISO date in {name}: ", raw))
    )


def strict_int(c: Column | str, name: str = "value") -> Column:
    """A 64-bit integer narrowed to int; a value outside the int range stops the job."""
    raw = _col(c)
    in_range = raw.between(_INT_MIN, _INT_MAX)
    return (
        F.when(raw.isNull(), F.lit(None).cast("int"))
        .when(in_range, raw.cast("int"))
        .otherwise(_fail(f"out of int range in {name}: ", raw))
    )
