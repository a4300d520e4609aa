"""Column expressions shared by the transforms.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from shopmart.functions.text import full_name, is_blank, trim_spaces
from shopmart.functions.parsing import (
    parse_iso_date,
    parse_money,
    strict_int,
)

__all__ = [
    "full_name",
    "is_blank",
    "parse_iso_date",
    "parse_money",
    "strict_int",
    "trim_spaces",
]
