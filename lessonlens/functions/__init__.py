"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions (JVM side, inside whole-stage
code generation) except the Unicode normal-form check, which Spark lacks and
which runs as an Arrow-batched pandas UDF.
"""

from lessonlens.functions.dates import (
    iso_date,
    midnight_utc,
    month_start,
    parse_bound,
    parse_bound_column,
    resolve_window,
    utc_date,
    week_start,
)
from lessonlens.functions.names import is_not_nfc
from lessonlens.functions.status import counts_as_active

__all__ = [
    "counts_as_active",
    "is_not_nfc",
    "iso_date",
    "midnight_utc",
    "month_start",
    "parse_bound",
    "parse_bound_column",
    "resolve_window",
    "utc_date",
    "week_start",
]
