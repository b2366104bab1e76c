"""Day arithmetic and the parsing of report-window bounds.

Calendar days of timestamps are always UTC days, computed from epoch seconds so
they do not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# A bound is a four-digit year, a dash, a one- or two-digit month, a dash and
# a one- or two-digit day, with nothing else around it.
_BOUND = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}")
_BOUND_SQL = "^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_date(day: Column | str) -> Column:
    """A date as its ``YYYY-MM-DD`` string."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int")
    )


def midnight_utc(day: Column | str) -> Column:
    """The instant 00:00 UTC of a date."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("long") * SECONDS_PER_DAY)


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _col(day)).cast("date")


def month_start(day: Column | str) -> Column:
    """The first day of a date's month."""
    return F.trunc(_col(day), "month")


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


class BoundError(ValueError):
    """A report window that cannot be used: malformed or reversed bounds."""


def parse_bound(text: str) -> dt.date:
    """Parse one bound on the driver; raise ``BoundError`` if malformed."""
    if not isinstance(text, str) or not _BOUND.fullmatch(text):
        raise BoundError(f"malformed date bound {text!r}")
    year, month, day = (int(part) for part in text.split("-"))
    try:
        return dt.date(year, month, day)
    except ValueError as exc:
        raise BoundError(f"no such date {text!r}") from exc


def resolve_window(
    logical_day: dt.date | str, start: str | None = None, end: str | None = None
) -> tuple[dt.date, dt.date]:
    """The report window of a run.

    Bounds apply only when both are given and non-empty; otherwise the run
    reports on its logical day alone. A reversed range is an error, raised
    before any data is read.
    """
    if start and end:
        first, last = parse_bound(start), parse_bound(end)
        if first > last:
            raise BoundError(f"start {first} is after end {last}")
        return first, last
    day = as_date(logical_day)
    return day, day


def parse_bound_column(text: Column | str) -> Column:
    """Column form of :func:`parse_bound`: the date, or null if malformed."""
    col = _col(text)
    whole = F.regexp_extract(col, _BOUND_SQL, 0)
    well_formed = (F.length(whole) > 0) & (F.length(whole) == F.length(col))
    parts = F.split(col, "-")
    padded = F.concat_ws(
        "-",
        parts.getItem(0),
        F.lpad(parts.getItem(1), 2, "0"),
        F.lpad(parts.getItem(2), 2, "0"),
    )
    return F.when(well_formed, F.try_to_date(padded, "yyyy-MM-dd"))
