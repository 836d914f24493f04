"""Calendar helpers that never depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def utc_date(epoch_seconds: Column | str) -> Column:
    """UTC calendar day of an epoch-seconds value, by integer arithmetic."""
    days = F.floor(_c(epoch_seconds) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def as_utc(time: Column | str) -> Column:
    """The instant of a zoneless UTC time, whatever zone the session has."""
    t = _c(time)
    minutes = (F.unix_date(t.cast("date")).cast("long") * 24 + F.hour(t)) * 60 + F.minute(t)
    micros = F.extract(F.lit("SECOND"), t) * 1_000_000
    return F.timestamp_micros(minutes * 60_000_000 + micros.cast("long"))


def month_start(date: Column | str) -> Column:
    return F.trunc(_c(date), "month")


def iso_week_start(date: Column | str) -> Column:
    """Monday of the ISO week holding ``date``."""
    d = _c(date)
    # dayofweek: 1 = Sunday ... 7 = Saturday; Monday maps to 0 days back.
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def month_bounds(year: int, month: int) -> tuple[_dt.date, _dt.date]:
    """First day of ``year-month`` and first day of the following month."""
    start = _dt.date(year, month, 1)
    end = _dt.date(year + month // 12, month % 12 + 1, 1)
    return start, end


def in_month(date: Column | str, year: int | None, month: int | None) -> Column | None:
    """Half-open filter ``start <= date < next month start``, or None for all.

    Comparing the raw date column with literals lets the filter reach the
    Parquet scan as a pushed predicate.
    """
    if year is None and month is None:
        return None
    if year is None or month is None:
        raise ValueError("give both year and month, or neither")
    start, end = month_bounds(int(year), int(month))
    d = _c(date)
    return (d >= F.lit(start)) & (d < F.lit(end))
