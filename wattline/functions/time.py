"""Time column expressions for zone-less (``timestamp_ntz``) readings.

All arithmetic is done on microseconds since an NTZ epoch, so results never
depend on the session time zone (``date_trunc`` would turn NTZ into a zoned
timestamp, and ``unix_micros`` rejects NTZ).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

PERIOD_CODES = ("D", "W", "M", "Q", "A")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_micros(ts) -> Column:
    """Microseconds since 1970-01-01 of an NTZ timestamp, as bigint."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), _col(ts))


def from_micros(us) -> Column:
    """NTZ timestamp from microseconds since 1970-01-01."""
    return F.timestamp_add("MICROSECOND", _col(us), F.expr(EPOCH))


def round_to_second(ts) -> Column:
    """Round to the nearest second, halves to even."""
    return from_micros(F.bround(to_micros(ts), -6))


def floor_to_width(ts, width_minutes: int) -> Column:
    """Floor to a bucket of ``width_minutes``; widths dividing a day align to midnight."""
    if width_minutes <= 0 or (24 * 60) % width_minutes:
        raise ValueError(f"bucket width {width_minutes} min must divide a day")
    width = width_minutes * MICROS_PER_MINUTE
    us = to_micros(ts)
    return from_micros(us - F.pmod(us, F.lit(width)))


def floor_to_hour(ts) -> Column:
    return floor_to_width(ts, 60)


def day_type(ts_or_date) -> Column:
    """``Weekday`` for Monday to Friday, then ``Saturday`` and ``Sunday``."""
    wd = F.weekday(_col(ts_or_date))
    return F.when(wd < 5, "Weekday").when(wd == 5, "Saturday").otherwise("Sunday")


def season(month, high_months=(5, 6, 7, 8)) -> Column:
    """``high`` in the winter demand months, else ``low``."""
    return F.when(_col(month).isin(*high_months), "high").otherwise("low")


def period_end(day, interval: str) -> Column:
    """Label of the period holding ``day``: its last day (the Sunday ending a week)."""
    d = _col(day)
    interval = normalise_period(interval)
    if interval == "D":
        return d
    if interval == "W":
        return F.date_add(d, (F.lit(6) - F.weekday(d)).cast("int"))
    if interval == "M":
        return F.last_day(d)
    if interval == "Q":
        return F.last_day(F.add_months(F.trunc(d, "quarter"), 2))
    return F.make_date(F.year(d), F.lit(12), F.lit(31))


def period_start(end, interval: str) -> Column:
    """First day of the period whose label is ``end``."""
    e = _col(end)
    interval = normalise_period(interval)
    if interval == "D":
        return e
    if interval == "W":
        return F.date_sub(e, 6)
    if interval == "M":
        return F.trunc(e, "month")
    if interval == "Q":
        return F.trunc(e, "quarter")
    return F.trunc(e, "year")


def period_hours(end, interval: str) -> Column:
    """Calendar hours in the period labelled ``end``, whatever was observed."""
    return ((F.datediff(_col(end), period_start(end, interval)) + 1) * 24).cast("int")


def next_period_end(end, interval: str, steps: int = 1) -> Column:
    """Label of the period ``steps`` after the one labelled ``end``."""
    e = _col(end)
    interval = normalise_period(interval)
    if interval == "D":
        return F.date_add(e, steps)
    if interval == "W":
        return F.date_add(e, 7 * steps)
    months = {"M": 1, "Q": 3, "A": 12}[interval] * steps
    return F.last_day(F.add_months(period_start(e, interval), months))


def normalise_period(interval: str) -> str:
    code = {"Y": "A", "YE": "A", "ME": "M", "QE": "Q"}.get(interval, interval)
    if code not in PERIOD_CODES:
        raise ValueError(f"unsupported period {interval!r}; use one of {PERIOD_CODES}")
    return code
