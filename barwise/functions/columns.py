"""Column expressions shared by the operators.

Windows always partition by ``series_id`` and order by ``ts``, so every
indicator of a panel shares one hash partitioning and one sort. Frames count
rows, not elapsed time: a missing week is simply skipped over.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

SERIES = "series_id"
TS = "ts"
PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_COLUMNS = ("open", "high", "low", "close", "volumefrom", "volumeto")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def series_window() -> WindowSpec:
    """All rows of one series in time order."""
    return Window.partitionBy(SERIES).orderBy(TS)


def trailing(n: int) -> WindowSpec:
    """The current row and the n-1 rows before it."""
    return series_window().rowsBetween(1 - n, 0)


def running() -> WindowSpec:
    """From the first row of the series up to the current row."""
    return series_window().rowsBetween(Window.unboundedPreceding, 0)


def before_current() -> WindowSpec:
    """From the first row of the series up to, not including, the current row."""
    return series_window().rowsBetween(Window.unboundedPreceding, -1)


def full_window(value: Column, inputs: Iterable[str | Column], n: int) -> Column:
    """``value`` where all n trailing rows hold every input non-null, else null.

    This is the default ``min_periods`` rule of a rolling window: an n-row
    statistic exists only once n complete rows are available.
    """
    w = trailing(n)
    cond = None
    for c in inputs:
        part = F.count(col(c)).over(w) == n
        cond = part if cond is None else cond & part
    return F.when(cond, value)


def exact_mean(c: str | Column, window: WindowSpec) -> Column:
    """Mean over a window summed exactly as decimals, as a double.

    Used where means are compared with each other: equal inputs give equal
    means whatever the row order, so ties stay ties. Values of 1e20 and more do
    not fit and are left out, as nulls are.
    """
    return F.avg(col(c).try_cast("decimal(38,18)")).over(window).cast("double")


def div(a: str | Column, b: str | Column) -> Column:
    """Division that gives null instead of failing or returning infinity on zero."""
    return F.try_divide(col(a), col(b))


def nan_to_null(c: str | Column) -> Column:
    return F.nanvl(col(c), F.lit(None).cast("double"))


def finite_or_null(c: str | Column) -> Column:
    """Keep finite values; NaN and both infinities become null."""
    x = col(c)
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def is_first_row() -> Column:
    """True on the first row of each series."""
    return F.lag(F.lit(1)).over(series_window()).isNull()


def utc_instant(iso: str) -> Column:
    """A timestamp literal for an instant given as ``YYYY-MM-DD[ HH:MM:SS]`` UTC.

    Built from epoch seconds so that it does not depend on the session zone.
    """
    import datetime as _dt

    text = iso.replace("T", " ")
    fmt = "%Y-%m-%d %H:%M:%S" if ":" in text else "%Y-%m-%d"
    t = _dt.datetime.strptime(text, fmt).replace(tzinfo=_dt.timezone.utc)
    return F.timestamp_seconds(F.lit(int(t.timestamp())))


def week_start(ts: str | Column) -> Column:
    """Monday 00:00 UTC of the week holding ``ts``, independent of the session zone."""
    us = F.unix_micros(col(ts))
    week_us = 7 * 86400 * 1_000_000
    monday_offset_us = 4 * 86400 * 1_000_000  # 1970-01-05 was the first Monday
    return F.timestamp_micros(us - F.pmod(us - F.lit(monday_offset_us), F.lit(week_us)))


def hour_start(ts: str | Column) -> Column:
    """The hour holding ``ts`` (UTC), independent of the session zone."""
    us = F.unix_micros(col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(3600 * 1_000_000)))
