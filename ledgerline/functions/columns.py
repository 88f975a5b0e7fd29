"""Small column builders used across the warehouse. All are built-in Spark expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Business dates outside this inclusive range are out of range for every rule and load.
RANGE_START = dt.date(2020, 1, 1)
RANGE_END = dt.date(2030, 12, 31)
# Sentinel end of an open type 2 version.
OPEN_END = dt.date(9999, 12, 31)
# Lower watermark of the very first run.
EPOCH = dt.datetime(1900, 1, 1)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def in_range(c, lo=RANGE_START, hi=RANGE_END) -> Column:
    """Inclusive ``BETWEEN``; NULL stays NULL."""
    return col(c).between(F.lit(lo), F.lit(hi))


def out_of_range(c, lo=RANGE_START, hi=RANGE_END) -> Column:
    """True for a non-NULL value outside ``[lo, hi]``."""
    c = col(c)
    return c.isNotNull() & ~c.between(F.lit(lo), F.lit(hi))


def differs(a, b) -> Column:
    """Null-safe inequality (``IS DISTINCT FROM``)."""
    return ~col(a).eqNullSafe(col(b))


def text(c) -> Column:
    """Render a value as text: ISO dates, decimals with their scale, plain integers."""
    return col(c).cast("string")


def date_key(c) -> Column:
    """``yyyymmdd`` integer key of a date, NULL for NULL."""
    c = col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_start(c) -> Column:
    """First day of the month of a date."""
    return F.trunc(col(c), "month")


def month_label(c) -> Column:
    """``YYYY-MM`` label of a date."""
    return F.date_format(col(c), "yyyy-MM")


def joined(parts, sep: str = ", ") -> Column:
    """Join the non-NULL parts with ``sep`` (``CONCAT_WS``)."""
    return F.concat_ws(sep, *parts)
