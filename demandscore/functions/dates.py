"""Month handling: a month is stored as its first day and used as an ordinary key."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MonthLike = dt.date | str

#: In place of a list of months: every row, those without a month included.
ANY_MONTH = "any"


def parse_month(value: MonthLike) -> dt.date:
    """Accept a date, 'YYYY-MM' or 'YYYY-MM-DD' and return the first day of that month."""
    if isinstance(value, dt.datetime):
        return dt.date(value.year, value.month, 1)
    if isinstance(value, dt.date):
        return value.replace(day=1)
    parts = str(value).strip().split("-")
    return dt.date(int(parts[0]), int(parts[1]), 1)


def add_months(month: dt.date, n: int) -> dt.date:
    index = month.year * 12 + (month.month - 1) + n
    return dt.date(index // 12, index % 12 + 1, 1)


def previous_month(today: dt.date | None = None) -> dt.date:
    """The default report month: the month before the run date."""
    today = today or dt.date.today()
    return add_months(today.replace(day=1), -1)


def window_bounds(anchor: MonthLike, n: int = 12) -> tuple[dt.date, dt.date]:
    """First and last month of the n-month window ending at the anchor."""
    if n < 1:
        raise ValueError(f"window length must be at least 1, got {n}")
    end = parse_month(anchor)
    return add_months(end, 1 - n), end


def months_between_inclusive(first: MonthLike, last: MonthLike) -> list[dt.date]:
    a, b = parse_month(first), parse_month(last)
    out, m = [], a
    while m <= b:
        out.append(m)
        m = add_months(m, 1)
    return out


def first_of_month(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c, "MM")


def _ranges(months: list[dt.date]) -> list[tuple[dt.date, dt.date]]:
    """Collapse months into half-open [start, end) ranges of consecutive months."""
    out: list[tuple[dt.date, dt.date]] = []
    for m in sorted(set(months)):
        if out and out[-1][1] == m:
            out[-1] = (out[-1][0], add_months(m, 1))
        else:
            out.append((m, add_months(m, 1)))
    return out


def in_months(c: Column | str, months: Iterable[MonthLike] | None) -> Column:
    """Predicate 'the date falls in one of these months' as ranges on the raw column.

    Ranges on the stored column reach the Parquet reader as pushed filters, while a test on
    trunc(month) would not.  ``None`` means every month (rows with a NULL date still drop), ``ANY_MONTH`` every row.
    """
    c = F.col(c) if isinstance(c, str) else c
    if months == ANY_MONTH:
        return F.lit(True)
    if months is None:
        return c.isNotNull()
    ranges = _ranges([parse_month(m) for m in months])
    if not ranges:
        return F.lit(False)
    pred = None
    for start, end in ranges:
        p = (c >= F.lit(start)) & (c < F.lit(end))
        pred = p if pred is None else (pred | p)
    return pred


def month_label(c: Column | str) -> Column:
    """Short month name, such as 'Jan'."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c, "MMM")
