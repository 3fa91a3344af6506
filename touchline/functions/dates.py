"""Date parsing and the calendar two-month bucket.

A bucket is a pair of calendar months within one year: Jan-Feb is period 1,
Mar-Apr period 2, ..., Nov-Dec period 6. It never spans two years, so it is
always used together with the year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts of a CRM created date; the first two allow one-digit month, day and hour.
CRM_DATE_FORMATS: tuple[str, ...] = ("M/d/yyyy", "M/d/yyyy H:mm", "yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")

# Layout of the side files' dates: day first, one or two digits for day and month.
DAYFIRST_FORMAT = "d-M-yyyy"

# What these layouts look like; Spark's parser alone would also take a day of three digits.
_CRM_SHAPE = (r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2})?"
              r"|[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?)$")
_DAYFIRST_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_report_date(c: str | Column) -> Column:
    """Strict ``yyyyMMdd``: eight ASCII digits forming a real date, else the job fails.

    The check does not depend on ANSI mode: a bad value raises through
    ``raise_error`` instead of becoming null.
    """
    text = _col(c)
    parsed = F.try_to_date(text, "yyyyMMdd")
    return F.when(text.rlike("^[0-9]{8}$") & parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("invalid report_date: "), F.coalesce(text, F.lit("NULL"))))
    )


def parse_crm_created(c: str | Column, formats: tuple[str, ...] = CRM_DATE_FORMATS) -> Column:
    """CRM created date-time under the accepted layouts, else null (as a zone-less timestamp)."""
    text = _col(c)
    parsed = F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in formats])
    return F.when(text.rlike(_CRM_SHAPE), parsed.cast("timestamp_ntz"))


def parse_dayfirst(c: str | Column, fmt: str = DAYFIRST_FORMAT) -> Column:
    """Day-month-year date (``5-1-2024`` and ``05-01-2024`` are 5 January), else null."""
    text = _col(c)
    parsed = F.try_to_date(text, fmt)
    return F.when(text.rlike(_DAYFIRST_SHAPE), parsed) if fmt == DAYFIRST_FORMAT else parsed


def bimonth_period(d: str | Column) -> Column:
    """Two-month period of a date or timestamp: 1 (Jan-Feb) to 6 (Nov-Dec)."""
    return (F.floor((F.month(_col(d)) - 1) / 2) + 1).cast("int")


def bucket_start(d: str | Column) -> Column:
    """First day of the bucket holding ``d``."""
    day = _col(d)
    return F.make_date(F.year(day), (bimonth_period(day) - 1) * 2 + 1, F.lit(1))


def bucket_end(d: str | Column) -> Column:
    """Last day of the bucket holding ``d`` (29 February in leap years)."""
    return F.last_day(F.add_months(bucket_start(d), 1))


def _python_bucket_start(day: dt.date) -> dt.date:
    return dt.date(day.year, (day.month - 1) // 2 * 2 + 1, 1)


def expand_range(start: dt.date | str, end: dt.date | str) -> tuple[dt.date, dt.date]:
    """Widen a requested date range to whole buckets; a start after the end is rejected.

    This works on the two parameters of a run, not on table data, so it is
    plain Python; :func:`bucket_start` and :func:`bucket_end` are the column forms.
    """
    lo = dt.date.fromisoformat(start) if isinstance(start, str) else start
    hi = dt.date.fromisoformat(end) if isinstance(end, str) else end
    if lo > hi:
        raise ValueError(f"start date {lo} is after end date {hi}")
    first = _python_bucket_start(lo)
    hi_start = _python_bucket_start(hi)
    next_bucket = dt.date(hi_start.year + (hi_start.month + 2 > 12), (hi_start.month + 1) % 12 + 1, 1)
    return first, next_bucket - dt.timedelta(days=1)


def period_of_month(m: str | Column) -> Column:
    """Two-month period of a month number 1-12."""
    return (F.floor((_col(m) - 1) / 2) + 1).cast("int")
