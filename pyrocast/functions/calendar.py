"""Pass-time parsing and calendar keys.

Week numbers are ISO weeks paired with the *calendar* year and month of the
same day, so 2024-12-30 is week 1 of year 2024, month 12. Weekly facts are
keyed that way, and a week that spans two months or years gives two rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one pass-time layout accepted: yyyy-MM-dd HH:mm:ss with a 24-hour clock.
PASS_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def parse_pass_time(col: Column | str) -> Column:
    """Text -> naive timestamp (``timestamp_ntz``), or NULL.

    Only text that is exactly ``yyyy-MM-dd HH:mm:ss`` and names a real date and
    time parses; other layouts, empty text and impossible dates give NULL. The
    result does not depend on the session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(PASS_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """Calendar year, month, day and ISO week of a timestamp, as int columns."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return {
        "year": F.year(t),
        "month": F.month(t),
        "day": F.dayofmonth(t),
        "week": F.weekofyear(t),
    }


def next_week(week: Column) -> Column:
    """The week after ``week`` on a 52-week wheel: 51 -> 52, 52 -> 1, 53 -> 2."""
    return (week % 52 + 1).cast("int")


def cyclic(value: Column | str, period: int) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*value/period, so the period wraps smoothly."""
    v = F.col(value) if isinstance(value, str) else value
    angle = v.cast("double") * (2.0 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), t.cast("timestamp_ntz")))
