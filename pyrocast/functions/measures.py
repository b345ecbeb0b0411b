"""Null, NaN and sentinel handling for detection measures.

Spark orders NaN above every number (``NaN > 0`` is true), so every test
below guards NaN explicitly; a negative value is the exports' invalid marker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_missing(col: Column | str) -> Column:
    """True when the value is NULL or NaN."""
    c = _c(col)
    return c.isNull() | F.isnan(c)


def is_present(col: Column | str) -> Column:
    """True when the value is neither NULL nor NaN."""
    return ~is_missing(col)


def clamp_nonnegative(col: Column | str) -> Column:
    """Negative, NULL or NaN -> 0.0; other values unchanged."""
    c = _c(col)
    return F.when(is_missing(c) | (c < 0), F.lit(0.0)).otherwise(c.cast("double"))


def invalid_to_null(col: Column | str) -> Column:
    """Negative, NULL or NaN -> NULL; other values unchanged."""
    c = _c(col)
    return F.when(is_present(c) & (c >= 0), c.cast("double"))


def flag_positive(col: Column | str) -> Column:
    """1 when the value is a number above 0, else 0 (NULL and NaN included)."""
    c = _c(col)
    return F.when(is_present(c) & (c > 0), F.lit(1)).otherwise(F.lit(0))
