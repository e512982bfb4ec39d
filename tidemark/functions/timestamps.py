"""Timestamp and number parsing for vendor text fields.

Every parser is a ``try_`` form: unreadable input becomes NULL instead of
failing the run (Spark's ANSI mode would otherwise throw).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


TIME_TEXT = r"^\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)?)?$"


def parse_timestamp(text: Column) -> Column:
    """RFC 3339 / ISO text to TIMESTAMP.

    Accepts ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss`` and RFC 3339 with ``Z``
    or an offset; digits beyond microseconds are dropped.  Text without a
    zone is read in the session time zone (UTC for these jobs).  Empty or bad
    text gives NULL.
    """
    # a year or a time of day alone would be completed from today's date
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(TIME_TEXT), F.try_to_timestamp(trimmed))


def to_double(text: Column) -> Column:
    """Numeric text to DOUBLE; empty or unreadable text gives NULL."""
    return F.nullif(F.trim(text), F.lit("")).try_cast("double")
