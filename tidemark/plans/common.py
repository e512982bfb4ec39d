"""Shared helpers of the job plans: table access and the run date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.landing import read_table


class Tables:
    """Lazy access to the landed tables of one folder, read with declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)


def to_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def resolve_as_of(df: DataFrame, col: str, as_of=None) -> dt.date:
    """The run date: ``as_of`` when given, else the latest date of ``col`` in ``df``.

    Only one scalar reaches the driver.
    """
    if as_of is not None:
        return to_date(as_of)
    latest = df.agg(F.date_format(F.max(F.col(col)), "yyyy-MM-dd").alias("d")).first()[0]
    return to_date(latest) if latest is not None else dt.date.today()


def resolve_at(df: DataFrame, col: str, at=None) -> str:
    """A moment in time as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` (session time zone).

    ``at`` when given (a date means the end of that day), else the latest
    value of ``col``.  Kept as text so no Python time-zone conversion applies.
    """
    if at is not None:
        if isinstance(at, dt.datetime):
            return at.strftime("%Y-%m-%d %H:%M:%S.%f")
        if isinstance(at, dt.date):
            return end_of_day(at)
        text = str(at)
        return end_of_day(to_date(text)) if len(text) == 10 else text
    latest = df.agg(F.date_format(F.max(F.col(col)), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
    return latest if latest is not None else dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S.%f")


def end_of_day(day: dt.date) -> str:
    return f"{day.isoformat()} 23:59:59.999999"


def ts(value: str):
    """A TIMESTAMP literal from text, read in the session time zone."""
    return F.lit(value).cast("timestamp")


def day(value: dt.date):
    """A DATE literal."""
    return F.lit(value.isoformat()).cast("date")
