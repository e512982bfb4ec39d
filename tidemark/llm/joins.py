"""Joins that send the small side to every task only where its size has been counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_ROWS = 1_000_000  # rows of a few numbers, some 50 MB


def counted(rows: DataFrame, limit: int = SMALL_ROWS) -> DataFrame:
    """Mark a narrow, already computed table for broadcast if it has at most ``limit`` rows; else leave the choice to Spark."""
    return F.broadcast(rows) if rows.count() <= limit else rows
