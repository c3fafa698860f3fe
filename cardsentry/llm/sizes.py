"""Joins whose small side is counted first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def small(df: DataFrame, rows: int, most: int = 1_000_000) -> DataFrame:
    """Broadcast a table of a counted size; beyond ``most`` rows Spark joins as it sees fit."""
    return F.broadcast(df) if rows <= most else df
