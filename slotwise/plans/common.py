"""Shared parameters and table access of the packaged jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.sources.tables import read_table

# Reporting date used when a job is run without one; a fixed date keeps
# results repeatable.
AS_OF = dt.date(2026, 3, 16)

# Default "since" of the confirmation outbox: bookings created from then on.
OUTBOX_SINCE = dt.datetime(2026, 6, 1, 0, 0, 0)

# Default date and room of the day lookup.
LOOKUP_DAY = dt.date(2026, 3, 16)
LOOKUP_ROOM = "Grand Hall"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def default_selection(spark: SparkSession, folder: str) -> list[str]:
    """Name of the catalog row with the lowest ordinal (one value)."""
    row = (table(spark, folder, "resource_catalog")
           .agg(F.min_by("resource", "ordinal").alias("r")).first())
    return [] if row is None or row["r"] is None else [row["r"]]


def with_scope(scope: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(scope).alias("scope"), *df.columns)
