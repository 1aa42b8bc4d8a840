"""Reading the booking tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise import schemas
from slotwise.functions.times import strict_seconds, with_normalized_time


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def scan_bookings(bookings: DataFrame, schema) -> DataFrame:
    """Every stored booking with the fixed column list, values unchanged,
    delivered in chronological order: date, parsed start, id, nulls first."""
    cols = schemas.column_names(schema)
    keyed = with_normalized_time(bookings.select(*cols), "start_time", "_start_text")
    return (keyed.withColumn("_start_sec", strict_seconds(F.col("_start_text")))
            .orderBy(F.col("booking_date").asc_nulls_first(),
                     F.col("_start_sec").asc_nulls_first(),
                     F.col("id").asc_nulls_first())
            .drop("_start_text", "_start_sec"))
