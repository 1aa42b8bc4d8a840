"""Cleaning stored bookings: parsed times, intervals, dates, local times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.text import collapse_ws, display_description
from slotwise.functions.times import (at_seconds, parts_hours, parts_seconds, strict_parts,
                                      with_normalized_time)
from slotwise.functions.tokens import text_tokens
from slotwise.policy import VENUE_ZONE


def local_time(utc: Column) -> Column:
    """UTC wall time to venue wall time, independent of the session zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(VENUE_ZONE), utc)


def with_parsed_times(bookings: DataFrame) -> DataFrame:
    """Add start_text/end_text (normalized), start_h/end_h and start_sec/end_sec."""
    df = with_normalized_time(bookings, "start_time", "start_text")
    df = with_normalized_time(df, "end_time", "end_text")
    return (df.withColumn("_sp", strict_parts(F.col("start_text")))
            .withColumn("_ep", strict_parts(F.col("end_text")))
            .withColumn("start_h", parts_hours(F.col("_sp")))
            .withColumn("end_h", parts_hours(F.col("_ep")))
            .withColumn("start_sec", parts_seconds(F.col("_sp")))
            .withColumn("end_sec", parts_seconds(F.col("_ep")))
            .drop("_sp", "_ep"))


def parsable(df: DataFrame) -> DataFrame:
    """Rows whose date, start and end all parse (after ``with_parsed_times``)."""
    return df.where(F.col("booking_date").isNotNull() & F.col("start_h").isNotNull()
                    & F.col("end_h").isNotNull())


def normalize_times(bookings: DataFrame) -> DataFrame:
    return with_parsed_times(bookings).select("id", "start_text", "end_text")


def fractional_hours(bookings: DataFrame) -> DataFrame:
    return with_parsed_times(bookings).select("id", "start_h", "end_h")


def drop_unparsable(bookings: DataFrame) -> DataFrame:
    return parsable(with_parsed_times(bookings)).select("id", "booking_date", "start_h", "end_h")


def duration_hours(start_h: Column, end_h: Column) -> Column:
    """End minus start; zero or negative becomes a quarter hour."""
    d = end_h - start_h
    return F.when(d > 0, d).otherwise(F.lit(0.25))


def booking_durations(bookings: DataFrame) -> DataFrame:
    return (parsable(with_parsed_times(bookings))
            .select("id", duration_hours(F.col("start_h"), F.col("end_h")).alias("dur_h")))


def booking_intervals(bookings: DataFrame) -> DataFrame:
    p = with_parsed_times(bookings)
    return p.select("id",
                    at_seconds(F.col("booking_date"), F.col("start_sec")).alias("start_at"),
                    at_seconds(F.col("booking_date"), F.col("end_sec")).alias("end_at"))


def local_created_at(bookings: DataFrame) -> DataFrame:
    return bookings.select("id", local_time(F.col("created_at")).alias("created_at_local"))


def normalize_dates(bookings: DataFrame) -> DataFrame:
    return bookings.select(
        "id",
        F.date_format("booking_date", "yyyy-MM-dd").alias("date_text"),
        F.date_format(local_time(F.col("created_at")), "yyyy-MM-dd HH:mm:ss").alias("created_text"))


def clean_descriptions(room_bookings: DataFrame) -> DataFrame:
    cleaned = collapse_ws(F.col("booking_description"))
    return (room_bookings.select("id", cleaned.alias("cleaned"))
            .withColumn("display", display_description(F.col("cleaned"))))


def in_window(day: Column, as_of: dt.date | None, back: int, ahead: int) -> Column:
    """as_of - back <= day < as_of + ahead; never true for a null day or as_of."""
    a = F.lit(as_of).cast("date")
    return (day >= F.date_sub(a, back)) & (day < F.date_add(a, ahead))


def rolling_window(bookings: DataFrame, as_of: dt.date | None, back: int, ahead: int) -> DataFrame:
    return bookings.where(in_window(F.col("booking_date"), as_of, back, ahead)).select("id")


def invalid_durations(bookings: DataFrame) -> DataFrame:
    p = parsable(with_parsed_times(bookings))
    return p.agg(F.count_if(F.col("end_h") <= F.col("start_h")).alias("invalid_durations"))


def date_range(bookings: DataFrame) -> DataFrame:
    p = parsable(with_parsed_times(bookings))
    return p.agg(F.min("booking_date").alias("min_date"), F.max("booking_date").alias("max_date"))


_TYPED_COMMON = ["person_name", "company_name", "affiliation", "email"]


def _failing_fields() -> Column:
    """The fields that are null or do not parse, in this order."""
    fields = {"booking_date": "booking_date", "start_time": "start_sec", "end_time": "end_sec"}
    return F.array_compact(F.array(*[F.when(F.col(parsed).isNull(), F.lit(name)) for name, parsed in fields.items()]))


def typed_room_bookings(room_bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed room bookings and the quarantine of rows that do not parse."""
    p = with_parsed_times(room_bookings).withColumn("_fail", _failing_fields())
    good = p.where(F.size("_fail") == 0).select(
        "id", "booking_date", "start_sec", "end_sec", F.col("conference_type").alias("room"),
        *_TYPED_COMMON, collapse_ws(F.col("booking_description")).alias("description"),
        "created_at", local_time(F.col("created_at")).alias("created_at_local"))
    bad = p.where(F.size("_fail") > 0).select(
        F.col("_fail").alias("failed"), *room_bookings.columns)
    return good, bad


def typed_resource_bookings(resource_bookings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed resource bookings and the quarantine of rows that do not parse."""
    p = with_parsed_times(resource_bookings).withColumn("_fail", _failing_fields())
    good = p.where(F.size("_fail") == 0).select(
        "id", "booking_date", "start_sec", "end_sec", text_tokens(F.col("resource_type")).alias("tokens"),
        "resource_type", *_TYPED_COMMON, "created_at",
        local_time(F.col("created_at")).alias("created_at_local"),
        "payment_status", "payment_id", "payment_date")
    bad = p.where(F.size("_fail") > 0).select(
        F.col("_fail").alias("failed"), *resource_bookings.columns)
    return good, bad


def write_typed(good: DataFrame, bad: DataFrame, typed_path: str, quarantine_path: str) -> None:
    """Write the typed table partitioned by booking_date and the quarantine
    to new folders.  Rows are arranged by date first, so that a date gets few files."""
    good.repartitionByRange("booking_date", "id").write.partitionBy("booking_date").parquet(typed_path)
    bad.write.parquet(quarantine_path)
