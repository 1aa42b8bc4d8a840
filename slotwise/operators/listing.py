"""Display listings and bar detail labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.functions.text import text_or_empty
from slotwise.operators.cleaning import local_time, with_parsed_times

def _listing_order():
    return [F.col("booking_date").asc_nulls_last(), F.col("start_time").asc_nulls_last()]


def room_listing(bookings: DataFrame) -> DataFrame:
    p = with_parsed_times(bookings)
    return p.select(
        "booking_date", F.col("start_text").alias("start_time"), F.col("end_text").alias("end_time"),
        "conference_type", "person_name", "company_name", "affiliation", "email",
        "booking_description", local_time(F.col("created_at")).alias("created_at_local"),
    ).orderBy(*_listing_order())


def resource_listing(kept: DataFrame) -> DataFrame:
    p = with_parsed_times(kept)
    return p.select(
        "booking_date", F.col("start_text").alias("start_time"), F.col("end_text").alias("end_time"),
        "resource_type", "person_name", "company_name", "affiliation", "email",
        local_time(F.col("created_at")).alias("created_at_local"),
        "payment_status", "payment_id", "payment_date",
    ).orderBy(*_listing_order())


def bar_labels(bookings: DataFrame, description=None) -> DataFrame:
    """person, company, date_text, from_text, to_text and description of
    each given booking (already restricted to the ones with bars)."""
    p = with_parsed_times(bookings)
    desc = description if description is not None else F.lit(None).cast("string")
    return p.select("id", text_or_empty(F.col("person_name")).alias("person"),
                    text_or_empty(F.col("company_name")).alias("company"),
                    F.date_format("booking_date", "yyyy-MM-dd").alias("date_text"),
                    F.col("start_text").alias("from_text"), F.col("end_text").alias("to_text"),
                    desc.alias("description"))
