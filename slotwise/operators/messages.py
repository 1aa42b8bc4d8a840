"""Confirmation messages and the outbox of bookings to confirm."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.text import collapse_ws, display_description, text_or_empty
from slotwise.operators.cleaning import with_parsed_times
from slotwise.sources.appends import append_missing

RULE = "-" * 60


def _settings(notify: DataFrame, scope: str) -> DataFrame:
    return notify.where(F.col("scope") == scope).select(
        F.col("scope").alias("_scope"), F.col("primary_contact").alias("_p"),
        F.col("secondary_contact").alias("_s"), F.col("cc_emails").alias("_cc"),
        F.col("payment_link").alias("_l"))


def _with_settings(bookings: DataFrame, notify: DataFrame, scope: str) -> DataFrame:
    b = with_parsed_times(bookings).withColumn("_bscope", F.lit(scope))
    s = _settings(notify, scope)
    return b.join(s, b["_bscope"] == s["_scope"], "left")


def _date_text() -> Column:
    return text_or_empty(F.date_format("booking_date", "yyyy-MM-dd"))


def room_subject() -> Column:
    return F.concat(F.lit("Booking confirmation for "), text_or_empty(F.col("conference_type")),
                    F.lit(" Conference Room on "), _date_text())


def resource_subject() -> Column:
    return F.concat(F.lit("Booking confirmation for resource(s) on "), _date_text())


def room_body() -> Column:
    e = text_or_empty
    desc = display_description(collapse_ws(F.col("booking_description")))
    return F.concat(
        F.lit("Hello "), e(F.col("person_name")), F.lit(",\n\nYour booking for "),
        e(F.col("conference_type")), F.lit(" conference room has been confirmed.\n\nDate: "),
        _date_text(), F.lit(" (YYYY/MM/DD)\nFrom: "), e(F.col("start_text")),
        F.lit("\nTo: "), e(F.col("end_text")), F.lit("\nCompany: "), e(F.col("company_name")),
        F.lit("\nAffiliation: "), e(F.col("affiliation")), F.lit("\nDescription: "), desc,
        F.lit("\n\nThank you!\n\nPrimary Contact: "), e(F.col("_p")),
        F.lit("\nSecondary Contact: "), e(F.col("_s")), F.lit("\n"))


def resource_body() -> Column:
    e = text_or_empty
    return F.concat(
        F.lit("Hello "), e(F.col("person_name")),
        F.lit(",\n\nYour booking for resources has been confirmed (subject to the receipt of payment).\n\nDate: "),
        _date_text(), F.lit(" (YYYY/MM/DD)\nFrom: "), e(F.col("start_text")),
        F.lit("\nTo: "), e(F.col("end_text")), F.lit("\nCompany: "), e(F.col("company_name")),
        F.lit("\nAffiliation: "), e(F.col("affiliation")),
        F.lit("\n\nResources Booked: "), e(F.col("resource_type")),
        F.lit(".\n\nThank you!\n\nPrimary Contact: "), e(F.col("_p")),
        F.lit("\nSecondary Contact: "), e(F.col("_s")), F.lit("\n\n" + RULE + "\nNOTE: To enable us process this booking, please pay via: "),
        e(F.col("_l")),
        F.lit(" (comment your name during payment) and share the payment reference.\n"))


def room_confirmations(bookings: DataFrame, notify: DataFrame) -> DataFrame:
    j = _with_settings(bookings, notify, "rooms")
    return j.select("id", room_subject().alias("subject"), room_body().alias("body"))


def resource_confirmations(bookings: DataFrame, notify: DataFrame) -> DataFrame:
    j = _with_settings(bookings, notify, "resources")
    return j.select("id", resource_subject().alias("subject"), resource_body().alias("body"))


def outbox(bookings: DataFrame, notify: DataFrame, scope: str, since: dt.datetime,
           body: bool = False, more: tuple[str, ...] = ()) -> DataFrame:
    """Outbox rows for bookings created at or after ``since``, with the
    message text if ``body`` is set, and ``more`` columns of the bookings."""
    # Parsed from text: a datetime literal would pass through the session zone.
    since_at = F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")
    fresh = bookings.where(F.col("created_at") >= since_at)
    j = _with_settings(fresh, notify, scope)
    to = F.when(F.col("email").isNull(), F.array().cast("array<string>")).otherwise(F.array(F.col("email")))
    cc = F.coalesce(F.col("_cc"), F.array().cast("array<string>"))
    subject = room_subject() if scope == "rooms" else resource_subject()
    text = [(room_body() if scope == "rooms" else resource_body()).alias("body")] if body else []
    return j.select(F.lit(scope).alias("scope"), F.col("id").alias("booking_id"),
                    F.col("email").alias("to_email"), F.concat(to, cc).alias("recipients"),
                    F.array_join(F.col("_cc"), ", ").alias("cc"), subject.alias("subject"), *text, *more)


def append_outbox(rows: DataFrame, path: str, lowest: int | None = None) -> None:
    """Append outbox rows to the table at ``path``, keyed by (scope,
    booking_id): keys already queued are skipped, so a rerun queues no
    booking twice.  Queuing never touches the bookings themselves.  No booking_id is
    below ``lowest``, if that is given."""
    append_missing(rows, path, ["scope", "booking_id"], lowest=lowest)
