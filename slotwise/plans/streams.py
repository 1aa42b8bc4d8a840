"""Streaming admission jobs: drain the request table as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise import schemas
from slotwise.plans.common import table, with_scope
from slotwise.policy import Policy
from slotwise.session import scratch_path
from slotwise.streaming.admission import StreamAdmission, run


def stream_admission(spark: SparkSession, folder: str, policy: Policy, bookings_path: str, state: str | None = None,
                     requests_dir: str | None = None, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> StreamAdmission:
    """Run the stream to the end.  Accepted bookings are added to the booking table at ``bookings_path``;
    returns the admission, which reads decisions, bookings and outbox rows back."""
    pre = "room" if policy.scope == "rooms" else "resource"
    state = state or scratch_path(spark, f"{pre}-stream")
    adm = StreamAdmission(policy, bookings_path, table(spark, folder, f"{pre}_catalog"),
                          table(spark, folder, "notify_settings"), state)
    # A stream reads a table of one file only by a pattern; braces match the very name, be it a file or a folder.
    run(spark, requests_dir or f"{folder}/{{{pre}_requests.parquet}}", file_glob or "*.parquet",
        schemas.TABLES[f"{pre}_requests"], adm, state + "/_checkpoint", max_files_per_trigger)
    return adm


def stream_bookings(admission: StreamAdmission, spark: SparkSession) -> DataFrame:
    """The bookings that a drained stream has stored, in one shape for rooms and resources."""
    rooms = admission.policy.scope == "rooms"
    held = F.col("conference_type" if rooms else "resource_type").alias("held")
    description = F.col("booking_description") if rooms else F.lit(None).cast("string").alias("booking_description")
    rows = admission.stored_bookings(spark).select(
        "request_id", "id", "booking_date", "start_time", "end_time", held, "person_name", "company_name", "affiliation",
        "email", description.alias("description"), "created_at")
    return with_scope(admission.policy.scope, rows)
