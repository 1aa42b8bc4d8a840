"""Validation and admission jobs over request tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.functions.tokens import pack_list
from slotwise.operators import admission as ad
from slotwise.operators import usage
from slotwise.operators import validation as va
from slotwise.operators.conflicts import distinct_requests
from slotwise.plans.common import table, with_scope
from slotwise.policy import RESOURCES, ROOMS, Policy


def _inputs(spark, folder, policy):
    if policy.scope == "rooms":
        return (table(spark, folder, "room_requests"), table(spark, folder, "room_bookings"),
                table(spark, folder, "room_catalog"))
    return (table(spark, folder, "resource_requests"), table(spark, folder, "resource_bookings"),
            table(spark, folder, "resource_catalog"))


def validate_room_requests(spark: SparkSession, folder: str,
                           affiliations: tuple[str, ...] = ROOMS.affiliations) -> DataFrame:
    req, _, cat = _inputs(spark, folder, ROOMS)
    return va.validate(req, cat, replace(ROOMS, affiliations=affiliations))


def validate_resource_requests(spark: SparkSession, folder: str,
                               affiliations: tuple[str, ...] = RESOURCES.affiliations) -> DataFrame:
    req, _, cat = _inputs(spark, folder, RESOURCES)
    return va.validate(req, cat, replace(RESOURCES, affiliations=affiliations))


def _both(spark, folder, build):
    parts = []
    for pol in (ROOMS, RESOURCES):
        req, _, cat = _inputs(spark, folder, pol)
        parts.append(with_scope(pol.scope, build(req, cat, pol)))
    return parts[0].unionByName(parts[1])


def check_required(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder, lambda r, c, p: va.with_checks(r, p).select("id", "missing"))


def check_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder, lambda r, c, p: va.with_checks(r, p).select("id", "too_soon"))


def check_time_order(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder, lambda r, c, p: va.with_checks(r, p).select("id", "bad_order"))


def check_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder, lambda r, c, p: va.with_checks(r, p).select(
        "id", "email_too_long", "person_too_long", "company_too_long"))


def check_email(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder, lambda r, c, p: va.with_checks(r, p).select("id", "email_ok"))


def check_allowed_values(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder, lambda r, c, p: va.allowed_values(r, c, p))


def check_opening_hours(spark: SparkSession, folder: str) -> DataFrame:
    req, _, _ = _inputs(spark, folder, RESOURCES)
    return va.with_checks(req, RESOURCES).select("id", "outside_hours")


def rejection_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    v = _both(spark, folder, lambda r, c, p: va.validate(r, c, p))
    return (v.groupBy("scope", F.coalesce(F.col("reason"), F.lit("valid")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("requests")))


def pack_resources(spark: SparkSession, folder: str) -> DataFrame:
    req = distinct_requests(table(spark, folder, "resource_requests"))
    return req.select("id", pack_list(F.col("resources")).alias("resource_type"))


def admit_and_store(spark: SparkSession, folder: str, policy: Policy, bookings_path: str, outbox_path: str,
                    batch: str) -> DataFrame:
    """Decide the folder's requests against the booking table at ``bookings_path``,
    store the accepted ones there, queue their confirmations and return the decisions."""
    req, _, cat = _inputs(spark, folder, policy)
    return ad.decisions_view(ad.admit_batch(
        req, cat, table(spark, folder, "notify_settings"), policy, bookings_path, outbox_path, batch))


def admit_room_requests(spark: SparkSession, folder: str) -> DataFrame:
    req, book, cat = _inputs(spark, folder, ROOMS)
    return ad.decisions_view(ad.admit(req, book, cat, ROOMS))


def admit_resource_requests(spark: SparkSession, folder: str) -> DataFrame:
    req, book, cat = _inputs(spark, folder, RESOURCES)
    return ad.decisions_view(ad.admit(req, book, cat, RESOURCES))


def units_needed(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each room and resource the stored bookings and all valid requests would take."""
    parts = []
    for policy in (ROOMS, RESOURCES):
        req, book, cat = _inputs(spark, folder, policy)
        held = "conference_type" if policy.scope == "rooms" else "resources"
        valid = (va.validated(req, cat, policy, copies=True).where("reason IS NULL")
                 .select("id", "booking_date", "start_sec", "end_sec", held).distinct())
        parts.append(with_scope(policy.scope, usage.units_needed(book, valid, policy.scope)))
    return parts[0].unionByName(parts[1])


def alternative_times(spark: SparkSession, folder: str) -> DataFrame:
    """The next free time for every request that admission refuses for a clash."""
    parts = []
    for policy in (ROOMS, RESOURCES):
        req, book, cat = _inputs(spark, folder, policy)
        decided = ad.decide_valid(req, book, cat, policy).checkpoint()
        parts.append(with_scope(policy.scope, usage.alternative_times(decided, book, policy.scope)))
    return parts[0].unionByName(parts[1])
