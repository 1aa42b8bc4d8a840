"""Validation of booking requests against the ordered form rules.

Each rule is a column; none raises.  Request times must be strict HH:MM:SS
text; anything else counts as missing.  ``validate`` reports the first rule
a request fails, in the fixed order of the policy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.text import email_ok, is_blank
from slotwise.functions.times import at_seconds
from slotwise.operators.conflicts import distinct_requests, request_times
from slotwise.policy import FIELD_LIMIT, Policy


def with_checks(requests: DataFrame, policy: Policy, distinct: bool = False) -> DataFrame:
    """Distinct requests with start_sec/end_sec and every rule column
    (``distinct`` says the input already holds one row per id)."""
    r = request_times(requests if distinct else distinct_requests(requests))
    if policy.scope == "rooms":
        item_missing = F.col("conference_type").isNull() | (F.col("conference_type") == "")
    else:
        item_missing = F.col("resources").isNull() | (F.size("resources") == 0)
    labels = [
        (F.col("booking_date").isNull(), "Booking Date"),
        (F.col("start_sec").isNull(), "Start Time"),
        (F.col("end_sec").isNull(), "End Time"),
        (item_missing, policy.item_label),
        (is_blank(F.col("person_name")), "Person Name"),
        (is_blank(F.col("company_name")), "Company"),
        (is_blank(F.col("affiliation")), "Affiliation"),
        (is_blank(F.col("email")), "Email"),
    ]
    missing = F.array_compact(F.array(*[F.when(cond, F.lit(label)) for cond, label in labels]))
    start_at = at_seconds(F.col("booking_date"), F.col("start_sec"))
    earliest = F.timestamp_add("HOUR", F.lit(policy.notice_hours), F.col("submitted_at"))
    r = (r.withColumn("missing", missing)
         .withColumn("too_soon", start_at < earliest)
         .withColumn("bad_order", F.col("end_sec") <= F.col("start_sec"))
         .withColumn("email_too_long", F.coalesce(F.length("email") > FIELD_LIMIT, F.lit(False)))
         .withColumn("person_too_long", F.coalesce(F.length("person_name") > FIELD_LIMIT, F.lit(False)))
         .withColumn("company_too_long", F.coalesce(F.length("company_name") > FIELD_LIMIT, F.lit(False)))
         .withColumn("email_ok", email_ok(F.col("email"))))
    if policy.opening is not None:
        lo, hi = policy.opening
        r = r.withColumn("outside_hours", F.when(F.col("start_sec").isNotNull() & F.col("end_sec").isNotNull(),
                                              (F.col("start_sec") < lo) | (F.col("end_sec") > hi)))
    return r


def allowed_values(requests: DataFrame, catalog: DataFrame, policy: Policy,
                   distinct: bool = False, whole: bool = False) -> DataFrame:
    """id, allowed: room or every resource is in the catalog (exact text),
    affiliation is in the policy's list, a room description fits.  With ``whole``
    the request's other columns stay."""
    # Copies of a request have equal results, which are much smaller to compare than requests.
    r = requests if distinct or not whole else distinct_requests(requests)
    aff_ok = F.coalesce(F.col("affiliation").isin(list(policy.affiliations)), F.lit(False))
    if policy.scope == "rooms":
        rooms = catalog.select(F.col("room").alias("_room")).distinct()
        j = r.join(rooms, r["conference_type"] == rooms["_room"], "left")
        desc_ok = (F.col("booking_description").isNull()
                   | (F.length("booking_description") <= policy.description_limit))
        allowed = (F.col("_room").isNotNull() & aff_ok & desc_ok).alias("allowed")
        return j.select(*r.columns, allowed) if whole else j.select("id", allowed).distinct()
    names = (catalog.where(F.col("resource").isNotNull())
             .select(F.col("resource").alias("_name")).distinct())
    r = r.where(F.col("id").isNotNull())
    items = r.select("id", aff_ok.alias("_aff_ok"), F.explode_outer("resources").alias("_item"))
    if whole:
        # Few requests ask for nothing or for something unknown: only their ids have to meet the whole requests.
        unknown = (items.join(names, items["_item"] == names["_name"], "left_anti")
                   .select(F.col("id").alias("_unknown")).distinct())
        return r.join(unknown, r["id"] == unknown["_unknown"], "left").select(
            *r.columns, (F.col("_unknown").isNull() & aff_ok).alias("allowed"))
    return (items.join(names, items["_item"] == names["_name"], "left")
            .groupBy("id").agg(F.bool_and(F.col("_name").isNotNull() & F.col("_aff_ok")).alias("allowed")))


def _reason(policy: Policy) -> Column:
    chain = F.when(F.size("missing") > 0, F.lit("missing"))
    if policy.notice_hours > 0:
        chain = chain.when(F.col("too_soon"), F.lit("notice"))
    else:
        chain = chain.when(F.col("too_soon"), F.lit("past"))
    if policy.opening is not None:
        chain = chain.when(F.col("outside_hours"), F.lit("hours"))
    return (chain.when(F.col("bad_order"), F.lit("time_order"))
            .when(F.col("email_too_long"), F.lit("email_too_long"))
            .when(~F.col("email_ok"), F.lit("email_malformed"))
            .when(F.col("person_too_long"), F.lit("person_too_long"))
            .when(F.col("company_too_long"), F.lit("company_too_long"))
            .when(~F.col("allowed"), F.lit("not_allowed")))


def validated(requests: DataFrame, catalog: DataFrame, policy: Policy, copies: bool = False) -> DataFrame:
    """Distinct requests with every rule column, ``allowed`` and ``reason``.  With ``copies`` repeated
    deliveries stay: whoever needs few columns compares only those."""
    # The catalog join stands between the checks and the reason, so that each
    # check is computed once and not for every rule that mentions it.
    checks = with_checks(requests, policy, distinct=copies)
    return (allowed_values(checks, catalog, policy, distinct=True, whole=True)
            .withColumn("reason", _reason(policy)))


def validate(requests: DataFrame, catalog: DataFrame, policy: Policy) -> DataFrame:
    return validated(requests, catalog, policy, copies=True).select("id", "reason", "missing").distinct()
