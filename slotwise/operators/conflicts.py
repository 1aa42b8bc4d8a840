"""Clashes between booking requests and stored bookings.

Two intervals clash when they are on the same date, their times overlap
(``a.start < b.end AND a.end > b.start`` in seconds) and, for rooms, the
lower-cased room names are equal, or for resources, their token sets share a
token or one of them is empty (an empty set holds every resource that day).
All joins are equi-joins on date, key and time bin (see ``intervals``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions.text import text_or_empty
from slotwise.functions.times import strict_seconds
from slotwise.functions.tokens import list_tokens, text_tokens
from slotwise.operators.cleaning import with_parsed_times
from slotwise.operators.intervals import (TOKEN, build_keys, busy_blocks, day_kind, interval_join, lowest_overlapping,
                                          overlaps, probe_keys, token_set_join)
from slotwise.session import checkpoint_dir

END_BEFORE_START = "End time must be after start time."


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id.  Repeated deliveries are identical in every
    column, so a plain distinct is exact; it is hash-based and removes copies
    map-side before the shuffle, so a request delivered many times never
    lands whole in one task."""
    return requests.distinct()


def request_times(requests: DataFrame) -> DataFrame:
    """Add start_sec/end_sec from strict HH:MM:SS request text."""
    return (requests.withColumn("start_sec", strict_seconds(F.col("start_time")))
            .withColumn("end_sec", strict_seconds(F.col("end_time"))))


def _timed_requests(requests: DataFrame) -> DataFrame:
    """Requests that take part in clash tests, copies included: date set, valid
    times and end after start."""
    r = request_times(requests)
    return r.where(F.col("booking_date").isNotNull() & F.col("start_sec").isNotNull()
                   & F.col("end_sec").isNotNull() & (F.col("end_sec") > F.col("start_sec")))


def stored_intervals(bookings: DataFrame) -> DataFrame:
    """Stored bookings that take part: date set and both times parse.
    Keeps the normalized times for messages."""
    p = with_parsed_times(bookings)
    return p.where(F.col("booking_date").isNotNull() & F.col("start_sec").isNotNull()
                   & F.col("end_sec").isNotNull())


# ---------------------------------------------------------------- rooms

def room_pairs(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """request_id, booking_id and the booking's ``message``, which is put together once for each booking."""
    r = (_timed_requests(requests).where(F.col("conference_type").isNotNull())
         .select(F.col("id").alias("request_id"), F.col("booking_date").alias("r_date"),
                 F.lower(F.col("conference_type")).alias("r_room"),
                 F.col("start_sec").alias("r_s"), F.col("end_sec").alias("r_e")).distinct())
    text = room_message(*[F.col(c) for c in ("conference_type", "person_name", "company_name", "start_text", "end_text")])
    b = (stored_intervals(bookings).where(F.col("conference_type").isNotNull())
         .select(F.col("id").alias("booking_id"), F.col("booking_date").alias("b_date"),
                 F.lower(F.col("conference_type")).alias("b_room"),
                 F.col("start_sec").alias("b_s"), F.col("end_sec").alias("b_e"), text.alias("message")))
    return interval_join(r, b, [("r_date", "b_date"), ("r_room", "b_room")], ("r_s", "r_e"), ("b_s", "b_e"))


def room_message(room: Column, person: Column, company: Column, start: Column, end: Column) -> Column:
    return F.concat(F.lit("Existing booking in ["), text_or_empty(room), F.lit("] by ["),
                    text_or_empty(person), F.lit(" ("), text_or_empty(company), F.lit(")] from "),
                    text_or_empty(start), F.lit(" to "), text_or_empty(end), F.lit("."))


def _keyed_sides(requests: DataFrame, bookings: DataFrame, scope: str) -> tuple[DataFrame, DataFrame]:
    """Requests (request_id, r_date, r_key, r_s, r_e) and stored bookings (booking_id, b_date, b_key, b_s, b_e),
    a row for each key by which they can meet: the room, or the resources.  Copies of a request stay."""
    if scope == "rooms":
        r = (_timed_requests(requests).where(F.col("conference_type").isNotNull())
             .select(F.col("id").alias("request_id"), F.col("booking_date").alias("r_date"),
                     F.lower("conference_type").alias("r_key"), F.col("start_sec").alias("r_s"), F.col("end_sec").alias("r_e")))
    else:
        r = _resource_requests(requests).select("request_id", "r_date", F.explode(probe_keys("r_tokens")).alias("r_key"), "r_s", "r_e")
    return r, _keyed_bookings(bookings, scope)


def _keyed_bookings(bookings: DataFrame, scope: str) -> DataFrame:
    if scope == "rooms":
        return (stored_intervals(bookings).where(F.col("conference_type").isNotNull())
                .select(F.col("id").alias("booking_id"), F.col("booking_date").alias("b_date"),
                        F.lower("conference_type").alias("b_key"), F.col("start_sec").alias("b_s"), F.col("end_sec").alias("b_e")))
    return _resource_bookings(bookings).select("booking_id", "b_date", F.explode(build_keys("b_tokens")).alias("b_key"), "b_s", "b_e")


_MEET = [("r_date", "b_date"), ("r_key", "b_key")], ("r_s", "r_e"), ("b_s", "b_e")


def clashing_request_ids(requests: DataFrame, bookings: DataFrame, scope: str) -> DataFrame:
    """Distinct ids of requests that clash with a stored booking.

    What stored bookings take of a room or resource on a date is reduced to blocks that don't touch, in
    one row, so no pair is built however busy a room is, and a request is sent once for each
    key.  Only stored dates between the first and the last requested one are looked at."""
    r, b = _keyed_sides(requests, _near(requests, bookings), scope)
    met = r.join(_busy(b).hint("merge"), [F.col(a) == F.col(b) for a, b in _MEET[0]])
    return met.where(_in_busy("r_s", "r_e")).select(F.col("request_id").alias("id")).distinct()


def _near(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Bookings from the first to the last requested date."""
    days = requests.agg(F.min("booking_date"), F.max("booking_date")).first()
    return bookings.where(F.col("booking_date").between(F.lit(days[0]).cast("date"), F.lit(days[1]).cast("date")))


def _busy(b: DataFrame) -> DataFrame:
    """What keyed bookings take: one row of blocks, ``busy``, for each b_date and b_key."""
    # A booking that ends as or before it starts covers no time, but can clash: it stays apart.
    apart = F.when(F.col("b_e") <= F.col("b_s"), F.struct("b_s", "b_e")).alias("apart")
    taken = b.select("b_date", "b_key", apart, F.col("b_s").alias("start_sec"), F.col("b_e").alias("end_sec"))
    return (busy_blocks(taken, ("b_date", "b_key", "apart")).groupBy("b_date", "b_key")
            .agg(F.collect_list(F.struct("_from", "_to")).alias("busy")))


def _in_busy(start: str, end: str) -> Column:
    """Whether a request overlaps one of the blocks ``busy``, which may be null."""
    return F.coalesce(F.exists("busy", lambda t: overlaps(F.col(start), F.col(end), t["_from"], t["_to"])), F.lit(False))


def clear_of_bookings(requests: DataFrame, bookings: DataFrame, scope: str) -> DataFrame:
    """Requests that clash with no stored booking.  They hold id (one row each), booking_date, start_sec, a later
    end_sec and ``_key``: the lower-cased room, or the token set.

    Bookings without resources block all requests of their date, and a request without resources meets all
    bookings.  Either is one row of blocks for each date, so it is looked up without sending
    requests anywhere; only those that pass are sent to meet the bookings of their resources."""
    near = _near(requests, bookings)
    if scope == "rooms":
        met = requests.join(_busy(_keyed_bookings(near, scope)).hint("merge"), (F.col("booking_date") == F.col("b_date"))
                            & (F.col("_key") == F.col("b_key")), "left")
        return met.where(~_in_busy("start_sec", "end_sec")).select(*requests.columns)
    checkpoint_dir(requests.sparkSession)
    # Both steps need what bookings take and which requests pass the first: each is found once.
    busy = _busy(_keyed_bookings(near, scope)).checkpoint()
    whole_days = busy.where(F.col("b_key.kind") != TOKEN)
    passed = (requests.join(F.broadcast(whole_days), (F.col("booking_date") == F.col("b_date"))
                            & (F.col("b_key.kind") == day_kind("_key")), "left")
              .where(~_in_busy("start_sec", "end_sec")).select(*requests.columns).checkpoint())
    asked = passed.select("id", "booking_date", "start_sec", "end_sec", F.explode("_key").alias("_token"))
    by_token = busy.where(F.col("b_key.kind") == TOKEN)
    met = asked.join(by_token.hint("merge"), (F.col("booking_date") == F.col("b_date")) & (F.col("_token") == F.col("b_key.token")))
    return passed.join(met.where(_in_busy("start_sec", "end_sec")).select("id").distinct(), "id", "left_anti")


def room_conflicts(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    return room_pairs(requests, bookings).select("request_id", "booking_id")


def room_conflict_messages(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    return room_pairs(requests, bookings).select("request_id", "booking_id", "message")


# ------------------------------------------------------------ resources

def shared_text(r_tokens: Column, b_tokens: Column, b_raw: Column) -> Column:
    """What a clashing request and booking share: the sorted intersection,
    the booking's sorted set for an empty request, the booking's stored
    text for an empty booking."""
    return (F.when(F.size(b_tokens) == 0, text_or_empty(b_raw))
            .when(F.size(r_tokens) == 0, F.array_join(F.array_sort(b_tokens), ", "))
            .otherwise(F.array_join(F.array_sort(F.array_intersect(r_tokens, b_tokens)), ", ")))


_HOLDS = "Existing booking for ["


def _holder(person: Column, company: Column, start: Column, end: Column) -> Column:
    """The end of a resource message: whose booking it is, and when."""
    return F.concat(F.lit("] by ["), text_or_empty(person), F.lit(" ("), text_or_empty(company), F.lit(")] from "),
                    text_or_empty(start), F.lit(" to "), text_or_empty(end), F.lit("."))


def resource_message(shared: Column, person: Column, company: Column, start: Column, end: Column) -> Column:
    return F.concat(F.lit(_HOLDS), shared, _holder(person, company, start, end))


def _resource_requests(requests: DataFrame) -> DataFrame:
    return (_timed_requests(requests)
            .select(F.col("id").alias("request_id"), F.col("booking_date").alias("r_date"),
                    list_tokens(F.col("resources")).alias("r_tokens"),
                    F.col("start_sec").alias("r_s"), F.col("end_sec").alias("r_e")))


def _resource_bookings(bookings: DataFrame) -> DataFrame:
    return (stored_intervals(bookings)
            .select(F.col("id").alias("booking_id"), F.col("booking_date").alias("b_date"),
                    text_tokens(F.col("resource_type")).alias("b_tokens"),
                    F.col("start_sec").alias("b_s"), F.col("end_sec").alias("b_e"),
                    F.col("resource_type").alias("b_raw"), F.col("person_name").alias("b_person"),
                    F.col("company_name").alias("b_company"), F.col("start_text").alias("b_from"),
                    F.col("end_text").alias("b_to")))


def resource_pairs(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Clashing (request, booking) pairs with a wildcard flag, what they share and the
    end of the booking's message.  One equi-join on (date, token key, bin):
    shared tokens, and the marker keys through which an empty set meets
    every resource that day (see ``intervals.token_set_join``)."""
    r, b = _resource_requests(requests), _resource_bookings(bookings)
    # If a set is empty, what the pair shares depends on the booking alone; so does a message's end.
    none = F.array().cast("array<string>")
    b = b.select("booking_id", "b_date", "b_tokens", "b_s", "b_e",
                 shared_text(none, F.col("b_tokens"), F.col("b_raw")).alias("b_shared"),
                 _holder(*[F.col(c) for c in ("b_person", "b_company", "b_from", "b_to")]).alias("b_holder"))
    p = token_set_join(r.distinct(), b, [("r_date", "b_date")], "r_tokens", "b_tokens", ("r_s", "r_e"), ("b_s", "b_e"))
    both = F.array_join(F.array_sort(F.array_intersect("r_tokens", "b_tokens")), ", ")
    return p.withColumn("shared", F.when(F.col("wildcard"), F.col("b_shared")).otherwise(both))


def resource_conflicts(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    return resource_pairs(requests, bookings).select("request_id", "booking_id", "wildcard")


def wildcard_conflicts(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    return resource_conflicts(requests, bookings).where("wildcard").select("request_id", "booking_id")


def shared_resources(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    return resource_pairs(requests, bookings).select("request_id", "booking_id", "shared")


def resource_conflict_messages(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    message = F.concat(F.lit(_HOLDS), F.col("shared"), F.col("b_holder"))
    return resource_pairs(requests, bookings).select("request_id", "booking_id", message.alias("message"))


# -------------------------------------------------------------- verdicts

def _first_clashes(requests: DataFrame, bookings: DataFrame, scope: str) -> DataFrame:
    """The lowest clashing booking id of each request that clashes, found without building pairs."""
    return lowest_overlapping(*_keyed_sides(requests, bookings, scope), *_MEET, "request_id", "booking_id")


def _verdicts(requests: DataFrame, first: DataFrame) -> DataFrame:
    """One verdict per distinct request; ``first`` holds its lowest clashing
    booking and that booking's message."""
    r = request_times(distinct_requests(requests)).select("id", "booking_date", "start_sec", "end_sec")
    j = r.join(first, r["id"] == first["request_id"], "left")
    timed = (F.col("booking_date").isNotNull() & F.col("start_sec").isNotNull()
             & F.col("end_sec").isNotNull())
    inverted = timed & (F.col("end_sec") <= F.col("start_sec"))
    return j.select(
        F.col("id").alias("request_id"),
        F.when(inverted, F.lit(True)).when(timed, F.col("booking_id").isNotNull())
         .otherwise(F.lit(False)).alias("has_conflict"),
        F.when(inverted | ~timed, F.lit(None)).otherwise(F.col("booking_id")).cast("long").alias("conflict_id"),
        F.when(inverted, F.lit(END_BEFORE_START)).when(timed, F.col("message"))
         .cast("string").alias("details"))


def room_verdicts(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """Whether each distinct request clashes with a stored booking, the first
    one by id and its message, which is built for the one booking that is kept."""
    first = _first_clashes(requests, bookings, "rooms")
    b = stored_intervals(bookings).withColumnRenamed("id", "booking_id")
    text = room_message(*[F.col(c) for c in ("conference_type", "person_name", "company_name", "start_text", "end_text")])
    return _verdicts(requests, first.join(b, "booking_id").select("request_id", "booking_id", text.alias("message")))


def resource_verdicts(requests: DataFrame, bookings: DataFrame) -> DataFrame:
    """As ``room_verdicts``, for requests that share a resource with a booking."""
    r, b = _resource_requests(requests), _resource_bookings(bookings)
    first = _first_clashes(requests, bookings, "resources")
    text = resource_message(shared_text(F.col("r_tokens"), F.col("b_tokens"), F.col("b_raw")),
                            *[F.col(c) for c in ("b_person", "b_company", "b_from", "b_to")])
    whole = first.join(b, "booking_id").join(r.select("request_id", "r_tokens").distinct(), "request_id")
    return _verdicts(requests, whole.select("request_id", "booking_id", text.alias("message")))


def conflict_free(requests: DataFrame, bookings: DataFrame, scope: str) -> DataFrame:
    """Distinct requests that clash with no stored booking and don't end before
    they start, all request columns unchanged."""
    inverted = F.col("booking_date").isNotNull() & (strict_seconds(F.col("end_time")) <= strict_seconds(F.col("start_time")))
    clear = requests.where(~F.coalesce(inverted, F.lit(False)))
    free = clear.join(clashing_request_ids(requests, bookings, scope), "id", "left_anti")
    return distinct_requests(free.select(*requests.columns))  # few are left to compare


# ------------------------------------------------------- double bookings

def _stored_side(bookings: DataFrame, prefix: str, key: Column | None) -> DataFrame:
    s = stored_intervals(bookings)
    cols = [F.col("id").alias(f"{prefix}_id"), F.col("booking_date").alias(f"{prefix}_date"),
            F.col("start_sec").alias(f"{prefix}_s"), F.col("end_sec").alias(f"{prefix}_e")]
    if key is not None:
        cols.append(key.alias(f"{prefix}_key"))
    return s.select(*cols)


def room_double_bookings(bookings: DataFrame) -> DataFrame:
    """Unordered pairs of stored bookings of one room and date that overlap."""
    room = F.lower(F.col("conference_type"))
    a = _stored_side(bookings.where(F.col("conference_type").isNotNull()), "a", room)
    b = _stored_side(bookings.where(F.col("conference_type").isNotNull()), "b", room)
    p = interval_join(a, b, [("a_date", "b_date"), ("a_key", "b_key")], ("a_s", "a_e"), ("b_s", "b_e"))
    return p.where(F.col("a_id") < F.col("b_id")).select(
        F.col("a_id").alias("first_id"), F.col("b_id").alias("second_id"))


def resource_double_bookings(bookings: DataFrame) -> DataFrame:
    """Unordered pairs of stored bookings on one date that overlap and share a
    token or have an empty set."""
    toks = text_tokens(F.col("resource_type"))
    a = _stored_side(bookings, "a", toks).withColumnRenamed("a_key", "a_tokens")
    b = _stored_side(bookings, "b", toks).withColumnRenamed("b_key", "b_tokens")
    p = token_set_join(a, b, [("a_date", "b_date")], "a_tokens", "b_tokens", ("a_s", "a_e"), ("b_s", "b_e"))
    shared = F.when(F.col("wildcard"), F.lit("")).otherwise(
        F.array_join(F.array_sort(F.array_intersect("a_tokens", "b_tokens")), ", "))
    return p.where(F.col("a_id") < F.col("b_id")).select(
        F.col("a_id").alias("first_id"), F.col("b_id").alias("second_id"), shared.alias("shared"))
