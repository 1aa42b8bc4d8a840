"""How rooms and resources are used: charges, payment reminders, occupancy, capacity and free time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.functions.text import collapse_ws, email_ok, strip_ws
from slotwise.functions.times import at_seconds
from slotwise.functions.tokens import list_tokens, text_tokens
from slotwise.operators.catalog import canonical_catalog
from slotwise.operators.cleaning import with_parsed_times
from slotwise.operators.conflicts import stored_intervals
from slotwise.operators.intervals import TOKEN, build_keys, busy_blocks, covered_before, day_kind

ROOM_DAY = (0, 24 * 3600 - 1)
RESOURCE_DAY = (9 * 3600, 18 * 3600)
FREE_DAYS = 10


def held_time(bookings: DataFrame) -> DataFrame:
    """Bookings whose date is set, whose times parse and which end after they start."""
    return with_parsed_times(bookings).where(F.col("booking_date").isNotNull() & (F.col("end_sec") > F.col("start_sec")))


def stored_once(bookings: DataFrame) -> DataFrame:
    """Of bookings that are equal but for their id, the one with the smallest id."""
    others = [c for c in bookings.columns if c != "id"]
    return bookings.groupBy(*others).agg(F.min("id").alias("id"))


def _month() -> Column:
    return F.trunc("booking_date", "month").alias("month")


def charged_bookings(bookings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resource bookings that are paid for, with their ``cost`` and cleaned payment ``status``.

    A booking stored again under another id counts once.  It costs its length
    times the hourly prices of its different known resources, rounded to cents."""
    held = held_time(stored_once(bookings))
    prices = canonical_catalog(catalog).select("key", "hourly_price")
    hourly = (held.select("id", F.explode(text_tokens(F.col("resource_type"))).alias("key"))
              .join(prices, "key").groupBy("id").agg(F.sum("hourly_price").alias("hourly")))
    length = (F.col("end_sec") - F.col("start_sec")).cast("decimal(10,0)")
    price = F.coalesce("hourly", F.lit(0)).cast("decimal(20,2)")
    cost = F.round(price * length / F.lit(3600).cast("decimal(4,0)"), 2)
    return held.join(hourly, "id", "left").withColumns({
        "cost": cost, "status": F.coalesce(F.lower(strip_ws(F.col("payment_status"))), F.lit(""))})


def company_charges(bookings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cost of resource bookings by company, month and payment status."""
    return (charged_bookings(bookings, catalog)
            .groupBy(F.coalesce(F.lower(collapse_ws(F.col("company_name"))), F.lit("")).alias("company"), _month(), "status")
            .agg(F.count(F.lit(1)).alias("bookings"), F.sum("cost").cast("decimal(28,2)").alias("amount")))


def payment_reminders(bookings: DataFrame, catalog: DataFrame, notify: DataFrame, as_of: dt.date) -> DataFrame:
    """One reminder for each requester with unpaid bookings from ``as_of`` on: which they
    are, what is due and where to pay.

    A requester is an email address, whatever its case and outer white space.  Bookings
    without a usable address or without a price are left out."""
    due = (charged_bookings(bookings.where(F.col("booking_date") >= F.lit(as_of).cast("date")), catalog)
           .where((F.col("cost") > 0) & ~F.col("status").isin("paid", "refunded"))
           .withColumn("email", F.lower(strip_ws(F.col("email")))).where(email_ok(F.col("email"))))
    link = notify.where("scope = 'resources'").agg(F.max("payment_link").alias("payment_link"))
    ordered = F.array_sort(F.collect_list(F.struct("booking_date", "id")))
    return (due.groupBy("email")
            .agg(F.transform(ordered, lambda b: b["id"]).alias("booking_ids"),
                 F.sum("cost").cast("decimal(28,2)").alias("amount"), F.min("booking_date").alias("first_date"))
            .crossJoin(F.broadcast(link)))  # a single row


def units_needed(bookings: DataFrame, requests: DataFrame, scope: str) -> DataFrame:
    """How many of each room or resource it would take per month to refuse nobody for a clash, and when
    that many are first in use.  ``requests`` are valid ones, as ``validation.validated`` returns them.

    Starts and ends are added up by second before they are followed through a day, so a
    window holds no more rows than a day has seconds."""
    span = ["booking_date", "start_sec", "end_sec"]
    name = F.lower("conference_type") if scope == "rooms" else F.explode(list_tokens(F.col("resources")))
    spans = (_by_name(stored_once(bookings), scope).select("name", *span)
             .unionByName(requests.select(name.alias("name"), *span).where("name IS NOT NULL")))
    change = F.explode(F.array(F.struct(F.col("start_sec").alias("sec"), F.lit(1).alias("n")),
                               F.struct(F.col("end_sec").alias("sec"), F.lit(-1).alias("n")))).alias("change")
    changes = (spans.select("name", "booking_date", change)
               .groupBy("name", "booking_date", F.col("change.sec").alias("sec")).agg(F.sum("change.n").alias("n")))
    in_use = F.sum("n").over(Window.partitionBy("name", "booking_date").orderBy("sec"))
    most = F.min(F.struct((-F.col("in_use")).alias("units"), at_seconds(F.col("booking_date"), F.col("sec")).alias("at")))
    return (changes.withColumn("in_use", in_use).groupBy("name", _month()).agg(most.alias("most"))
            .select("name", "month", (-F.col("most.units")).alias("units"), F.col("most.at").alias("peak_at")))


def _by_name(bookings: DataFrame, scope: str) -> DataFrame:
    """Held time by lower-cased room name or resource token."""
    held = held_time(bookings)
    name = (F.lower("conference_type") if scope == "rooms" else F.explode(text_tokens(F.col("resource_type"))))
    return held.select("booking_date", "start_sec", "end_sec", name.alias("name")).where("name IS NOT NULL")


def monthly_occupancy(bookings: DataFrame, scope: str) -> DataFrame:
    """Bookings and covered seconds of each name and month; time that several
    bookings hold counts once."""
    spans = (_by_name(bookings, scope).groupBy("name", "booking_date", "start_sec")
             .agg(F.max("end_sec").alias("end_sec"), F.count(F.lit(1)).alias("n")))
    before = F.coalesce(covered_before(["name", "booking_date"]), F.lit(0))
    new = F.greatest(F.col("end_sec") - F.greatest("start_sec", "_before"), F.lit(0))
    return (spans.withColumn("_before", before).groupBy("name", _month())
            .agg(F.sum("n").alias("bookings"), F.sum(new).cast("long").alias("busy_seconds")))


def _clock(seconds: Column) -> Column:
    return F.format_string("%02d:%02d:%02d", F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60)


def free_slots(bookings: DataFrame, names: DataFrame, scope: str, as_of: dt.date) -> DataFrame:
    """The stretches that no booking takes, for each name (columns key, name)
    on the ten dates from ``as_of`` on.  A resource booking without resources takes every resource."""
    opens, closes = ROOM_DAY if scope == "rooms" else RESOURCE_DAY
    first = F.lit(as_of).cast("date")
    soon = bookings.where((F.col("booking_date") >= first) & (F.col("booking_date") < F.date_add(first, FREE_DAYS)))
    days = names.select("key", F.explode(F.sequence(first, F.date_add(first, FREE_DAYS - 1))).alias("booking_date"))
    taken = _by_name(soon, scope).select(F.col("name").alias("key"), "booking_date", "start_sec", "end_sec")
    if scope == "resources":
        every = busy_blocks(held_time(soon).where(F.size(text_tokens(F.col("resource_type"))) == 0)
                        .select("booking_date", F.lit("").alias("key"), "start_sec", "end_sec"))
        every = every.select("booking_date", F.col("_from").alias("start_sec"), F.col("_to").alias("end_sec"))
        taken = taken.unionByName(days.join(every, "booking_date").select(*taken.columns))
    # Closing time ends the last stretch, also on a day without bookings.
    ends = days.select("key", "booking_date", F.lit(closes).alias("start_sec"), F.lit(closes).alias("end_sec"))
    spans = (taken.unionByName(ends).withColumn("start_sec", F.least("start_sec", F.lit(closes)))
             .groupBy("key", "booking_date", "start_sec").agg(F.max("end_sec").alias("end_sec"))
             .withColumn("_from", F.greatest(F.coalesce(covered_before(["key", "booking_date"]), F.lit(opens)), F.lit(opens))))
    return (spans.where("start_sec > _from").join(names, "key")
            .select("name", "booking_date", _clock(F.col("_from")).alias("free_from"), _clock(F.col("start_sec")).alias("free_to")))


def alternative_times(decisions: DataFrame, bookings: DataFrame, scope: str) -> DataFrame:
    """The next free time on the same date for each request refused for a clash:
    ``id``, ``new_start`` and ``new_end``, both null if there is none before closing time.

    ``decisions`` are those of ``admission.decide``, fixed (written or checkpointed).  Stored bookings
    and accepted requests take time, refused ones don't, so two of them may be offered the same."""
    refused, accepted = decisions.where("reason = 'conflict'"), decisions.where("accepted")
    days = refused.agg(F.min("booking_date"), F.max("booking_date")).first()
    stored = stored_intervals(bookings.where(F.col("booking_date").between(*[F.lit(d).cast("date") for d in days])))
    span = ["booking_date", "start_sec", "end_sec"]
    if scope == "rooms":
        room = F.lower("conference_type").alias("key")
        taken = _day_blocks(accepted.select(*span, room).unionByName(stored.select(*span, room)))
        met = refused.select("id", *span, room).join(taken, ["booking_date", "key"])
        return _moved(met.select("id", "start_sec", "end_sec", _free_from("blocks").alias("_start")), ROOM_DAY[1])
    wanted, held = list_tokens(F.col("resources")).alias("tokens"), text_tokens(F.col("resource_type")).alias("tokens")
    taken = (accepted.select(*span, wanted).unionByName(stored.select(*span, held))
             .select(*span, F.explode(build_keys("tokens")).alias("key")))
    closes = RESOURCE_DAY[1]
    # What stands in the way whatever the resources is a row for each date.  Most requests are settled by it alone.
    whole_days = F.broadcast(_day_blocks(taken.where(F.col("key.kind") != TOKEN)).select(
        "booking_date", F.col("key.kind").alias("_kind"), F.col("blocks").alias("_day")))
    asked = (refused.select("id", *span, wanted).withColumn("_kind", day_kind("tokens"))
             .join(whole_days, ["booking_date", "_kind"], "left").withColumn("_start", _free_from("_day")))
    settled = (F.size("tokens") == 0) | (F.col("_start") + F.col("end_sec") - F.col("start_sec") > closes)
    by_token = _day_blocks(taken.where(F.col("key.kind") == TOKEN).withColumn("key", F.col("key.token")))
    met = (asked.where(~settled).select("id", *span, "_kind", F.explode("tokens").alias("key"))
           .join(by_token, ["booking_date", "key"], "left").groupBy("id", *span, "_kind")
           .agg(F.flatten(F.collect_list("blocks")).alias("blocks")).join(whole_days, ["booking_date", "_kind"], "left"))
    both = F.array_sort(F.concat("blocks", F.coalesce("_day", F.array().cast("array<struct<_from:int,_to:int>>"))))
    late = met.withColumn("blocks", both).select("id", "start_sec", "end_sec", _free_from("blocks").alias("_start"))
    return _moved(asked.where(settled).select(*late.columns).unionByName(late), closes)


def _day_blocks(taken: DataFrame) -> DataFrame:
    """``blocks``: what is taken of each key on each date, in order of time."""
    return busy_blocks(taken).groupBy("booking_date", "key").agg(
        F.array_sort(F.collect_list(F.struct("_from", "_to"))).alias("blocks"))


def _free_from(blocks: str) -> Column:
    """The first time from ``start_sec`` on at which a request of this length meets none of the sorted ``blocks``."""
    length, asked = F.col("end_sec") - F.col("start_sec"), F.col("start_sec").cast("long")
    # Blocks come by their start, so one that is passed can't stand in the way again.
    return F.coalesce(F.aggregate(blocks, asked, lambda at, b: F.when(
        (b["_from"] < at + length) & (b["_to"] > at), b["_to"].cast("long")).otherwise(at)), asked)


def _moved(requests: DataFrame, closes: int) -> DataFrame:
    """The requests' new times from ``_start`` on, null if they would end after closing time."""
    end = F.col("_start") + F.col("end_sec") - F.col("start_sec")
    return requests.select("id", F.when(end <= closes, _clock(F.col("_start"))).alias("new_start"),
                           F.when(end <= closes, _clock(end)).alias("new_end"))
