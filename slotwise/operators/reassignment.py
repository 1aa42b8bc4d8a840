"""Clearing up double-booked rooms.

The booking made first keeps its room; each other one moves to the first room of the catalog that
is free at its time.  Both steps go by creation time, so moving a booking never pushes out
another.

Dates don't touch each other.  On a date with up to some hundred thousand movers they are placed
in order by one task.  On a larger one the rooms are filled one after the other: a room takes, in order, all
movers that fit, and only the others go on to the next room, which gives the same places.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.operators.admission import first_come_first_served, not_blocked, slot_leaders
from slotwise.operators.ordering import with_positions
from slotwise.operators.usage import held_time, stored_once
from slotwise.policy import ROOMS

PLACED = 500_000         # movers of a date that one task may place
_SLOT = ["booking_date", "start_sec", "end_sec"]


def _place(day: pa.Table, rooms: int) -> pa.Table:
    """id and room number of each mover of a date that finds a place.  Rows with a room number are keepers.

    Between two times at which some booking starts or ends nothing changes, so each such stretch has one
    number, whose bits are the rooms taken then."""
    day = day.sort_by([(c, "ascending") for c in ("undated", "created_at", "id")])
    ids, starts, ends, numbers = (day[c].to_pylist() for c in ("id", "start_sec", "end_sec", "number"))
    stretch = {at: k for k, at in enumerate(sorted({*starts, *ends}))}
    taken, every, placed = [0] * len(stretch), (1 << rooms) - 1, []

    def take(start: int, end: int, room: int) -> None:
        for k in range(stretch[start], stretch[end]):
            taken[k] |= room

    for start, end, number in zip(starts, ends, numbers):
        if number is not None:
            take(start, end, 1 << number)
    for id, start, end, number in zip(ids, starts, ends, numbers):
        if number is None:
            free = every & ~reduce(or_, taken[stretch[start]:stretch[end]])
            if free:
                take(start, end, free & -free)      # the lowest bit is the first room
                placed.append((id, (free & -free).bit_length() - 1))
    return pa.table({"id": pa.array([p[0] for p in placed], pa.int64()), "number": pa.array([p[1] for p in placed], pa.int64())})


def _fold(movers: DataFrame, keepers: DataFrame, rooms: DataFrame) -> DataFrame:
    """id and room key of each mover that finds a place; dates are spread over the tasks."""
    numbered = with_positions(rooms, [F.col("room")], "number").select("key", "number").checkpoint()
    count = numbered.count()
    when = [*_SLOT, "id", "_ord.undated", "_ord.created_at"]
    held = (keepers.join(movers.select("booking_date").distinct(), "booking_date", "left_semi")
            .join(numbered, F.col("_key") == F.col("key")).select(*when, "number"))
    days = movers.select(*when, F.lit(None).cast("long").alias("number")).unionByName(held)
    placed = days.groupBy("booking_date").applyInArrow(lambda day: _place(day, count), "id long, number long")
    return placed.join(numbered, "number").select("id", "key")


def _room_by_room(movers: DataFrame, keepers: DataFrame, rooms: DataFrame) -> DataFrame:
    """The same for dates with more movers than one row can hold."""
    placed = None
    left = movers.checkpoint()
    for room in rooms.orderBy("room").select("key").toLocalIterator():
        if left.isEmpty():
            break
        here = left.withColumn("_key", F.lit(room["key"]))
        fits = not_blocked(here, keepers.where(F.col("_key") == room["key"]), ROOMS)
        won = first_come_first_served(slot_leaders(fits).checkpoint(), ROOMS).select("id").checkpoint()
        left = left.join(won, "id", "left_anti").checkpoint()
        won = won.select("id", F.lit(room["key"]).alias("key"))
        placed = won if placed is None else placed.unionByName(won)
    return placed if placed is not None else movers.select("id", F.lit("").alias("key")).limit(0)


def room_reassignments(bookings: DataFrame, catalog: DataFrame, folded: int = PLACED) -> DataFrame:
    """The bookings that lose their room: ``id``, ``booking_date``, ``old_room`` as stored and
    ``new_room`` as the catalog spells it, null if none is free.

    Bookings take part if they have a date, a room and times that parse, and end after they start; of
    equal ones the smallest id.  Names that differ in case are one room.  Dates with more than
    ``folded`` movers are filled room by room."""
    made = F.struct(F.col("created_at").isNull().alias("undated"), "created_at", "id")
    asked = (held_time(stored_once(bookings)).where("conference_type IS NOT NULL")
             .select("id", *_SLOT, "conference_type", F.lower("conference_type").alias("_key"), made.alias("_ord"))
             .checkpoint())
    first = slot_leaders(asked).checkpoint()
    keep = first_come_first_served(first, ROOMS).select("id").checkpoint()
    keepers = asked.join(keep, "id", "left_semi")
    movers = asked.join(keep, "id", "left_anti").checkpoint()
    rooms = catalog.groupBy(F.lower("room").alias("key")).agg(F.min("room").alias("room"))
    crowded = movers.groupBy("booking_date").count().where(F.col("count") > folded).select("booking_date").checkpoint()
    placed = _fold(movers.join(crowded, "booking_date", "left_anti"), keepers, rooms)
    if not crowded.isEmpty():
        busy = [df.join(crowded, "booking_date", "left_semi") for df in (movers, keepers)]
        placed = placed.unionByName(_room_by_room(*busy, rooms))
    return (movers.join(placed, "id", "left").join(rooms, "key", "left")
            .select("id", "booking_date", F.col("conference_type").alias("old_room"), F.col("room").alias("new_room")))
