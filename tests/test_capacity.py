"""Capacity, reminders, requesters, room moves and the waiting list, each against a plain model."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from slotwise import schemas
from slotwise.operators import usage
from slotwise.operators.admission import admit_batch
from slotwise.operators.reassignment import room_reassignments
from slotwise.operators.requesters import requesters
from slotwise.operators.waitlist import promote_waiting
from slotwise.policy import ROOMS
from slotwise.sources.appends import live_rows, stored_rows, take_out

DAYS = [dt.date(2026, 3, 2), dt.date(2026, 3, 3), dt.date(2026, 4, 1)]


def clock(half_hours):
    return f"{half_hours // 2:02d}:{half_hours % 2 * 30:02d}:00"


def room_booking(id, day, start, end, room, created=None, email=None, person=None, company=None):
    return (id, day, clock(start), clock(end), room, person, company, None, email, None, created)


def random_bookings(n, rooms, seed):
    rng = random.Random(seed)
    rows = []
    for id in range(n):
        start = rng.randrange(16, 34)
        created = rng.choice([None, dt.datetime(2026, 1, rng.randrange(1, 9))])
        rows.append(room_booking(id, rng.choice(DAYS), start, start + rng.randrange(0, 6), rng.choice(rooms), created))
    copy = rows[3]
    return rows + [(n, *copy[1:])]


def once(rows):
    """Of bookings equal but for their id, the first."""
    return list({r[1:]: r for r in reversed(rows)}.values())


def overlap(a, b):
    return a[2] < b[3] and a[3] > b[2]


@pytest.mark.parametrize("folded", [2000, 0])
def test_room_reassignments(spark, folded):
    rows = random_bookings(120, ["Oak", "OAK", "Elm", "attic", None], 1)
    catalog = ["Yew", "Elm", "elm", "Oak"]
    held = [r for r in once(rows) if r[2] < r[3] and r[4]]
    held.sort(key=lambda r: (r[10] is None, r[10] or dt.datetime.min, r[0]))
    placed, movers, wanted = [], [], {}
    for r in held:
        clash = any(p[1] == r[1] and p[4] == r[4].lower() and overlap(p, r) for p in placed)
        movers.append(r) if clash else placed.append((*r[:4], r[4].lower()))
    for r in movers:
        free = (c for c in ["Elm", "Oak", "Yew"]
                if not any(p[1] == r[1] and p[4] == c.lower() and overlap(p, r) for p in placed))
        new = next(free, None)
        if new:
            placed.append((*r[:4], new.lower()))
        wanted[r[0]] = (r[1], r[4], new)
    assert {new for *_, new in wanted.values()} == {"Elm", "Oak", "Yew", None}
    found = room_reassignments(spark.createDataFrame(rows, schemas.ROOM_BOOKINGS), spark.createDataFrame(
        [(c, None) for c in catalog], schemas.ROOM_CATALOG), folded)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == wanted


def test_units_needed(spark):
    rows = random_bookings(80, ["Oak", "oak", "Elm", None], 2)
    asked = [(DAYS[0], "oak", 10 * 3600, 11 * 3600), (DAYS[2], "new", 9 * 3600, 10 * 3600)]
    requests = spark.createDataFrame(asked, "booking_date date, conference_type string, start_sec int, end_sec int")
    found = usage.units_needed(spark.createDataFrame(rows, schemas.ROOM_BOOKINGS), requests, "rooms").collect()

    def sec(t):
        return int(t[:2]) * 3600 + int(t[3:5]) * 60

    spans = [(r[1], r[4].lower(), sec(r[2]), sec(r[3])) for r in once(rows) if r[4] and r[2] < r[3]] + asked
    wanted = {}
    for day, name, start, _ in sorted(spans, key=lambda s: (s[0], s[2])):
        units = sum(d == day and n == name and a <= start < b for d, n, a, b in spans)
        key = name, day.replace(day=1)
        if units > wanted.get(key, (0,))[0]:
            wanted[key] = units, dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=start)
    assert {(r["name"], r["month"]): (r["units"], r["peak_at"]) for r in found} == wanted


def test_payment_reminders(spark):
    def row(id, email, day=DAYS[1], status=None, what="Laser", end="11:00:00"):
        return (id, day, "10:00:00", end, what, None, None, None, email, None, status, None, None)

    rows = [row(1, " A@x.test"), row(2, "a@X.test　", DAYS[2], "Pending", "laser, Oven", "10:20:00"), row(3, "a@x.test", DAYS[0]),
            row(4, "a@x.test", status=" PAID "), row(5, "a@x.test", status="refunded"), row(6, "broken"), row(7, None),
            row(8, "b@x.test", what="unknown"), row(9, "c@x.test"), row(10, "c@x.test"), row(11, "c@x.test", DAYS[1], "failed")]
    catalog = spark.createDataFrame([(1, "Laser", Decimal(10), None), (2, "Oven", Decimal(5), None)], schemas.RESOURCE_CATALOG)
    notify = spark.createDataFrame([("rooms", None, None, None, "no"), ("resources", None, None, None, "pay.test")],
                                   schemas.NOTIFY_SETTINGS)
    bookings = spark.createDataFrame(rows, schemas.RESOURCE_BOOKINGS)
    found = usage.payment_reminders(bookings, catalog, notify, DAYS[1]).collect()
    assert {r["email"]: tuple(r)[1:] for r in found} == {
        "a@x.test": ([1, 2], Decimal("15.00"), DAYS[1], "pay.test"),
        "c@x.test": ([9, 11], Decimal("20.00"), DAYS[1], "pay.test")}
    assert [r[4] for r in usage.payment_reminders(bookings, catalog, notify.limit(0), DAYS[1]).collect()] == [None, None]


def test_requesters(spark):
    # A chain of 60 bookings: neighbours share an address or a name and company in turn.
    chain = [room_booking(i, None, 0, 0, None, None, f" M{(i + 1) // 2}@x.test", f"P  {i // 2}", "Co") for i in range(60)]
    alone = [room_booking(100, None, 0, 0, None, None, "none", "Ann", " "), room_booking(101, None, 0, 0, None, None, "none", "Ann", None)]
    other = [(7, None, None, None, None, "p 29", "CO ", None, None, None, None, None, None),
             (100, None, None, None, None, None, None, None, None, None, None, None, None)]
    found = requesters(spark.createDataFrame(chain + alone, schemas.ROOM_BOOKINGS),
                       spark.createDataFrame(other, schemas.RESOURCE_BOOKINGS)).collect()
    got = {(r["scope"], r["id"]): (r["first_scope"], r["first_id"], r["bookings"]) for r in found}
    assert got == {**{("rooms", i): ("resources", 7, 61) for i in range(60)}, ("resources", 7): ("resources", 7, 61),
                   ("rooms", 100): ("rooms", 100, 1), ("rooms", 101): ("rooms", 101, 1),
                   ("resources", 100): ("resources", 100, 1)}


def test_cancelled_time_goes_to_waiting_requests(spark, scratch):
    rng = random.Random(3)
    stored = [room_booking(i, DAYS[i % 2], 18 + i, 20 + i, "Oak") for i in range(12)]
    path, outbox = f"{scratch}/bookings", f"{scratch}/outbox"
    bookings = spark.createDataFrame(stored, schemas.ROOM_BOOKINGS)
    bookings.write.partitionBy("booking_date").parquet(path)
    early = dt.datetime(2026, 1, 5)
    asked = []
    for id in range(60):
        start = rng.randrange(16, 34)
        asked.append((id, early + dt.timedelta(minutes=rng.randrange(20)), DAYS[id % 2], clock(start), clock(start + rng.randrange(1, 5)),
                      "oak" if id % 3 else "Oak", "Ann", "Co", "Member", f"r{id}@x.test", ""))
    notify = spark.createDataFrame([("rooms", "desk", None, None, None)], schemas.NOTIFY_SETTINGS)
    catalog = spark.createDataFrame([("Oak", None), ("oak", None)], schemas.ROOM_CATALOG)
    admitted = admit_batch(spark.createDataFrame(asked, schemas.ROOM_REQUESTS), catalog, notify, ROOMS, path, outbox, "first")
    nobody = promote_waiting(admitted, notify, ROOMS, path, outbox, "before")
    assert nobody.count() and nobody.where("accepted").isEmpty()

    for _ in range(2):      # the second time changes nothing
        take_out(bookings.where("id % 3 = 0"), path)
        promoted = promote_waiting(admitted, notify, ROOMS, path, outbox, "after")
    taken = [r for r in stored if r[0] % 3]
    accepted = {r["id"]: r["booking_id"] for r in admitted.where("accepted").collect()}
    refused = {r["id"] for r in admitted.where("reason = 'conflict'").collect()}
    slots = {r[0]: (r[0], r[2], r[3], r[4]) for r in asked}
    taken += [slots[id] for id in accepted]
    wanted = set()
    for r in sorted(asked, key=lambda r: (r[1], r[0])):
        slot = slots[r[0]]
        if r[0] in refused and not any(t[1] == slot[1] and overlap(t, slot) for t in taken):
            wanted.add(r[0])
            taken.append(slot)
    got = {r["id"]: r["booking_id"] for r in promoted.collect()}
    new = {id: b for id, b in got.items() if b is not None}
    assert got.keys() == refused and new.keys() == wanted and wanted
    assert min(new.values()) > max([11, *accepted.values()]) and len(set(new.values())) == len(new)
    live = live_rows(spark, path, schemas.ROOM_BOOKINGS)
    assert sorted(r["id"] for r in live.collect()) == sorted([i for i in range(12) if i % 3] + [*accepted.values(), *new.values()])
    queued = stored_rows(spark, outbox, "booking_id long")
    assert sorted(r[0] for r in queued.collect()) == sorted([*accepted.values(), *new.values()])
