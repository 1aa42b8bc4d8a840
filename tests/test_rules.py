"""Form rules, clash rules, appends and usage figures on hand-written rows with
expected values written by hand.  People, companies and addresses are made up."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from slotwise import schemas
from slotwise.operators import admission as ad
from slotwise.operators import conflicts as cf
from slotwise.operators import usage as us
from slotwise.operators import validation as va
from slotwise.policy import RESOURCES, ROOMS
from slotwise.sources import appends, layout

DAY = dt.date(2026, 3, 20)
SENT = dt.datetime(2026, 3, 18, 12, 0)


def requests(spark, policy, *changes):
    """Valid requests with the given fields changed, ids from 1."""
    base = {"submitted_at": SENT, "booking_date": DAY, "start_time": "10:00:00", "end_time": "11:00:00",
            "conference_type": "Oak", "resources": ["Laser"], "person_name": "Ann", "company_name": "Acme",
            "affiliation": "Member", "email": "a@b.c", "booking_description": "talk"}
    schema = schemas.TABLES["room_requests" if policy is ROOMS else "resource_requests"]
    rows = [{**base, "id": i + 1, **c} for i, c in enumerate(changes)]
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


def bookings(spark, policy, *changes):
    name = "room_bookings" if policy is ROOMS else "resource_bookings"
    base = {"booking_date": DAY, "start_time": "10:00:00", "end_time": "11:00:00", "conference_type": "Oak",
            "resource_type": "Laser", "person_name": "Bob", "company_name": "Initech", "affiliation": "Member",
            "email": "b@b.c", "booking_description": "", "created_at": SENT, "payment_status": None, "payment_id": None,
            "payment_date": None}
    schema = schemas.TABLES[name]
    rows = [{**base, "id": i + 100, **c} for i, c in enumerate(changes)]
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


def catalog(spark, policy):
    if policy is ROOMS:
        return spark.createDataFrame([("Oak", None), ("Elm", None)], schemas.TABLES["room_catalog"])
    return spark.createDataFrame([(1, "Laser", Decimal("10.10"), None), (2, "Scope", Decimal("0.25"), None), (3, "Bench", None, None)],
                                 schemas.TABLES["resource_catalog"])


def test_first_failed_rule(spark):
    cases = [({}, None), ({"booking_date": None, "email": " "}, "missing"), ({"start_time": "9:00"}, "missing"),
             ({"booking_date": SENT.date(), "start_time": "11:59:59", "end_time": "10:00:00"}, "past"),
             ({"booking_date": SENT.date(), "start_time": "12:00:00", "end_time": "13:00:00"}, None),
             ({"end_time": "10:00:00"}, "time_order"), ({"email": "a@b.c" + "x" * 96}, "email_too_long"),
             ({"email": "a@@b.c"}, "email_malformed"), ({"person_name": "n" * 101}, "person_too_long"),
             ({"company_name": "n" * 100}, None), ({"company_name": "n" * 101}, "company_too_long"),
             ({"conference_type": "oak"}, "not_allowed"), ({"affiliation": "Academic"}, "not_allowed"),
             ({"booking_description": "d" * 31}, "not_allowed")]
    got = va.validate(requests(spark, ROOMS, *[c for c, _ in cases]), catalog(spark, ROOMS), ROOMS).orderBy("id").collect()
    assert [r["reason"] for r in got] == [reason for _, reason in cases]
    assert got[1]["missing"] == ["Booking Date", "Email"] and got[2]["missing"] == ["Start Time"]


def test_resource_rules(spark):
    near = {"booking_date": dt.date(2026, 3, 19)}
    cases = [({"resources": []}, "missing"), ({**near, "submitted_at": dt.datetime(2026, 3, 18, 16, 0, 1)}, "notice"),
             ({**near, "submitted_at": dt.datetime(2026, 3, 18, 16, 0)}, None), ({"start_time": "08:59:59"}, "hours"),
             ({"end_time": "18:00:00"}, None), ({"end_time": "18:00:01"}, "hours"),
             ({"resources": ["Laser", "Unknown"]}, "not_allowed"), ({"affiliation": "Academic"}, None)]
    got = va.validate(requests(spark, RESOURCES, *[c for c, _ in cases]), catalog(spark, RESOURCES), RESOURCES)
    assert [r["reason"] for r in got.orderBy("id").collect()] == [reason for _, reason in cases]


def test_opening_hours_need_both_times(spark):
    rows = requests(spark, RESOURCES, {"start_time": None, "end_time": "19:45:00"}, {"start_time": "07:00:00", "end_time": None},
                    {"start_time": "07:00:00"}, {})
    assert [r["outside_hours"] for r in va.with_checks(rows, RESOURCES).orderBy("id").collect()] == [None, None, True, False]


def test_verdicts_and_free_requests(spark):
    asked = requests(spark, ROOMS, {}, {"start_time": "11:00:00", "end_time": "12:00:00"}, {"conference_type": "OAK"},
                     {"conference_type": "Elm"}, {"end_time": "09:00:00"}, {"booking_date": None})
    stored = bookings(spark, ROOMS, {"id": 7, "start_time": "10:30"}, {"id": 5, "end_time": "10:15:00"}, {"booking_date": None})
    got = {r["request_id"]: r for r in cf.room_verdicts(asked, stored).collect()}
    assert {i: (r["has_conflict"], r["conflict_id"]) for i, r in got.items()} == {
        1: (True, 5), 2: (False, None), 3: (True, 5), 4: (False, None), 5: (True, None), 6: (False, None)}
    assert got[1]["details"] == "Existing booking in [Oak] by [Bob (Initech)] from 10:00:00 to 10:15:00."
    assert sorted(r["id"] for r in cf.conflict_free(asked, stored, "rooms").collect()) == [2, 4, 6]


def test_resource_clashes_share_a_token_or_hold_everything(spark):
    asked = requests(spark, RESOURCES, {"resources": ["Scope", "Laser"]}, {"resources": []}, {"resources": ["Bench"]})
    stored = bookings(spark, RESOURCES, {"id": 4, "resource_type": "laser, Tent, SCOPE"}, {"id": 9, "resource_type": " , ", "start_time": "10:59"})
    pairs = {(r["request_id"], r["booking_id"]): r["shared"] for r in cf.shared_resources(asked, stored).collect()}
    assert pairs == {(1, 4): "laser, scope", (1, 9): " , ", (2, 4): "laser, scope, tent", (2, 9): " , ", (3, 9): " , "}
    got = {r["request_id"]: r["conflict_id"] for r in cf.resource_verdicts(asked, stored).collect()}
    assert got == {1: 4, 2: 4, 3: 9}
    assert cf.conflict_free(asked, stored, "resources").count() == 0


def test_a_busy_room_makes_no_pairs(spark):
    many = spark.range(3000).select(F.col("id"))
    stored = bookings(spark, ROOMS, {}).drop("id").crossJoin(many)
    asked = requests(spark, ROOMS, {}).drop("id").crossJoin(many)
    free = cf.conflict_free(asked.select("id", *requests(spark, ROOMS, {}).drop("id").columns), stored, "rooms")
    assert free.count() == 0
    assert "Existing booking" not in free._jdf.queryExecution().toString()


def test_broken_off_admission_is_completed(spark, scratch):
    path, outbox = os.path.join(scratch, "rooms"), os.path.join(scratch, "outbox")
    bookings(spark, ROOMS, {"start_time": "15:00:00", "end_time": "16:00:00"}).write.partitionBy("booking_date").parquet(path)
    asked = requests(spark, ROOMS, {}, {"start_time": "10:30:00"}, {"conference_type": "Elm"}, {"start_time": "12:00:00", "end_time": "13:00:00"})
    notify = spark.createDataFrame([("rooms", "p", None, ["cc@b.c"], None)], schemas.TABLES["notify_settings"])
    stored = layout.read_partitioned(spark, path, schemas.ROOM_BOOKINGS)
    fixed = appends.fixed_batch(spark, f"{path}.batches/monday", lambda: ad.admit(asked, stored, catalog(spark, ROOMS), ROOMS))
    # The first run stopped after one of its three bookings was stored.
    layout.append_partitioned(ad.accepted_bookings(fixed, ROOMS).where("id = 101"), path, schemas.ROOM_BOOKINGS)
    for _ in range(2):
        done = ad.admit_batch(asked, catalog(spark, ROOMS), notify, ROOMS, path, outbox, "monday")
        assert {r["id"]: r["reason"] for r in done.collect()} == {1: None, 2: "conflict", 3: None, 4: None}
        ids = [r["id"] for r in layout.read_partitioned(spark, path, schemas.ROOM_BOOKINGS).collect()]
        assert sorted(ids) == [100, 101, 102, 103]
        assert sorted(r["booking_id"] for r in spark.read.parquet(outbox).collect()) == [101, 102, 103]


def test_charges_and_occupancy(spark):
    rows = bookings(spark, RESOURCES, {"resource_type": "laser, LASER, Scope", "end_time": "10:20"}, {"company_name": " ACME  Ltd"},
                    {"company_name": "acme ltd"}, {"company_name": "acme ltd"}, {"end_time": "09:00:00"},
                    {"start_time": "10:30:00", "end_time": "12:00:00", "resource_type": "unknown", "payment_status": "PAID "})
    charged = {(r["company"], r["status"]): (r["bookings"], r["amount"]) for r in us.company_charges(rows, catalog(spark, RESOURCES)).collect()}
    assert charged == {("initech", ""): (1, Decimal("3.45")), ("acme ltd", ""): (2, Decimal("20.20")), ("initech", "paid"): (1, Decimal("0.00"))}
    busy = bookings(spark, ROOMS, {"start_time": "09:00"}, {"end_time": "12:00:00"}, {"end_time": "10:30"}, {"conference_type": None})
    assert [tuple(r) for r in us.monthly_occupancy(busy, "rooms").collect()] == [("oak", dt.date(2026, 3, 1), 3, 10800)]


def test_free_slots(spark):
    names = spark.createDataFrame([("laser", "Laser"), ("scope", "Scope")], "key string, name string")
    rows = bookings(spark, RESOURCES, {}, {"start_time": "11:00", "end_time": "12:00"}, {"start_time": "08:00", "end_time": "09:30", "resource_type": ","},
                    {"start_time": "17:00", "end_time": "19:00", "resource_type": "Scope"})
    got = us.free_slots(rows, names, "resources", DAY).where(F.col("booking_date") == DAY).orderBy("name", "free_from").collect()
    assert [(r["name"], r["free_from"], r["free_to"]) for r in got] == [
        ("Laser", "09:30:00", "10:00:00"), ("Laser", "12:00:00", "18:00:00"), ("Scope", "09:30:00", "17:00:00")]
    assert us.free_slots(rows, names, "resources", DAY).count() == 3 + 2 * 9
