"""First come, first served admission against a plain sequential model, on
hand-built requests and on the odd tables."""

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from slotwise import schemas
from slotwise.operators import admission as ad
from slotwise.operators import validation as va
from slotwise.operators.conflicts import resource_pairs, room_pairs, stored_intervals
from slotwise.functions.tokens import list_tokens, text_tokens
from slotwise.plans.common import table
from slotwise.plans.requests import alternative_times
from slotwise.policy import RESOURCES, ROOMS

SUB = dt.datetime(2026, 1, 5, 8, 0, 0)
DAY = dt.date(2026, 2, 2)


def _res_request(i, resources, start, end, sub=SUB):
    # Made-up requester details for the test.
    return (i, sub + dt.timedelta(seconds=i), DAY, start, end, resources, "Ann Example",
            "Example Co", "Member", f"ann{i}@example.test")


def test_rejected_request_blocks_nobody(spark):
    catalog = spark.createDataFrame([(1, "Laser", None, None), (2, "Scope", None, None)],
                                    schemas.RESOURCE_CATALOG)
    stored = spark.createDataFrame([], schemas.RESOURCE_BOOKINGS)
    reqs = spark.createDataFrame([
        _res_request(1, ["Laser"], "10:00:00", "11:00:00"),
        _res_request(2, ["Laser", "Scope"], "10:00:00", "11:00:00"),
        _res_request(3, ["Scope"], "10:00:00", "11:00:00"),
        _res_request(4, ["Scope"], "11:00:00", "12:00:00"),  # back to back: no clash
        _res_request(3, ["Scope"], "10:00:00", "11:00:00"),  # repeated delivery
    ], schemas.RESOURCE_REQUESTS)
    got = {r["id"]: r for r in ad.decisions_view(ad.admit(reqs, stored, catalog, RESOURCES)).collect()}
    assert [got[i]["accepted"] for i in (1, 2, 3, 4)] == [True, False, True, True]
    assert got[2]["reason"] == "conflict"
    ids = [got[i]["booking_id"] for i in (1, 3, 4)]
    assert len(set(ids)) == 3 and min(ids) > 0 and got[2]["booking_id"] is None


def test_requests_travel_whole_only_once(spark):
    """Comparing requests sends their people and times along; telling what they may ask for, and what
    came of them, does not."""
    catalog = spark.createDataFrame([(1, "Laser", None, None)], schemas.RESOURCE_CATALOG)
    reqs = spark.createDataFrame([_res_request(1, ["Laser"], "10:00:00", "11:00:00"), _res_request(2, [], "10:00:00", "11:00:00"),
                                  _res_request(3, ["Laser", "Boat"], "12:00:00", "13:00:00")], schemas.RESOURCE_REQUESTS)
    decided = ad.decide(reqs, spark.createDataFrame([], schemas.RESOURCE_BOOKINGS), catalog, RESOURCES)
    assert set(decided.columns) == {*reqs.columns, "start_sec", "end_sec", "reason", "_ord", "accepted"}
    assert {r["id"]: r["reason"] for r in decided.collect()} == {1: None, 2: "missing", 3: "not_allowed"}


def _sequential(v, pairs_clash, policy):
    """The sequential rule, one request at a time."""
    accepted, out = [], {}
    for r in sorted(v, key=lambda r: (r["submitted_at"], r["id"])):
        if r["reason"] is not None:
            out[r["id"]] = r["reason"]
            continue
        if r["id"] in pairs_clash:
            out[r["id"]] = "conflict"
            continue
        hit = False
        for a in accepted:
            if a["booking_date"] == r["booking_date"] and a["start_sec"] < r["end_sec"] and a["end_sec"] > r["start_sec"]:
                if policy is ROOMS:
                    hit = a["key"] == r["key"]
                else:
                    hit = not a["key"] or not r["key"] or bool(set(a["key"]) & set(r["key"]))
                if hit:
                    break
        out[r["id"]] = "conflict" if hit else None
        if not hit:
            accepted.append(r)
    return out


def test_busy_resource_is_decided_in_turns(spark):
    """Thousands of requests on one day that share a resource and differ in the others."""
    rng = random.Random(4)
    names = ["busy", *(f"r{i}" for i in range(40))]
    rows = []
    for i in range(3000):
        start = 32400 + 900 * rng.randrange(30)
        own = ["busy"] * (i % 10 > 0) + rng.sample(names[1:], rng.randint(1, 4))
        rows.append((i, (i,), DAY, start, start + 900 * rng.randint(1, 6), sorted(own)))
    cands = spark.createDataFrame(rows, "id long, _ord struct<id: long>, booking_date date, start_sec int, end_sec int, "
                                        "_key array<string>")
    accepted = []
    for i, _, _, start, end, own in rows:
        if all(end <= s or e <= start or not set(own) & set(k) for s, e, k in accepted):
            accepted.append((start, end, own))
            rows[i] = None
    wanted = [i for i, r in enumerate(rows) if r is None]
    for folded in (100, 3000):
        got = ad.first_come_first_served(cands, RESOURCES, first_turn=100, folded=folded)
        assert sorted(r["id"] for r in got.collect()) == wanted


def test_a_long_chain_of_clashes(spark):
    """Each request clashes only with the one before it: every second one is accepted."""
    rows = [(i, (i,), DAY, 60 * i, 60 * i + 90, "hall") for i in range(1000)]
    cands = spark.createDataFrame(rows, "id long, _ord struct<id: long>, booking_date date, start_sec int, end_sec int, _key string")
    assert sorted(r["id"] for r in ad.first_come_first_served(cands, ROOMS).collect()) == list(range(0, 1000, 2))


def _seconds(text):
    h, m, s = map(int, text.split(":"))
    return 3600 * h + 60 * m + s


def test_alternative_times_match_a_search_by_the_second(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = {(r["scope"], r["id"]): r for r in alternative_times(spark, folder).collect()}
    for policy, closes in ((ROOMS, 86399), (RESOURCES, 64800)):
        pre = policy.scope[:-1]
        book = table(spark, folder, f"{pre}_bookings")
        decided = ad.decide(table(spark, folder, f"{pre}_requests"), book, table(spark, folder, f"{pre}_catalog"), policy)
        rooms = policy is ROOMS
        own = F.array(F.lower("conference_type")) if rooms else list_tokens(F.col("resources"))
        held = F.array(F.lower("conference_type")) if rooms else text_tokens(F.col("resource_type"))
        rows = decided.select("id", "booking_date", "start_sec", "end_sec", own.alias("k"), "reason").collect()
        taken = defaultdict(list)
        for r in [*stored_intervals(book).select("booking_date", "start_sec", "end_sec", held.alias("k")).collect(),
                  *(r for r in rows if r["reason"] is None)]:
            taken[r["booking_date"]].append((r["start_sec"], r["end_sec"], set(r["k"])))
        refused = [r for r in rows if r["reason"] == "conflict"]
        assert refused and {r["id"] for r in refused} == {i for scope, i in found if scope == policy.scope}
        for r in refused:
            mine, length = set(r["k"]), r["end_sec"] - r["start_sec"]
            met = [(s, e) for s, e, k in taken[r["booking_date"]] if k & mine or (not rooms and not (k and mine))]
            free = next((t for t in range(r["start_sec"] + 1, closes - length + 1)
                         if not any(s < t + length and e > t for s, e in met)), None)
            got = found[policy.scope, r["id"]]
            assert (got["new_start"] and _seconds(got["new_start"])) == free
            assert (got["new_end"] and _seconds(got["new_end"])) == (None if free is None else free + length)


def _check_against_model(spark, folder, policy):
    pre = "room" if policy is ROOMS else "resource"
    req, book, cat = (table(spark, folder, f"{pre}_requests"), table(spark, folder, f"{pre}_bookings"),
                      table(spark, folder, f"{pre}_catalog"))
    got = {r["id"]: r for r in ad.decisions_view(ad.admit(req, book, cat, policy)).collect()}
    v = va.validated(req, cat, policy)
    key = F.lower("conference_type") if policy is ROOMS else list_tokens(F.col("resources"))
    rows = v.select("id", "submitted_at", "booking_date", "start_sec", "end_sec", "reason",
                    key.alias("key")).collect()
    pairs = (room_pairs if policy is ROOMS else resource_pairs)(v.where("reason IS NULL"), book)
    clash = {r[0] for r in pairs.select("request_id").distinct().collect()}
    want = _sequential(rows, clash, policy)
    assert {k: got[k]["reason"] for k in want} == want
    ids = [r["booking_id"] for r in got.values() if r["accepted"]]
    top = book.agg(F.max("id")).first()[0]
    assert len(ids) == len(set(ids)) and all(i > top for i in ids)
    assert all(r["booking_id"] is None for r in got.values() if not r["accepted"])


def test_rooms_match_sequential_model(spark, data_root):
    _check_against_model(spark, f"{data_root}/odd", ROOMS)


def test_resources_match_sequential_model(spark, data_root):
    _check_against_model(spark, f"{data_root}/odd", RESOURCES)


def test_result_does_not_depend_on_partitioning(spark, data_root):
    folder = f"{data_root}/sf0.001"
    req, book, cat = (table(spark, folder, "room_requests"), table(spark, folder, "room_bookings"),
                      table(spark, folder, "room_catalog"))
    a = ad.decisions_view(ad.admit(req, book, cat, ROOMS)).collect()
    b = ad.decisions_view(ad.admit(req.repartition(7), book.repartition(3), cat, ROOMS)).collect()
    assert sorted(a) == sorted(b)


def test_store_admitted_appends_once(spark, data_root, scratch):
    import os
    from slotwise.operators.messages import append_outbox, outbox
    folder = f"{data_root}/sf0.001"
    req, book, cat = (table(spark, folder, "room_requests"), table(spark, folder, "room_bookings"),
                      table(spark, folder, "room_catalog"))
    notify = table(spark, folder, "notify_settings")
    admitted = ad.admit(req, book, cat, ROOMS).checkpoint()
    bpath, opath = os.path.join(scratch, "rooms"), os.path.join(scratch, "outbox")
    book.write.partitionBy("booking_date").parquet(bpath)
    ad.store_admitted(admitted, ROOMS, bpath, opath, notify)
    n_acc = admitted.where("accepted").count()
    stored = spark.read.schema(schemas.ROOM_BOOKINGS).parquet(bpath)
    assert stored.count() == book.count() + n_acc
    assert stored.select("id").distinct().count() == stored.count()
    # A rerun of the queueing step adds nothing.
    again = outbox(ad.accepted_bookings(admitted, ROOMS), notify, "rooms", SUB.replace(year=1970))
    append_outbox(again, opath)
    queued = spark.read.parquet(opath)
    assert queued.count() == n_acc == queued.select("booking_id").distinct().count()
    new = stored.join(admitted.where("accepted").select(F.col("booking_id").alias("id")), "id", "left_semi")
    assert new.where(F.col("booking_description").isNull()).count() == 0
