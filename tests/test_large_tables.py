"""What is sent, kept and written stays small where tables are large."""

import datetime as dt
import re

from slotwise import schemas
from slotwise.operators import admission as ad
from slotwise.operators import conflicts as cf
from slotwise.operators import reassignment
from slotwise.operators import validation as va
from slotwise.operators.intervals import interval_join
from slotwise.policy import RESOURCES, ROOMS

DAY = dt.date(2026, 3, 16)


def _rows(spark, name, rows):
    schema = schemas.TABLES[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def _requests(spark):
    asked = {"id": 7, "submitted_at": dt.datetime(2026, 3, 1), "booking_date": DAY, "start_time": "11:30:00",
             "end_time": "13:00:00", "resources": ["Oven"], "person_name": "Ada", "company_name": "Works",
             "affiliation": "Member", "email": "ada@mail.example"}
    return _rows(spark, "resource_requests", [asked, asked, {**asked, "id": 8, "resources": ["Kiln"]}])


def _catalog(spark):
    return _rows(spark, "resource_catalog", [{"ordinal": 1, "resource": "Oven"}])


def _shuffled(df, capsys):
    """The columns that exchanges send."""
    capsys.readouterr()
    df.explain("formatted")
    return " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out))


def test_allowed_values_compare_results_of_copies(spark, capsys):
    found = va.allowed_values(_requests(spark), _catalog(spark), RESOURCES)
    assert "person_name" not in _shuffled(found, capsys)
    assert sorted(tuple(r) for r in found.collect()) == [(7, True), (8, False)]


def test_reasons_compare_results_of_copies(spark, capsys):
    found = va.validate(_requests(spark), _catalog(spark), RESOURCES)
    sent = _shuffled(found, capsys)
    assert "missing" in sent and "person_name" not in sent
    assert sorted((r["id"], r["reason"]) for r in found.collect()) == [(7, None), (8, "not_allowed")]


def test_requests_are_not_copied_for_each_hour(spark, capsys):
    """A booking that ends before it starts clashes with what spans it, and only with that."""
    times = [("09:00:00", "10:00:00"), ("10:00:00", "11:30:00"), ("12:30:00", "12:00:00"), ("15:00:00", "15:00:00")]
    stored = _rows(spark, "resource_bookings", [
        {"id": k, "booking_date": DAY, "start_time": s, "end_time": e, "resource_type": "oven"} for k, (s, e) in enumerate(times)])
    asked = [("11:30:00", "12:15:00"), ("11:30:00", "13:00:00"), ("09:59:59", "10:00:01"), ("14:00:00", "15:00:00"),
             ("14:59:00", "15:01:00")]
    requests = _rows(spark, "resource_requests", [
        {"id": k, "submitted_at": dt.datetime(2026, 3, 1), "booking_date": DAY, "start_time": s, "end_time": e,
         "resources": ["Oven"]} for k, (s, e) in enumerate(asked)])
    found = cf.clashing_request_ids(requests, stored, "resources")
    assert "bin#" not in _shuffled(found, capsys)
    pairs = {r[0] for r in cf.resource_conflicts(requests, stored).collect()}
    assert {r[0] for r in found.collect()} == pairs == {1, 2, 4}


def test_only_requests_that_a_date_lets_pass_meet_its_resources(spark):
    """A booking without resources blocks all requests, one without a length only those around it."""
    times = [("09:00:00", "10:00:00", ""), ("12:00:00", "13:00:00", "oven"), ("15:00:00", "15:00:00", "oven, kiln")]
    stored = _rows(spark, "resource_bookings", [{"id": k, "booking_date": DAY, "start_time": s, "end_time": e, "resource_type": r}
                                                for k, (s, e, r) in enumerate(times)])
    asked = [(9, 11, ["kiln"]), (10, 12, []), (12, 13, ["kiln"]), (12, 13, ["kiln", "oven"]), (12, 14, []), (14, 15, ["kiln"]),
             (14, 16, ["kiln"]), (15, 16, ["oven"])]
    rows = [(k, DAY, s * 3600, e * 3600, r) for k, (s, e, r) in enumerate(asked)]
    requests = spark.createDataFrame(rows, "id int, booking_date date, start_sec int, end_sec int, _key array<string>")
    assert sorted(r["id"] for r in cf.clear_of_bookings(requests, stored, "resources").collect()) == [1, 2, 5, 7]


def test_stored_bookings_are_read_once_to_find_free_requests(spark, scratch, capsys):
    """What they take is known before requests meet it, whole days first, then single resources."""
    _rows(spark, "resource_bookings", [{"id": 1, "booking_date": DAY, "start_time": "09:00:00", "end_time": "10:00:00",
                                        "resource_type": "oven"}]).write.parquet(f"{scratch}/stored")
    stored = spark.read.schema(schemas.RESOURCE_BOOKINGS).parquet(f"{scratch}/stored")
    requests = spark.createDataFrame([(1, DAY, 32400, 36000, ["oven"]), (2, DAY, 32400, 36000, ["kiln"])],
                                     "id int, booking_date date, start_sec int, end_sec int, _key array<string>")
    free = cf.clear_of_bookings(requests, stored, "resources")
    capsys.readouterr()
    free.explain()
    assert "FileScan" not in capsys.readouterr().out
    assert [r["id"] for r in free.collect()] == [2]


def test_accepted_requests_get_ids_without_meeting_the_others(spark):
    """Date and order come along with those accepted, in days that one row holds and in busier ones."""
    rows = [(i, (i,), DAY, 60 * i, 60 * i + 90, "hall") for i in range(20)]
    cands = spark.createDataFrame(rows, "id long, _ord struct<id: long>, booking_date date, start_sec int, end_sec int, _key string")
    for folded in (5, 20):
        for turn in (5, 20):
            won = ad.first_come_first_served(cands, ROOMS, first_turn=turn, folded=folded)
            ids = {r["id"]: r["booking_id"] for r in ad.booking_ids(won, 100).collect()}
            assert ids == {i: 101 + i // 2 for i in range(0, 20, 2)}


def test_valid_requests_are_decided_without_their_people(spark):
    requests, stored = _requests(spark), _rows(spark, "resource_bookings", [])
    found = ad.decide_valid(requests, stored, _catalog(spark), RESOURCES)
    assert not {"person_name", "company_name", "email"} & set(found.columns)
    assert [(r["id"], r["accepted"], r["resources"]) for r in found.collect()] == [(7, True, ["Oven"])]


def test_pairs_of_a_booking_come_out_together(spark):
    asked = spark.createDataFrame([(k, DAY, 36000, 37000) for k in range(20)], "r int, r_date date, r_s int, r_e int")
    stored = spark.createDataFrame([(k, DAY, 36000, 37000) for k in range(20)], "b int, b_date date, b_s int, b_e int")
    found = interval_join(asked, stored, [("r_date", "b_date")], ("r_s", "r_e"), ("b_s", "b_e")).collect()
    assert len(found) == 400
    assert sum(a["b"] != b["b"] for a, b in zip(found, found[1:])) == 19


def test_busy_dates_are_not_filled_room_by_room(spark, monkeypatch):
    monkeypatch.setattr(reassignment, "_room_by_room", None)
    made = dt.datetime(2026, 3, 1)
    stored = _rows(spark, "room_bookings", [
        {"id": k, "booking_date": DAY, "start_time": "09:00:00", "end_time": "10:00:00", "conference_type": "Oak",
         "created_at": made + dt.timedelta(seconds=k)} for k in range(2102)])
    rooms = _rows(spark, "room_catalog", [{"room": r} for r in ("Oak", "Yew", "Elm")])
    found = {r["id"]: r["new_room"] for r in reassignment.room_reassignments(stored, rooms).collect()}
    assert len(found) == 2101 and {k: v for k, v in found.items() if v} == {1: "Elm", 2: "Yew"}


def test_room_messages_are_put_together_before_the_join(spark, capsys):
    when = {"booking_date": DAY, "start_time": "09:00:00", "end_time": "10:00:00", "conference_type": "Oak"}
    asked = _rows(spark, "room_requests", [{"id": 7, "submitted_at": dt.datetime(2026, 3, 1), **when}])
    stored = _rows(spark, "room_bookings", [{"id": 1, "person_name": "Ada", **when}])
    found = cf.room_conflict_messages(asked, stored)
    sent = _shuffled(found, capsys)
    assert "message#" in sent and "b_person#" not in sent
    assert [r["message"] for r in found.collect()] == ["Existing booking in [Oak] by [Ada ()] from 09:00:00 to 10:00:00."]


def test_what_empty_sets_share_is_found_before_the_join(spark, capsys):
    stored = _rows(spark, "resource_bookings", [
        {"id": k, "booking_date": DAY, "start_time": "12:00:00", "end_time": "14:00:00", "resource_type": text}
        for k, text in enumerate([" , ", None, "Kiln, OVEN"])])
    found = cf.shared_resources(_requests(spark), stored)
    sent = _shuffled(found, capsys)
    assert "b_shared#" in sent and "b_raw#" not in sent
    assert sorted(tuple(r) for r in found.collect()) == [
        (7, 0, " , "), (7, 1, ""), (7, 2, "oven"), (8, 0, " , "), (8, 1, ""), (8, 2, "kiln")]
