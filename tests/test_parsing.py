"""Time, text and token rules on hand-built values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from slotwise.functions.text import collapse_ws, email_ok, strip_ws
from slotwise.functions.times import normalize_time, strict_hours
from slotwise.functions.tokens import list_tokens, pack_list, text_pieces, text_tokens


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_time_shapes(spark):
    cases = {
        "9:30": "09:30:00", "9.30": "09:30:00", "0 days 09:30:00": "09:30:00",
        "2024-01-05 09:30:00": "09:30:00", "9.5": "09:05:00", "9:5": "09:05:00",
        "25:00": "25:00:00", "9:30 PM": "21:30:00", "12:15 am": "00:15:00", "12:15 PM": "12:15:00",
        " 14:30:00 ": "14:30:00", "7:05:09": "07:05:09",
        "24:00:00": "24:00:00", "09:30:00.500": "09:30:00:500", "tbd": "tbd", "ab:cd": "ab:cd",
        "": "", "noon-ish": "noon-ish", "　9:30　": "09:30:00",
    }
    got = _one(spark, list(cases) + [None], normalize_time)
    assert got[:-1] == list(cases.values())
    assert got[-1] is None


def test_fractional_hours_examples(spark):
    values = ["9:30", "9.30", "0 days 09:30:00", "2024-01-05 09:30:00", "9.5", "9:30 PM",
              "24:00:00", "25:00", "09:30:00.500", "junk", "ab:cd", "00:00:00", "23:59:59"]
    got = _one(spark, values, lambda c: strict_hours(normalize_time(c)))
    assert got[:6] == [9.5, 9.5, 9.5, 9.5, 9 + 5 / 60, 21.5]
    assert got[6:11] == [None] * 5
    assert got[11] == 0.0
    assert got[12] == 23 + 59 / 60 + 59 / 3600


def test_whitespace_and_descriptions(spark):
    values = ["  a \t b 　c  ", "\t\n", None, "x"]
    assert _one(spark, values, collapse_ws) == ["a b c", "", None, "x"]
    assert _one(spark, ["  a "], strip_ws) == ["a"]


def test_email_shapes(spark):
    # Made-up addresses for the test.
    ok = ["a@b.c", "a@b..c", "a@b.c\n", "A@B.CO"]
    bad = ["a@b", "a@@b.c", " a@b.c", "a @b.c", "a@b.c\r", "a@.c", "a@b.", "@b.c", "a@b.c\n\n", None]
    assert _one(spark, ok + bad, email_ok) == [True] * len(ok) + [False] * len(bad)


def test_tokens(spark):
    assert _one(spark, ["Laser, Scope,, LASER ", ",", " , ", "", None, "A,"], text_tokens) == [
        ["laser", "scope"], [], [], [], [], ["a"]]
    assert _one(spark, ["laser, Unknown, LASER"], text_pieces) == [["laser", "Unknown", "LASER"]]
    lists = [[" Laser ", "laser", "", None, "Scope, X"], None, []]
    assert _one(spark, lists, list_tokens, "array<string>") == [["laser", "scope, x"], [], []]
    assert _one(spark, [["A ", None, "b"], None, []], pack_list, "array<string>") == ["A , b", None, ""]


def test_request_dates_do_not_shift(spark):
    df = spark.createDataFrame([(dt.date(2026, 1, 1),)], "d date")
    assert df.select(F.date_format("d", "yyyy-MM-dd")).first()[0] == "2026-01-01"


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    from slotwise.plans import bookings, timeline
    folder = f"{data_root}/sf0.001"
    jobs = [bookings.local_created_at, bookings.normalize_dates, bookings.booking_intervals,
            bookings.confirmation_outbox, timeline.resource_timeline]
    before = spark.conf.get("spark.sql.session.timeZone")
    seen = []
    try:
        for tz in ["UTC", "America/Los_Angeles", "Asia/Tokyo"]:
            spark.conf.set("spark.sql.session.timeZone", tz)
            seen.append([sorted(repr(tuple(r)) for r in job(spark, folder).collect()) for job in jobs])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seen[0] == seen[1] == seen[2]
