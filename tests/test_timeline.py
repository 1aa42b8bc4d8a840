"""Timeline layout and status on hand-built bookings."""

import datetime as dt

from pyspark.sql import functions as F

from slotwise import schemas
from slotwise.operators import timeline as tl

AS_OF = dt.date(2026, 3, 16)


def _catalog(spark):
    return spark.createDataFrame([(1, "Laser", None, None), (2, "Scope", None, "#123456"),
                                  (3, " laser ", None, "#ABCDEF")], schemas.RESOURCE_CATALOG)


def _booking(i, day, start, end, resources):
    # Made-up holder details for the test.
    return (i, day, start, end, resources, "Pat Example", "Example Co", "Member", "pat@example.test",
            None, None, None, None)


def test_width_examples(spark):
    peaks = [1, 2, 3, 125, 241]
    df = spark.createDataFrame([(p,) for p in peaks], "peak bigint")
    got = [r[0] for r in df.select(tl.width_ms(F.col("peak"))).collect()]
    assert got == [30239999, 25920000, 17280000, 414719, 216000]


def test_bars_slots_and_offsets(spark):
    d = AS_OF
    rows = [
        _booking(1, d, "10:00:00", "11:00:00", "laser, Unknown, LASER"),
        _booking(2, d, "09:00", "9:30", "Scope"),
        _booking(3, d + dt.timedelta(days=10), "10:00:00", "11:00:00", "Laser"),   # outside the window
        _booking(4, d - dt.timedelta(days=1), "10:00:00", "10:00:00", "Laser"),    # zero length
        _booking(5, d, "tbd", "11:00:00", "Laser"),                                 # does not parse
        _booking(6, d, "12:00:00", "13:00:00", "Nothing Known"),
    ]
    bookings = spark.createDataFrame(rows, schemas.RESOURCE_BOOKINGS)
    bars = tl.resource_timeline(bookings, _catalog(spark), AS_OF, ["LASER ", "scope"]).collect()
    by_key = {(r["id"], r["pos"]): r for r in bars}
    assert set(by_key) == {(1, 0), (1, 2), (2, 0), (4, 0)}
    assert by_key[(1, 0)]["resource"] == "laser" and by_key[(1, 0)]["color"] == "#ABCDEF"
    assert [by_key[k]["slot_idx"] for k in [(2, 0), (1, 0), (1, 2)]] == [0, 1, 2]
    assert by_key[(4, 0)]["dur_h"] == 0.25 and by_key[(4, 0)]["slot_idx"] == 0
    assert all(r["width_ms"] == 17280000 for r in bars)
    assert abs(by_key[(2, 0)]["offset_days"] + by_key[(1, 2)]["offset_days"]) < 1e-12
    assert by_key[(2, 0)]["x_pos"].date() == AS_OF - dt.timedelta(days=1)
    status = tl.resource_timeline_status(bookings, _catalog(spark), AS_OF, ["laser", "scope"]).first()
    assert (status["reason"], status["rows_plotted"], status["invalid_durations"]) == ("ok", 3, 1)


def test_every_status_reason(spark):
    cat = _catalog(spark)
    empty = spark.createDataFrame([], schemas.RESOURCE_BOOKINGS)
    unparsable = spark.createDataFrame([_booking(1, AS_OF, "tbd", "11:00:00", "Laser")], schemas.RESOURCE_BOOKINGS)
    far = spark.createDataFrame([_booking(1, dt.date(2025, 1, 1), "10:00:00", "11:00:00", "Laser")],
                                schemas.RESOURCE_BOOKINGS)
    unknown = spark.createDataFrame([_booking(1, AS_OF, "10:00:00", "11:00:00", "Laser, Other"),
                                     _booking(2, AS_OF, "10:00:00", "11:00:00", "Other")],
                                    schemas.RESOURCE_BOOKINGS)

    def reason(b, as_of, sel):
        return tl.resource_timeline_status(b, cat, as_of, sel).first()

    assert reason(empty, AS_OF, ["laser"])["reason"] == "empty_df"
    assert reason(far, AS_OF, [])["reason"] == "empty_df"
    assert reason(unparsable, AS_OF, ["laser"])["reason"] == "all_rows_unparsable"
    assert reason(far, None, ["laser"])["reason"] == "invalid_window"
    out = reason(far, AS_OF, ["laser"])
    assert out["reason"] == "out_of_window" and out["min_date"] == dt.date(2025, 1, 1)
    assert out["window_start"] == dt.datetime(2026, 3, 15) and out["window_end"] == dt.datetime(2026, 3, 26)
    # Booking 1 is kept for "other" too, and its known "Laser" still gets a bar.
    assert reason(unknown, AS_OF, ["other"])["reason"] == "ok"
    assert reason(unknown.where("id = 2"), AS_OF, ["other"])["reason"] == "no_canonical_rows"
    ok = reason(unknown, AS_OF, ["laser", "other"])
    assert (ok["reason"], ok["rows_plotted"]) == ("ok", 2)
