"""A stored timeline recomputes only the dates that new bookings change."""

import datetime as dt

from pyspark.sql import functions as F

from slotwise.operators.stored_timeline import refresh_timeline, resource_day_bars, room_day_bars, stored_timeline
from slotwise.plans.common import table


def test_only_changed_dates_are_computed(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    rows, catalog = table(spark, folder, "resource_bookings"), table(spark, folder, "resource_catalog")
    asked = []

    def build(some):
        asked.append({r[0] for r in some.select("booking_date").distinct().collect()} - {None})
        return resource_day_bars(some, catalog)

    late = F.col("id") % 40 == 0
    added = {r[0] for r in rows.where(late).select("booking_date").distinct().collect()} - {None}
    everything = {r[0] for r in rows.select("booking_date").distinct().collect()} - {None}
    assert refresh_timeline(rows.where(~late), scratch, build) > len(added)
    before = stored_timeline(spark, scratch)
    old = {tuple(r) for r in before.where(~F.col("booking_date").isin(sorted(added))).collect()}
    assert refresh_timeline(rows, scratch, build) == len(added) and asked[1] == added < everything
    now = stored_timeline(spark, scratch)
    bars = [tuple(r) for r in now.drop("run").collect()]
    assert sorted(bars) == sorted(tuple(r) for r in resource_day_bars(rows, catalog).collect())
    assert old <= {tuple(r) for r in now.collect()}
    assert refresh_timeline(rows, scratch, build) == 0 and len(asked) == 2


def test_a_booking_without_a_bar_leaves_the_date_alone(spark, scratch):
    day, made = dt.date(2026, 3, 2), dt.datetime(2026, 1, 1)
    shape = "id long, booking_date date, start_time string, end_time string, conference_type string, created_at timestamp_ntz"
    rows = [(1, day, "09:00", "10:00", "Oak", made), (2, day, "tbd", "10:00", "Oak", made), (3, day, "11:00", "12:00", "Elm", made),
            (4, None, "11:00", "12:00", "Elm", made)]
    runs = []
    for upto in (1, 2, 4):
        refresh_timeline(spark.createDataFrame(rows[:upto], shape), scratch, room_day_bars)
        runs.append(sorted((r["id"], r["start_h"], r["run"]) for r in stored_timeline(spark, scratch).collect()))
    assert runs == [[(1, 9.0, 1)], [(1, 9.0, 1)], [(1, 9.0, 3), (3, 11.0, 3)]]
