"""Clash joins never send a side to every executor: it is copied for each resource and hour, and
may be many times larger than the table it came from."""

import datetime as dt

from slotwise import schemas
from slotwise.operators import conflicts as cf

DAY = dt.date(2026, 3, 16)


def _rows(spark, name, rows):
    schema = schemas.TABLES[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


def _stored(spark):
    times = [("09:00:00", "12:00:00"), ("11:00:00", "13:00:00"), ("13:00:00", "14:00:00")]
    return _rows(spark, "resource_bookings", [
        {"id": k, "booking_date": DAY, "start_time": s, "end_time": e, "resource_type": "Laser Cutter, Oven"}
        for k, (s, e) in enumerate(times, 1)])


def _asked(spark):
    return _rows(spark, "resource_requests", [
        {"id": 7, "submitted_at": dt.datetime(2026, 3, 1), "booking_date": DAY, "start_time": "11:30:00",
         "end_time": "13:00:00", "resources": ["oven"]}])


def _run(df, capsys):
    """The rows, and the plan as it was run."""
    rows = sorted(tuple(r) for r in df.collect())
    capsys.readouterr()
    df.explain()
    return rows, capsys.readouterr().out


def test_resource_conflicts_are_merged(spark, capsys):
    rows, plan = _run(cf.resource_conflicts(_asked(spark), _stored(spark)), capsys)
    assert rows == [(7, 1, False), (7, 2, False)]
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_double_bookings_are_merged(spark, capsys):
    rows, plan = _run(cf.resource_double_bookings(_stored(spark)), capsys)
    assert rows == [(1, 2, "laser cutter, oven")]
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_first_clashes_are_merged(spark, capsys):
    rows, plan = _run(cf._first_clashes(_asked(spark), _stored(spark), "resources"), capsys)
    assert rows == [(7, 1)]
    assert plan.count("SortMergeJoin") >= 1 and "BroadcastHashJoin" not in plan
