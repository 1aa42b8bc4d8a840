"""Timeline jobs over the tables in a folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from slotwise.operators import timeline as tl
from slotwise.plans.common import AS_OF, default_selection, table


def _inputs(spark, folder, selection):
    bookings = table(spark, folder, "resource_bookings")
    catalog = table(spark, folder, "resource_catalog")
    sel = default_selection(spark, folder) if selection is None else selection
    return bookings, catalog, sel


def resource_timeline(spark: SparkSession, folder: str, as_of: dt.date | None = AS_OF,
                      selection: list[str] | None = None) -> DataFrame:
    """Positioned bars of the selected resources around ``as_of``."""
    b, c, sel = _inputs(spark, folder, selection)
    return tl.resource_timeline(b, c, as_of, sel)


def resource_timeline_status(spark: SparkSession, folder: str, as_of: dt.date | None = AS_OF,
                             selection: list[str] | None = None) -> DataFrame:
    b, c, sel = _inputs(spark, folder, selection)
    return tl.resource_timeline_status(b, c, as_of, sel)


def bars_per_day(spark: SparkSession, folder: str, as_of: dt.date | None = AS_OF,
                 selection: list[str] | None = None) -> DataFrame:
    b, c, sel = _inputs(spark, folder, selection)
    return tl.bars_per_day(tl.resource_bars(b, c, as_of, sel))


def peak_bars(spark: SparkSession, folder: str, as_of: dt.date | None = AS_OF,
              selection: list[str] | None = None) -> DataFrame:
    b, c, sel = _inputs(spark, folder, selection)
    return tl.peak_bars(tl.resource_bars(b, c, as_of, sel))


def slot_index(spark: SparkSession, folder: str, as_of: dt.date | None = AS_OF,
               selection: list[str] | None = None) -> DataFrame:
    b, c, sel = _inputs(spark, folder, selection)
    return tl.position_bars(tl.resource_bars(b, c, as_of, sel)).select(
        "id", "pos", "booking_date", "slot_idx")


def slot_layout(spark: SparkSession, folder: str, as_of: dt.date | None = AS_OF,
                selection: list[str] | None = None) -> DataFrame:
    b, c, sel = _inputs(spark, folder, selection)
    return tl.position_bars(tl.resource_bars(b, c, as_of, sel)).select(
        "id", "pos", "n_day", "width_ms", "offset_days", "x_pos")


def resource_series(spark: SparkSession, folder: str, as_of: dt.date | None = AS_OF,
                    selection: list[str] | None = None) -> DataFrame:
    b, c, sel = _inputs(spark, folder, selection)
    return tl.resource_series(tl.position_bars(tl.resource_bars(b, c, as_of, sel)))


def room_timeline(spark: SparkSession, folder: str, as_of: dt.date | None = AS_OF) -> DataFrame:
    return tl.room_timeline(table(spark, folder, "room_bookings"),
                            table(spark, folder, "room_catalog"), as_of)


def room_timeline_status(spark: SparkSession, folder: str, as_of: dt.date | None = AS_OF) -> DataFrame:
    return tl.room_timeline_status(table(spark, folder, "room_bookings"), as_of)


def first_per_room(spark: SparkSession, folder: str, as_of: dt.date | None = AS_OF) -> DataFrame:
    return room_timeline(spark, folder, as_of).select("id", "first_in_room")
