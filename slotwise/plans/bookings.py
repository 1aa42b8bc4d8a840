"""Jobs over the stored booking tables: scans, cleaning, lookups, listings,
messages and exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise import schemas
from slotwise.functions.text import collapse_ws, display_description, is_blank
from slotwise.functions.tokens import text_tokens
from slotwise.operators import catalog as cat
from slotwise.operators import cleaning as cl
from slotwise.operators import listing as ls
from slotwise.operators import messages as ms
from slotwise.operators import reassignment
from slotwise.operators import requesters as people
from slotwise.operators import timeline as tl
from slotwise.operators import usage as us
from slotwise.operators.ordering import with_positions
from slotwise.plans.common import AS_OF, LOOKUP_DAY, LOOKUP_ROOM, OUTBOX_SINCE, default_selection, table, with_scope
from slotwise.policy import RESOURCES, ROOMS
from slotwise.session import scratch_path
from slotwise.sources import layout, snapshots
from slotwise.sources.tables import scan_bookings


def _rooms(spark, folder):
    return table(spark, folder, "room_bookings")


def _res(spark, folder):
    return table(spark, folder, "resource_bookings")


def _both(spark, folder, build) -> DataFrame:
    return (with_scope("rooms", build(_rooms(spark, folder)))
            .unionByName(with_scope("resources", build(_res(spark, folder)))))


def scan_room_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return scan_bookings(_rooms(spark, folder), schemas.ROOM_BOOKINGS)


def scan_resource_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return scan_bookings(_res(spark, folder), schemas.RESOURCE_BOOKINGS)


def normalize_times(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder, cl.normalize_times)


def fractional_hours(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder, cl.fractional_hours)


def drop_unparsable(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder, cl.drop_unparsable)


def booking_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder, cl.booking_intervals)


def booking_durations(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder, cl.booking_durations)


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder, cl.normalize_dates)


def local_created_at(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder, cl.local_created_at)


def rolling_window(spark: SparkSession, folder: str, as_of: dt.date | None = AS_OF) -> DataFrame:
    rooms = cl.rolling_window(_rooms(spark, folder), as_of, ROOMS.window_back_days, ROOMS.window_ahead_days)
    res = cl.rolling_window(_res(spark, folder), as_of, RESOURCES.window_back_days,
                            RESOURCES.window_ahead_days)
    return with_scope("rooms", rooms).unionByName(with_scope("resources", res))


def invalid_durations(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder, cl.invalid_durations)


def date_range(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder, cl.date_range)


def table_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    return _both(spark, folder, lambda b: b.agg(F.count(F.lit(1)).alias("row_count"),
                                                F.max("created_at").alias("max_created_at")))


def chronological_order(spark: SparkSession, folder: str) -> DataFrame:
    def build(b):
        p = cl.with_parsed_times(b).select("id", "booking_date", "start_sec")
        order = [F.col("booking_date").asc_nulls_first(), F.col("start_sec").asc_nulls_first(),
                 F.col("id").asc_nulls_first()]
        return with_positions(p, order, "_pos").select("id", (F.col("_pos") + 1).alias("position"))
    return _both(spark, folder, build)


def day_lookup(spark: SparkSession, folder: str, day: dt.date = LOOKUP_DAY,
               room: str = LOOKUP_ROOM) -> DataFrame:
    d = F.lit(day).cast("date")
    rooms = (_rooms(spark, folder)
             .where((F.col("booking_date") == d) & (F.lower("conference_type") == F.lower(F.lit(room))))
             .select("id"))
    res = _res(spark, folder).where(F.col("booking_date") == d).select("id")
    return with_scope("rooms", rooms).unionByName(with_scope("resources", res))


def clean_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    return cl.clean_descriptions(_rooms(spark, folder))


def tokenize_resources(spark: SparkSession, folder: str) -> DataFrame:
    return _res(spark, folder).select("id", text_tokens(F.col("resource_type")).alias("tokens"))


def explode_resources(spark: SparkSession, folder: str) -> DataFrame:
    return cat.explode_resources(_res(spark, folder))


def canonical_resources(spark: SparkSession, folder: str) -> DataFrame:
    known = cat.canonical_resources(cat.explode_resources(_res(spark, folder)),
                                    table(spark, folder, "resource_catalog"))
    return known.select("id", "pos", "resource", "ordinal")


def resource_catalog_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return cat.resource_catalog_attributes(_res(spark, folder), table(spark, folder, "resource_catalog"))


def room_colors(spark: SparkSession, folder: str) -> DataFrame:
    return cat.room_colors(_rooms(spark, folder), table(spark, folder, "room_catalog"))


def unknown_resource_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return cat.unknown_resource_tokens(_res(spark, folder), table(spark, folder, "resource_catalog"))


def _typed_tables(spark: SparkSession, good: DataFrame, bad: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write a typed table and its quarantine to a fresh folder in the shared
    checkpoint folder and read both back."""
    path = scratch_path(spark, "typed")
    cl.write_typed(good, bad, f"{path}/typed", f"{path}/quarantine")
    return tuple(spark.read.schema(df.schema).parquet(f"{path}/{name}").select(*df.columns)
                 for name, df in (("typed", good), ("quarantine", bad)))


def typed_room_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return _typed_tables(spark, *cl.typed_room_bookings(_rooms(spark, folder)))[0]


def typed_resource_bookings(spark: SparkSession, folder: str) -> DataFrame:
    return _typed_tables(spark, *cl.typed_resource_bookings(_res(spark, folder)))[0]


def typed_bookings_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stored bookings that the typed tables leave out, with the fields that fail."""
    rows = [with_scope(scope, bad.select("id", "failed", "booking_date", "start_time", "end_time"))
            for scope, (_, bad) in (("rooms", cl.typed_room_bookings(_rooms(spark, folder))),
                                    ("resources", cl.typed_resource_bookings(_res(spark, folder))))]
    path = scratch_path(spark, "quarantine")
    rows[0].unionByName(rows[1]).write.parquet(path)
    return spark.read.schema(rows[0].schema).parquet(path)


def company_charges(spark: SparkSession, folder: str) -> DataFrame:
    return us.company_charges(_res(spark, folder), table(spark, folder, "resource_catalog"))


def monthly_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return (with_scope("rooms", us.monthly_occupancy(_rooms(spark, folder), "rooms"))
            .unionByName(with_scope("resources", us.monthly_occupancy(_res(spark, folder), "resources"))))


def payment_reminders(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    return us.payment_reminders(_res(spark, folder), table(spark, folder, "resource_catalog"),
                                table(spark, folder, "notify_settings"), as_of)


def requesters(spark: SparkSession, folder: str) -> DataFrame:
    return people.requesters(_rooms(spark, folder), _res(spark, folder))


def room_reassignments(spark: SparkSession, folder: str) -> DataFrame:
    return reassignment.room_reassignments(_rooms(spark, folder), table(spark, folder, "room_catalog"))


def free_slots(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> DataFrame:
    rooms = (table(spark, folder, "room_catalog").where(~is_blank(F.col("room")))
             .groupBy(F.lower("room").alias("key")).agg(F.max("room").alias("name")))
    resources = (cat.canonical_catalog(table(spark, folder, "resource_catalog"))
                 .where(F.col("key") != "").select("key", F.col("resource").alias("name")))
    return (with_scope("rooms", us.free_slots(_rooms(spark, folder), rooms, "rooms", as_of))
            .unionByName(with_scope("resources", us.free_slots(_res(spark, folder), resources, "resources", as_of))))


def room_listing(spark: SparkSession, folder: str) -> DataFrame:
    return ls.room_listing(_rooms(spark, folder))


def resource_listing(spark: SparkSession, folder: str, selection: list[str] | None = None) -> DataFrame:
    sel = default_selection(spark, folder) if selection is None else selection
    return ls.resource_listing(tl.filter_any_resource(_res(spark, folder), sel))


def filter_any_resource(spark: SparkSession, folder: str, selection: list[str] | None = None) -> DataFrame:
    sel = default_selection(spark, folder) if selection is None else selection
    return tl.filter_any_resource(_res(spark, folder), sel).select("id")


def bar_labels(spark: SparkSession, folder: str, as_of: dt.date | None = AS_OF,
               selection: list[str] | None = None) -> DataFrame:
    sel = default_selection(spark, folder) if selection is None else selection
    room_bars = tl.room_timeline(_rooms(spark, folder), table(spark, folder, "room_catalog"), as_of)
    rooms = _rooms(spark, folder).join(room_bars.select("id"), "id", "left_semi")
    room_labels = ls.bar_labels(rooms, display_description(collapse_ws(F.col("booking_description"))))
    bars = tl.resource_bars(_res(spark, folder), table(spark, folder, "resource_catalog"), as_of, sel)
    res = _res(spark, folder).join(bars.select("id"), "id", "left_semi")
    return (with_scope("rooms", room_labels)
            .unionByName(with_scope("resources", ls.bar_labels(res))))


def room_confirmation_messages(spark: SparkSession, folder: str) -> DataFrame:
    return ms.room_confirmations(_rooms(spark, folder), table(spark, folder, "notify_settings"))


def resource_confirmation_messages(spark: SparkSession, folder: str) -> DataFrame:
    return ms.resource_confirmations(_res(spark, folder), table(spark, folder, "notify_settings"))


def confirmation_outbox(spark: SparkSession, folder: str, since: dt.datetime = OUTBOX_SINCE) -> DataFrame:
    notify = table(spark, folder, "notify_settings")
    rows = (ms.outbox(_rooms(spark, folder), notify, "rooms", since)
            .unionByName(ms.outbox(_res(spark, folder), notify, "resources", since)))
    path = scratch_path(spark, "outbox")
    ms.append_outbox(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def json_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Export resource bookings as JSON lines to a fresh folder in the shared
    checkpoint folder and read them back with the declared schema."""
    path = scratch_path(spark, "json-snapshot")
    snapshots.write_json(_res(spark, folder), path)
    back = snapshots.read_json(spark, path, schemas.RESOURCE_BOOKINGS)
    return snapshots.good_rows(back, schemas.RESOURCE_BOOKINGS)


def create_booking_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create both booking tables (when absent) in a fresh folder and report
    their columns as the session catalog sees them."""
    location = scratch_path(spark, "tables")
    layout.create_booking_tables(spark, location)
    return (layout.described_columns(spark, "default", "room_bookings")
            .unionByName(layout.described_columns(spark, "default", "resource_bookings")))
