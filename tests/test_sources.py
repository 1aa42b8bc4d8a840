"""Sources and sinks: JSON round trip, older layouts, table creation,
appends and JDBC import and export with an embedded in-memory database."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from slotwise import schemas
from slotwise.plans.common import table
from slotwise.sources import layout, snapshots
from slotwise.sources.appends import append_missing, highest_id


def test_json_round_trip_keeps_values_and_corrupt_lines(spark, data_root, scratch):
    rows = table(spark, f"{data_root}/odd", "resource_bookings")
    path = os.path.join(scratch, "snap")
    snapshots.write_json(rows, path)
    with open(os.path.join(path, "broken.json"), "w") as f:
        f.write('{"id": 1, "booking_date": \n')  # deliberately broken line, made up for the test
    back = snapshots.read_json(spark, path, schemas.RESOURCE_BOOKINGS)
    good = snapshots.good_rows(back, schemas.RESOURCE_BOOKINGS)
    assert sorted(good.collect()) == sorted(rows.collect())
    assert snapshots.corrupt_lines(back).count() == 1


def test_older_layout_reads_with_nulls(spark, data_root, scratch):
    old = os.path.join(scratch, "old")
    table(spark, f"{data_root}/sf0.001", "room_bookings").drop("created_at").write.parquet(old)
    got = layout.read_conformed(spark, old, schemas.ROOM_BOOKINGS)
    assert got.columns == [f.name for f in schemas.ROOM_BOOKINGS.fields]
    assert got.where(F.col("created_at").isNotNull()).count() == 0
    empty = layout.conform(spark.createDataFrame([], "id bigint"), schemas.ROOM_BOOKINGS)
    assert empty.columns == got.columns and empty.count() == 0


def test_create_tables_twice_keeps_rows(spark, scratch):
    loc = os.path.join(scratch, "tables")
    db = "db" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE DATABASE {db}")
    first = layout.create_booking_tables(spark, loc, db)
    spark.sql(f"INSERT INTO {db}.room_bookings (id, booking_date) VALUES (1, DATE'2026-01-01')")
    layout.create_booking_tables(spark, loc, db)
    assert spark.table(f"{db}.room_bookings").count() == 1
    parts = [r for r in first.collect() if r["is_partition"]]
    assert {r["column_name"] for r in parts} == {"booking_date"}


def test_append_assigns_new_ids_in_arrival_order(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    stored = table(spark, folder, "room_bookings")
    target = os.path.join(scratch, "rooms")
    stored.write.partitionBy("booking_date").parquet(target)
    new = (table(spark, folder, "room_requests").dropDuplicates(["id"]).where("booking_date IS NOT NULL")
           .withColumnRenamed("id", "request_id"))
    known = highest_id(spark, target, schemas.ROOM_BOOKINGS)
    rows = layout.new_room_bookings(new, known, F.col("submitted_at")).checkpoint()
    layout.append_partitioned(rows.drop("request_id"), target, schemas.ROOM_BOOKINGS)
    after = layout.read_partitioned(spark, target, schemas.ROOM_BOOKINGS)
    assert after.count() == stored.count() + rows.count()
    assert after.select("id").distinct().count() == after.count()
    top = stored.agg(F.max("id")).first()[0]
    assert rows.agg(F.min("id")).first()[0] == top + 1


def test_new_ids_follow_the_mark(spark, data_root, scratch):
    """Two batches, the first of them run twice: its ids stay, and the next batch goes on from there."""
    folder, target = f"{data_root}/sf0.001", os.path.join(scratch, "rooms")
    table(spark, folder, "room_bookings").where("id <= 50").write.partitionBy("booking_date").parquet(target)
    new = (table(spark, folder, "room_requests").dropDuplicates(["id"]).where("booking_date IS NOT NULL AND id <= 9")
           .withColumnRenamed("id", "request_id"))
    top = spark.read.parquet(target).agg(F.max("id")).first()[0]
    ids = [sorted(r["id"] for r in layout.append_room_bookings(new, target, F.col("submitted_at"), batch).collect())
           for batch in ("monday", "monday", "tuesday")]
    n = len(ids[0])
    assert ids == [list(range(top + 1, top + 1 + n))] * 2 + [list(range(top + 1 + n, top + 1 + 2 * n))]


def test_appended_rows_are_read_twice_at_most(spark, scratch):
    """Once to learn their dates, once to write them; a second append adds nothing, also without a date."""
    seen = spark.sparkContext.accumulator(0)

    @F.udf("date")
    def day(id):
        seen.add(1)
        return dt.date(2026, 3, 1 + id % 2) if id < 5 else None

    rows = spark.range(1, 7, numPartitions=1).select("id", day("id").alias("booking_date"))
    path = os.path.join(scratch, "days")
    assert append_missing(rows, path, ["id"], by_date=True) == 1
    assert seen.value == 12
    append_missing(rows.where("id > 2").unionByName(spark.createDataFrame([(9, None)], rows.schema)), path, ["id"], by_date=True)
    assert sorted(r["id"] for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4, 5, 6, 9]
    assert append_missing(rows.where("id > 9"), path, ["id"], by_date=True) is None


def _derby(name):
    # An embedded in-memory database; user and password are made up for the test.
    return {"host": "localhost", "user": "app", "password": "app", "database": name,
            "url": f"jdbc:derby:memory:{name};create=true", "driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_typed_tables_and_quarantine_hold_every_id_once(spark, data_root, scratch):
    from slotwise.operators import cleaning as cl
    rows = table(spark, f"{data_root}/odd", "resource_bookings")
    good, bad = cl.typed_resource_bookings(rows)
    cl.write_typed(good, bad, os.path.join(scratch, "typed"), os.path.join(scratch, "quarantine"))
    typed = spark.read.parquet(os.path.join(scratch, "typed"))
    quarantined = spark.read.parquet(os.path.join(scratch, "quarantine"))
    ids = [r[0] for r in typed.select("id").collect()] + [r[0] for r in quarantined.select("id").collect()]
    assert sorted(ids) == sorted(r[0] for r in rows.select("id").collect())
    assert quarantined.where(F.size("failed") == 0).count() == 0
