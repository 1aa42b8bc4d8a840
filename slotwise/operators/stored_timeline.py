"""Timelines that stay stored and follow new bookings.

A table of days keeps, for each date, the number of its bookings and their latest creation time.  A
refresh compares them with the booking table and computes only dates that differ.  Their bars
go to a new version; rows of other dates stay as they are.  A version counts once its days are
written, after its bars, so a refresh that broke off is simply made again.

Bookings may be added, not changed or removed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.operators.cleaning import parsable, with_parsed_times
from slotwise.operators.timeline import known_bars, position_bars
from slotwise.session import checkpoint_dir
from slotwise.sources.appends import on_days, stored_rows

BARS = ("id long, pos int, booking_date date, name string, start_h double, end_h double, "
        "slot_idx int, run int")
DAYS = "booking_date date, bookings long, latest timestamp_ntz, bars long, shown int, run int"


def room_day_bars(bookings: DataFrame) -> DataFrame:
    """One bar for each room booking whose date and times parse."""
    return parsable(with_parsed_times(bookings)).select(
        "id", F.lit(0).alias("pos"), "booking_date", F.col("conference_type").alias("name"), "start_h", "end_h",
        F.lit(None).cast("int").alias("slot_idx"))


def resource_day_bars(bookings: DataFrame, catalog: DataFrame) -> DataFrame:
    """One bar for each known resource of a booking, numbered within its date."""
    bars = position_bars(known_bars(parsable(with_parsed_times(bookings)), catalog))
    return bars.select("id", "pos", "booking_date", F.col("resource").alias("name"), "start_h", "end_h", "slot_idx")


def _days(spark: SparkSession, path: str) -> DataFrame:
    """The last word on each date: ``shown`` is the version that holds its bars."""
    last = F.max_by(F.struct("bookings", "latest", "bars", "shown"), "run").alias("last")
    return stored_rows(spark, f"{path}/days", DAYS).groupBy("booking_date").agg(last).select("booking_date", "last.*")


def refresh_timeline(bookings: DataFrame, path: str, build: Callable[[DataFrame], DataFrame]) -> int:
    """Bring the timeline stored at ``path`` up to date with ``bookings``; ``build`` makes the bars of some
    dates' bookings.  Returns the number of dates computed."""
    spark = bookings.sparkSession
    checkpoint_dir(spark)
    before = _days(spark, path).withColumnsRenamed({"bookings": "_bookings", "latest": "_latest", "bars": "_bars"})
    now = (bookings.where("booking_date IS NOT NULL").groupBy("booking_date")
           .agg(F.count("*").alias("bookings"), F.max("created_at").alias("latest")))
    same = F.col("bookings").eqNullSafe(F.col("_bookings")) & F.col("latest").eqNullSafe(F.col("_latest"))
    changed = now.join(before, "booking_date", "left").where(~same).checkpoint()   # a row for each date
    dates = changed.count()
    if not dates:
        return 0
    run = 1 + (stored_rows(spark, f"{path}/days", DAYS).agg(F.max("run")).first()[0] or 0)
    build(on_days(bookings, changed)).write.mode("overwrite").parquet(f"{path}/bars/run={run}")
    made = spark.read.schema(BARS).parquet(f"{path}/bars").where(F.col("run") == run).groupBy("booking_date").agg(
        F.count("*").alias("bars"))
    bars = F.coalesce("bars", F.lit(0))
    # A date whose new bookings have no bars keeps its version.
    shown = F.when(bars == F.col("_bars"), F.col("shown")).otherwise(run)
    days = changed.join(made, "booking_date", "left").select("booking_date", "bookings", "latest", bars.alias("bars"),
                                                             shown.alias("shown"))
    days.coalesce(1).write.mode("overwrite").parquet(f"{path}/days/run={run}")
    return dates


def stored_timeline(spark: SparkSession, path: str) -> DataFrame:
    """The stored bars of all dates; ``run`` is the refresh that computed them."""
    days = _days(spark, path).select("booking_date", F.col("shown").alias("run"))
    return spark.read.schema(BARS).parquet(f"{path}/bars").join(days, ["booking_date", "run"]).select(
        "id", "pos", "booking_date", "name", "start_h", "end_h", "slot_idx", "run")
