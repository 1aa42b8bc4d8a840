"""Appends that a rerun completes instead of repeating.

An append has two steps.  First its rows are fixed: computed once and kept in a folder
named for the batch, so that a rerun works on the same rows with the same new ids.
Then the table gets those rows whose keys it lacks: all of them at first, the rest after a
write that broke off, none after one that had finished.

New ids come from a mark beside the table, the highest id given out so far.  A batch moves the mark
before it counts as fixed, so ids of a run that broke off are skipped, never given twice.  One
batch is fixed at a time, and all new rows of a table come by way of these appends.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


_MARK = T.StructType([T.StructField("top", T.LongType())])
_REMOVED = T.StructType([T.StructField("id", T.LongType())])


def stored_rows(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The table at ``path``, empty if nothing has been written there yet.
    Any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def live_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of the table at ``path`` that have not been taken out of it."""
    return stored_rows(spark, path, schema).join(stored_rows(spark, f"{path}.removed", _REMOVED), "id", "left_anti").select(
        *schema.names)


def take_out(rows: DataFrame, path: str) -> None:
    """Take the rows with these ids out of the table at ``path``.  Their ids are listed beside it, and
    ``live_rows`` leaves them out; no stored file changes, so readers and appends go on undisturbed.
    Doing it again changes nothing."""
    append_missing(rows.select(F.col("id").cast("long")).distinct(), f"{path}.removed", ["id"])


def on_days(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``table`` that have no booking_date or one that ``rows`` have, so that only those folders
    are read.  Bookings reach some months ahead, so the list of dates is short however many rows there are."""
    days = [r[0] for r in rows.select("booking_date").where("booking_date IS NOT NULL").distinct().collect()]
    return table.where(F.col("booking_date").isNull() | F.col("booking_date").isin(days))


def highest_id(spark: SparkSession, path: str, schema: T.StructType) -> int:
    """The highest id that the table at ``path`` has given out.  The table itself is
    asked only if it has no mark yet."""
    top = stored_rows(spark, f"{path}.ids", _MARK).agg(F.max("top")).first()[0]
    if top is None:
        top = stored_rows(spark, path, schema).agg(F.max("id")).first()[0] or 0
        mark_ids(spark, path, top)
    return top


def mark_ids(spark: SparkSession, path: str, top: int | None) -> None:
    """Note that the table at ``path`` has given out ids up to ``top``."""
    if top is not None:
        spark.createDataFrame([(top,)], _MARK).coalesce(1).write.mode("append").parquet(f"{path}.ids")


def fixed_batch(spark: SparkSession, folder: str, make: Callable[[], DataFrame], table: str | None = None,
                new_id: str = "id") -> DataFrame:
    """The rows of a batch: those of the first run that finished writing
    them to ``folder``, or ``make()`` if none has.  Their ids in the column ``new_id`` are
    marked as given out by the table at the path ``table``."""
    marks = f"{folder}/finished"
    schema = T.StructType([T.StructField("attempt", T.StringType())])
    done = stored_rows(spark, marks, schema).agg(F.min("attempt")).first()[0]
    if done is None:
        done = uuid.uuid4().hex
        make().write.parquet(f"{folder}/{done}")
        if table:
            mark_ids(spark, table, spark.read.parquet(f"{folder}/{done}").agg(F.max(new_id)).first()[0])
        spark.createDataFrame([(done,)], schema).coalesce(1).write.mode("append").parquet(marks)
    return spark.read.parquet(f"{folder}/{done}")


def append_missing(rows: DataFrame, path: str, key: list[str], by_date: bool = False, lowest: int | None = None) -> int | None:
    """Append those of ``rows`` whose ``key`` the table at ``path`` lacks.  The last key is an id: stored rows
    below the lowest new one are skipped by the files' statistics.  With ``by_date`` the table has a
    folder for each booking_date: only those of ``rows`` are read, and rows are arranged by date so
    that a date gets few files.  Returns the lowest id of ``rows``; who knows it from an append of the same
    rows to another table gives it as ``lowest``, and ``rows`` are not read for it again."""
    spark = rows.sparkSession
    if by_date:
        # One pass finds the dates and the lowest id.
        schema = T.StructType([rows.schema["booking_date"], rows.schema[key[-1]]])
        first = rows.groupBy("booking_date").agg(F.min(key[-1])).collect()
        lowest = min((r[1] for r in first if r[1] is not None), default=None)
        have = on_days(stored_rows(spark, path, rows.schema), spark.createDataFrame(first, schema))
    else:
        lowest = rows.agg(F.min(key[-1])).first()[0] if lowest is None else lowest
        have = stored_rows(spark, path, rows.schema)
    have = have.where(F.col(key[-1]) >= F.lit(lowest)).select(*key)
    fresh = rows.join(have, key, "left_anti").select(*rows.columns)
    if by_date:
        # Unlike ranges this needs no look at the rows beforehand; a date with very many rows is still split.
        fresh.hint("rebalance", F.col("booking_date")).write.mode("append").partitionBy("booking_date").parquet(path)
    else:
        fresh.write.mode("append").parquet(path)
    return lowest
