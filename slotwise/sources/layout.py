"""Booking table layout: creation, schema conformance and appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise import schemas
from slotwise.functions.text import collapse_ws
from slotwise.operators.ordering import with_positions
from slotwise.sources.appends import append_missing, fixed_batch, highest_id


def create_booking_tables(spark: SparkSession, location: str, database: str = "default") -> DataFrame:
    """Create room_bookings and resource_bookings under ``location`` when
    absent, partitioned by booking_date; a rerun keeps their rows.  Returns
    one row per column: table_name, column_name, data_type, is_partition."""
    rows = []
    for name, schema in (("room_bookings", schemas.ROOM_BOOKINGS),
                         ("resource_bookings", schemas.RESOURCE_BOOKINGS)):
        cols = [f for f in schema.fields if f.name != "booking_date"]
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in cols)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({ddl}, `booking_date` DATE) "
                  f"USING parquet PARTITIONED BY (booking_date) LOCATION '{location}/{name}'")
        for f in schema.fields:
            rows.append((name, f.name, f.dataType.simpleString().lower(), f.name == "booking_date"))
    out_schema = T.StructType([
        T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()), T.StructField("is_partition", T.BooleanType())])
    return spark.createDataFrame(rows, out_schema)


def described_columns(spark: SparkSession, database: str, name: str) -> DataFrame:
    """The catalog's view of a table's columns, for checking a created table."""
    cols = spark.catalog.listColumns(f"{database}.{name}")
    return spark.createDataFrame(
        [(name, c.name, c.dataType.lower(), bool(c.isPartition)) for c in cols],
        "table_name string, column_name string, data_type string, is_partition boolean")


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """All declared columns in declared order; absent ones as typed nulls."""
    present = set(df.columns)
    return df.select(*[(F.col(f.name).cast(f.dataType) if f.name in present
                        else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields])


def read_conformed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet stored under an older layout with the declared schema;
    columns the files lack come back as nulls."""
    return spark.read.schema(schema).parquet(path)


def new_room_bookings(new: DataFrame, top: int, created_at) -> DataFrame:
    """Stored-shape rows for new room bookings with fresh ids.

    ``new`` holds request_id, submitted_at and the request fields.  Ids are
    greater than ``top`` and, within a date, follow (submitted_at, request_id)."""
    ranked = with_positions(new, [F.col("booking_date").asc_nulls_first(), F.col("submitted_at"),
                                  F.col("request_id")], "_pos")
    return ranked.select(
        "request_id", (F.lit(top) + F.col("_pos") + 1).alias("id"), "booking_date", "start_time",
        "end_time", "conference_type", "person_name", "company_name", "affiliation", "email",
        F.coalesce(collapse_ws(F.col("booking_description")), F.lit("")).alias("booking_description"),
        created_at.alias("created_at"))


def append_partitioned(rows: DataFrame, path: str, schema: T.StructType) -> int | None:
    """Append rows to a table folder partitioned by booking_date; ids that the
    table holds already are left out, so running it again completes it.  Returns the lowest id of ``rows``."""
    return append_missing(rows.select(*[f.name for f in schema.fields]), path, ["id"], by_date=True)


def append_room_bookings(new: DataFrame, path: str, created_at, batch: str) -> DataFrame:
    """Store new room bookings in the table at ``path``; returns request_id
    and id.  A batch that is run again keeps its ids and adds only what is missing."""
    spark = new.sparkSession
    rows = fixed_batch(spark, f"{path}.batches/{batch}", lambda: new_room_bookings(
        new, highest_id(spark, path, schemas.ROOM_BOOKINGS), created_at), table=path)
    append_partitioned(rows, path, schemas.ROOM_BOOKINGS)
    return rows.select("request_id", "id")


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])
