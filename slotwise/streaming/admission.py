"""Deciding booking requests as they arrive on a stream.

The request table is read as a file stream with its declared schema.  ``foreachBatch`` decides
each micro-batch in id order against the booking table, which holds what earlier batches have
accepted, and adds the bookings it accepts to that same table.

A batch's decisions are fixed in a folder named for the batch before anything is stored.  Then
the booking table, the decisions and the outbox get the rows that they lack.  So a batch that
broke off is completed when the stream resumes, and replaying a finished one changes nothing.
Bookings and decisions lie in a folder for each date, and a batch reads only the dates it
asks for, however long the stream has run; an id decided before is ignored when it is delivered again.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise import schemas
from slotwise.operators import admission as ad
from slotwise.operators import messages as ms
from slotwise.policy import Policy
from slotwise.session import checkpoint_dir
from slotwise.sources.appends import append_missing, fixed_batch, highest_id, live_rows, on_days, stored_rows
from slotwise.sources.layout import append_partitioned

DECISIONS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()), T.StructField("booking_id", T.LongType()),
    T.StructField("booking_date", T.DateType()),
])
OUTBOX = T.StructType([
    T.StructField("scope", T.StringType()), T.StructField("request_id", T.LongType()),
    T.StructField("booking_id", T.LongType()), T.StructField("to_email", T.StringType()),
    T.StructField("recipients", T.ArrayType(T.StringType())),
    T.StructField("cc", T.StringType()), T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
])


class StreamAdmission:
    """Decides one stream of requests; see the module docstring.  ``bookings_path`` is the booking
    table (a folder for each booking_date), ``state`` a folder of the stream's own."""

    def __init__(self, policy: Policy, bookings_path: str, catalog: DataFrame, notify: DataFrame, state: str):
        self.policy = policy
        self.bookings_path = bookings_path
        self.catalog = catalog
        self.notify = notify
        self.state = state
        self.booking_schema = schemas.TABLES["room_bookings" if policy.scope == "rooms" else "resource_bookings"]
        self.decisions_path = os.path.join(state, "decisions")
        self.outbox_path = os.path.join(state, "outbox")

    def _decide(self, batch: DataFrame) -> DataFrame:
        spark = batch.sparkSession
        checkpoint_dir(spark)
        # A batch comes from its files with all columns, whatever is asked of it: its dates are looked up once.
        days = batch.select("booking_date").distinct().checkpoint()
        seen = on_days(stored_rows(spark, self.decisions_path, DECISIONS), days).select("id")
        stored = on_days(live_rows(spark, self.bookings_path, self.booking_schema), days)
        return ad.admit(batch.join(seen, "id", "left_anti"), stored, self.catalog, self.policy, order=ad.id_order,
                        top=highest_id(spark, self.bookings_path, self.booking_schema))

    def decide_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        admitted = fixed_batch(spark, f"{self.state}/batches/{batch_id}", lambda: self._decide(batch),
                               table=self.bookings_path, new_id="booking_id")
        accepted = ad.accepted_bookings(admitted, self.policy, F.col("id").alias("request_id"))
        lowest = append_partitioned(accepted, self.bookings_path, self.booking_schema)
        # Every accepted booking has a creation time, so all are queued.
        out = ms.outbox(accepted, self.notify, self.policy.scope, dt.datetime(1970, 1, 1), body=True, more=("request_id",))
        out = (out.withColumn("recipients", F.array_compact("recipients"))
               .withColumn("cc", F.coalesce("cc", F.lit(""))).select(*OUTBOX.names))
        append_missing(out, self.outbox_path, ["scope", "booking_id"], lowest=lowest)
        # Last, as they tell later batches that a request is done with.
        append_missing(admitted.select(*DECISIONS.names), self.decisions_path, ["id"], by_date=True)

    def decisions(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(DECISIONS).parquet(self.decisions_path).select("id", "accepted", "reason", "booking_id")

    def outbox(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(OUTBOX).parquet(self.outbox_path)

    def stored_bookings(self, spark: SparkSession) -> DataFrame:
        """What the stream has added to the booking table, read from there, with each row's ``request_id``."""
        made = self.decisions(spark).where("accepted").select(F.col("id").alias("request_id"), F.col("booking_id").alias("id"))
        # Ids only grow: files of bookings from before the stream are skipped by their statistics.
        lowest = made.agg(F.min("id")).first()[0]
        table = spark.read.schema(self.booking_schema).parquet(self.bookings_path).where(F.col("id") >= F.lit(lowest))
        return table.join(made, "id").select("request_id", *self.booking_schema.names)


def run(spark: SparkSession, requests_dir: str, file_glob: str, request_schema: T.StructType,
        admission: StreamAdmission, checkpoint: str, max_files_per_trigger: int | None = None,
        ) -> None:
    """Drain the request files of ``requests_dir`` matching ``file_glob``
    that are available now, batch by batch, then stop.  Progress is kept in
    ``checkpoint``; a rerun resumes after the last committed batch."""
    reader = spark.readStream.schema(request_schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(requests_dir)
    query = (stream.writeStream
             .foreachBatch(admission.decide_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
