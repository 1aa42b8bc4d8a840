"""Giving the time of cancelled bookings to requests that were refused for a clash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise import schemas
from slotwise.operators.admission import CONFLICT, accepted_in_order, booking_ids, store_admitted
from slotwise.policy import Policy
from slotwise.session import checkpoint_dir
from slotwise.sources.appends import fixed_batch, highest_id, live_rows, on_days


def promote_waiting(admitted: DataFrame, notify: DataFrame, policy: Policy, bookings_path: str, outbox_path: str,
                    batch: str) -> DataFrame:
    """Decide the requests again that ``admission.admit_batch`` refused for a clash, in their old order and
    without new validation, against the bookings that are left in the table at ``bookings_path``.

    Those that now fit are stored with new ids and their confirmations are queued.  Returns the waiting
    requests with ``accepted`` and ``booking_id``.  Running a batch again, by its name, returns the
    same decisions and stores what is missing."""
    spark = admitted.sparkSession
    checkpoint_dir(spark)
    schema = schemas.TABLES["room_bookings" if policy.scope == "rooms" else "resource_bookings"]

    def decided() -> DataFrame:
        waiting = admitted.where(F.col("reason") == CONFLICT).drop("booking_id")
        left = on_days(live_rows(spark, bookings_path, schema), waiting)
        ids = booking_ids(accepted_in_order(waiting, left, policy), highest_id(spark, bookings_path, schema))
        return waiting.join(ids, "id", "left").withColumn("accepted", F.col("booking_id").isNotNull())

    promoted = fixed_batch(spark, f"{bookings_path}.batches/{batch}", decided, table=bookings_path, new_id="booking_id")
    store_admitted(promoted, policy, bookings_path, outbox_path, notify)
    return promoted
