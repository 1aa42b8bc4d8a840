"""Confirmations are sent once, and failed ones stay queued."""

import pytest
from pyspark.sql import functions as F

from slotwise.operators.delivery import deliver, delivery_states


def test_delivery_in_runs(spark, scratch):
    # Made-up addresses; a run only gets through to those it names.
    rows = [("rooms", 1, "a@x.test"), ("rooms", 2, None), ("resources", 1, "b@x.test")]
    queue = spark.createDataFrame(rows, "scope string, booking_id long, to_email string")
    tried = []

    def mail(*open_to):
        def send(due):
            tried.append(sorted((r["scope"], r["booking_id"]) for r in due.collect()))
            return due.withColumn("delivered", F.col("to_email").isin(*open_to))
        return send

    deliver(spark, scratch, 1, mail("a@x.test"), queue)
    later = spark.createDataFrame([("rooms", 3, "c@x.test")], queue.schema)
    for _ in range(2):      # the second time, the finished run is only read
        deliver(spark, scratch, 2, mail("b@x.test"), later)
    deliver(spark, scratch, 3, mail("a@x.test", "c@x.test"))
    assert tried == [[("resources", 1), ("rooms", 1), ("rooms", 2)], [("resources", 1), ("rooms", 2), ("rooms", 3)],
                     [("rooms", 2), ("rooms", 3)]]
    states = {(r["scope"], r["booking_id"]): (r["state"], r["tries"], r["sent_run"])
              for r in delivery_states(spark, scratch, 3).collect()}
    assert states == {("rooms", 1): ("sent", 1, 1), ("rooms", 2): ("queued", 3, None),
                      ("resources", 1): ("sent", 2, 2), ("rooms", 3): ("sent", 2, 3)}


def test_a_run_that_broke_off_changes_nothing(spark, scratch):
    queue = spark.createDataFrame([("rooms", 1)], "scope string, booking_id long")

    def broken(due):
        raise OSError("made up for the test")

    with pytest.raises(OSError):
        deliver(spark, scratch, 1, broken, queue)
    with pytest.raises(ValueError):
        delivery_states(spark, scratch, 1)
    deliver(spark, scratch, 1, lambda due: due.withColumn("delivered", F.lit(True)), queue)
    assert [r["tries"] for r in delivery_states(spark, scratch, 1).collect()] == [1]
