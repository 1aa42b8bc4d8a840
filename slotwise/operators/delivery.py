"""Sending queued confirmations in runs.

Each run takes what is still queued, tries every confirmation once and stores the outcome: which are
sent, and which stay queued for the next run.  Only queued ones are read and written again, so a
run's work follows what is open, not all that was ever sent.  An outcome counts once it is
stored whole; running a finished run again returns it and sends nothing.  Bookings are
never touched.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.sources.appends import fixed_batch

SENT, QUEUED = "sent", "queued"


def deliver(spark: SparkSession, path: str, run: int, send: Callable[[DataFrame], DataFrame],
            new: DataFrame | None = None) -> DataFrame:
    """Delivery run number ``run`` (from 1) of the outbox kept at ``path``.

    ``new`` holds the confirmations queued since the run before, keyed by scope and booking_id.  ``send`` gets
    those to try and returns them with a boolean column ``delivered``; null counts as failed.  It is called
    once for a run that finishes, but Spark may repeat a task: the mail service must drop
    messages whose key it has seen.  Returns the run's confirmations with ``state``, ``tries`` and
    ``sent_run``."""
    def tried() -> DataFrame:
        due = []
        if run > 1:
            due.append(_outcome(spark, path, run - 1).where(F.col("state") == QUEUED))
        if new is not None:
            due.append(new.withColumns({"state": F.lit(QUEUED), "tries": F.lit(0), "sent_run": F.lit(None).cast("int")}))
        done = F.coalesce("delivered", F.lit(False))
        return (send(reduce(DataFrame.unionByName, due))
                .withColumns({"state": F.when(done, SENT).otherwise(QUEUED), "tries": F.col("tries") + 1,
                              "sent_run": F.when(done, run)})
                .drop("delivered"))

    if run == 1 and new is None:
        raise ValueError("the first run needs confirmations")
    return fixed_batch(spark, f"{path}/run{run}", tried)


def _outcome(spark: SparkSession, path: str, run: int) -> DataFrame:
    def missing() -> DataFrame:
        raise ValueError(f"delivery run {run} has not finished")

    return fixed_batch(spark, f"{path}/run{run}", missing)


def delivery_states(spark: SparkSession, path: str, last: int) -> DataFrame:
    """Every confirmation as run ``last`` has left it."""
    runs = [_outcome(spark, path, run) for run in range(1, last + 1)]
    return reduce(DataFrame.unionByName, [r.where(F.col("state") == SENT) for r in runs[:-1]] + runs[-1:])
