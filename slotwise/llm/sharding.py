"""Shards by weighted rendezvous hashing.

Each record draws a number for every shard from its key and the shard's number; the
highest draw wins.  The draws for other shards don't change when one is added, so
the new shard only takes records to itself, and a shard that goes leaves the others'
records in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.texts import column
from slotwise.operators.ordering import with_positions


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The number, from 0, of a key's shard; a shard of twice the weight gets
    twice the keys.  Null keys share a shard."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above zero")
    draws = []
    for shard, weight in enumerate(weights):
        # 53 bits of the hash as a number between 0 and 1, both excluded.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        draws.append(F.struct((F.lit(float(weight)) / -F.log(uniform)).alias("draw"), F.lit(shard).alias("shard")))
    return F.greatest(*draws)["shard"] if len(draws) > 1 else F.lit(0)


def assign_shards(records: DataFrame, key: str, keep: list[str], weights: Sequence[float],
                  grown: Sequence[float] | None = None) -> DataFrame:
    """The columns ``keep`` of every record, its ``shard``, its ``slot`` there
    (from 0 without gaps, in key order) and ``grown_shard``, its shard under
    the weights ``grown`` (null without them).

    Slots come from counts over ranges of (shard, key), so no task holds a shard.
    Repeated keys share a shard and get a slot each.  Kept columns named like a result give way to it.
    """
    results = ["shard", "slot", "grown_shard"]
    keep = [c for c in keep if c not in results]
    rows = records.select(*[column(c).alias(f"_keep{i}") for i, c in enumerate(keep)], column(key).alias("_key"),
                          rendezvous_shard(column(key), weights).alias("shard"),
                          (rendezvous_shard(column(key), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"))
    placed = with_positions(rows, [F.col("shard"), F.col("_key")], "_position")
    first = placed.groupBy("shard").agg(F.min("_position").alias("_first"))  # one row for each shard
    return (placed.join(F.broadcast(first), "shard")
            .select(*[F.col(f"_keep{i}").alias(c) for i, c in enumerate(keep)], "shard",
                    (F.col("_position") - F.col("_first")).alias("slot"), "grown_shard"))


def write_shards(records: DataFrame, path: str, key: str, weights: Sequence[float], files: int = 8) -> None:
    """Write whole records with one folder for each shard (column ``shard``),
    in up to ``files`` files each, so that no task writes a shard alone."""
    shard = rendezvous_shard(column(key), weights)
    (records.withColumn("shard", shard)
     .repartition(len(weights) * files, "shard", F.pmod(F.xxhash64(column(key), F.lit("file")), F.lit(files)))
     .write.partitionBy("shard").parquet(path))
