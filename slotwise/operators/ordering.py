"""Global positions in a total order without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task.  Here the
rows are range-partitioned on the order, each partition is sorted, and a
partition's first position is the number of rows in the partitions before
it: a small table of one count per partition.  The sorted rows are
checkpointed to the session's checkpoint folder once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def with_positions(df: DataFrame, order: list[Column], name: str, parts: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) so that the
    positions are repeatable.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled from the input, whose row order after a
    # shuffle is not repeatable; the tagged rows are checkpointed so that
    # the counts and the positions come from one and the same layout.
    tagged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    # One row per partition: a bounded broadcast.
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_mono")
                        - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS))
            .drop("_part", "_mono", "_offset"))
