"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.session import checkpoint_dir


def _hang_on_smallest(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Edges (node, other) with every neighbour hung on the smallest node
    around ``node``; with ``only_larger`` just the neighbours above it."""
    least = (edges.groupBy("node").agg(F.min("other").alias("least"))
             .select(F.col("node").alias("_at"), F.least("node", "least").alias("least")))
    hung = edges.join(least, F.col("node") == F.col("_at"))
    if only_larger:
        return hung.where(F.col("other") > F.col("node")).select(
            F.col("other").alias("node"), F.col("least").alias("other"))
    own = least.select(F.col("_at").alias("node"), F.col("least").alias("other"))
    return (hung.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .unionByName(own).where("node != other"))


def component_roots(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every
    node that has an edge and isn't a root itself.

    ``edges`` has two columns of node numbers, in any direction.  Large and
    small stars alternate: each turn hangs neighbours on the smallest node in
    reach, until every component is one star.  The turns grow with the
    logarithm of the longest path; a node with very many neighbours is met by
    partial minima and by joins that adaptive execution can split.
    """
    checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    edges = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct().checkpoint())
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == seen or not state[0]:
            return edges.withColumnRenamed("other", "root")
        seen = state
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _hang_on_smallest(both, only_larger=True).where("node != other").distinct()
        down = large.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
        edges = _hang_on_smallest(down, only_larger=False).distinct().checkpoint()
