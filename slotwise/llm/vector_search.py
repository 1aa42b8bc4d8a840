"""Exact nearest neighbours by inner product, as a Voronoi join.

Vectors are dealt to the nearest of some pivots, whose number grows with the table.  From each
cell's radius, longest vector and closest members follow a highest score that a query can reach there
and a score that it reaches in any case, so a query is sent only to cells that may
hold one of its results.  Cells are cut into blocks of a fixed size; a crowded cell is many blocks.

A vector is sent to its block once, however many queries there are.  A task holds one block
and lets the queries sent to it stream past.  The best of each block meet in a last, small step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.texts import column
from slotwise.session import checkpoint_dir

PIVOTS = 64, 2_048       # fewest and most; between them the square root of the number of vectors
DATA_BLOCK = 16_384      # vectors in a block
ROWS_AT_ONCE = 256       # queries scored at once
EXACT = float(1 << 53)   # doubles are exact below


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of doubles; shorter vectors are filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors.to_pylist()):
        own = np.frombuffer(v, np.float64)
        row[:len(own)] = own
    return out


def _deal(pivots: np.ndarray):
    """Task code: each vector's cell and its distance from the cell's pivot."""
    own = (pivots ** 2).sum(axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                lists = batch.column(1)
                flat = lists.flatten().to_numpy(zero_copy_only=False)
                cuts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
                packed = pa.array([flat[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())
                v = _matrix(packed, pivots.shape[1])
                # Any cell is right for a vector, as long as its distance is exact.
                cell = (own - 2 * (v @ pivots.T)).argmin(axis=1)
                far, long = (np.sqrt((x ** 2).sum(axis=1)) for x in (v - pivots[cell], v))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(cell, pa.int32()), pa.array(far), pa.array(long), packed],
                    names=["id", "cell", "far", "long", "vector"])

    return run


def _route(pivots: np.ndarray, cells: dict[int, tuple[float, float, list[float]]], k: int):
    """Task code: each query once for every cell that may hold a result."""
    numbers = sorted(cells)
    radius = np.array([cells[c][0] for c in numbers])
    longest = np.array([cells[c][1] for c in numbers])
    near = [(i, d) for i, c in enumerate(numbers) for d in cells[c][2]]
    near_cell, near_far = np.array([i for i, _ in near]), np.array([d for _, d in near])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, ROWS_AT_ONCE) for b in batches for at in range(0, len(b), ROWS_AT_ONCE)):
            q = _matrix(batch.column(1), pivots.shape[1])
            size = np.sqrt((q ** 2).sum(axis=1))[:, None]
            middle = q @ pivots[numbers].T
            slack = 1e-9 * (1 + np.abs(middle).max(axis=1, initial=0)[:, None] + size * (radius.max() + longest.max()))
            most = np.minimum(middle + size * radius, size * longest) + slack
            sure = middle[:, near_cell] - size * near_far - slack
            # The vectors that are sure have different ids; one may be the query's own.
            floor = np.partition(sure, -(k + 1), axis=1)[:, -(k + 1)] if sure.shape[1] > k else np.full(len(q), -np.inf)
            row, cell = np.nonzero(~(most < floor[:, None]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                 pa.array(np.array(numbers, np.int32)[cell])], names=["query", "vector", "cell"])

    return run


def _best(q: np.ndarray, names: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int) -> pa.RecordBatch:
    """The k best vectors ``x`` for each of the queries ``q``; ``ids`` rise."""
    exact = np.abs(x).max(initial=0) * np.abs(q).max(initial=0) * max(1, x.shape[1]) < EXACT
    if exact:
        s = q @ x.T
    else:  # whole numbers of any size; scores beyond a long end at its limits
        big = q.astype(np.int64).astype(object) @ x.T.astype(np.int64).astype(object)
        s = np.clip(big, -(1 << 63) + 1, (1 << 63) - 1).astype(np.int64)
    other = names[:, None] != ids[None, :]
    # Ids rise along the row, so a stable sort keeps ties in their order.
    order = np.lexsort((-s if exact else ~s, ~other), axis=1)[:, :k]
    row, order = np.repeat(np.arange(len(q)), order.shape[1]), order.ravel()
    fits = other[row, order]
    row, order = row[fits], order[fits]
    return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (names[row], ids[order], s[row, order])],
                                      names=["query", "id", "score"])


def _search(k: int, width: int):
    """Task code: rows come by block, first its vectors by id, then the queries sent to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, block = None, [], None
        for batch in batches:
            place = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in range(3)])
            cuts = np.flatnonzero((place[:, 1:] != place[:, :-1]).any(axis=0)) + 1
            for first, end in zip([0, *cuts], [*cuts, len(batch)]):
                *here, asked = place[:, first].tolist() if len(batch) else (None, 0)
                if here != at:
                    at, held, block = here, [], None
                rows = batch.slice(first, end - first)
                ids, vectors = rows.column(3).to_numpy(), _matrix(rows.column(4), width)
                if not asked:
                    held.append((ids, vectors))
                    continue
                if block is None:
                    block = [np.concatenate(part) for part in zip(*held)]
                    held = []
                for n in range(0, len(ids), ROWS_AT_ONCE):
                    yield _best(vectors[n:n + ROWS_AT_ONCE], ids[n:n + ROWS_AT_ONCE], block[1], block[0], k)

    return run


def routed_rows(dealt: DataFrame, queries: DataFrame, sizes: DataFrame) -> DataFrame:
    """What is sent to each block of a cell: ``cell``, ``block``, ``asked``, ``id`` and ``vector``.  Each vector
    of ``dealt`` goes to one block, each of ``queries`` (query, vector, cell) to all of its cell's."""
    # One row for each pivot.
    blocks = F.broadcast(sizes.select("cell", F.ceil(F.col("n") / DATA_BLOCK).cast("int").alias("blocks")))
    data = dealt.join(blocks, "cell").select(
        "cell", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"), F.lit(False).alias("asked"), "id", "vector")
    return data.unionByName(queries.join(blocks, "cell").select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(True).alias("asked"),
        F.col("query").alias("id"), "vector"))


def top_inner_products(vectors: DataFrame, is_query, k: int = 10, id: str = "vec_id", vector: str = "embedding",
                       scale: float = 1024.0) -> DataFrame:
    """The ``k`` highest inner products of every query with the other rows:
    ``query``, ``rank`` from 1, ``id`` and ``score``, ties to the smaller id.

    Components x count as ``floor(scale * x)``, so scores are whole numbers.  Queries are
    the rows for which the condition ``is_query`` holds.  A query with fewer other rows
    has all of them.  Rows take no part if their id or vector is null or a component is null or not finite;
    of vectors of different lengths, the shorter is filled up with zeros.
    A row is the query's own if the ids are equal; of queries with one id one is asked.
    """
    checkpoint_dir(vectors.sparkSession)
    finite = F.forall(column(vector), lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    whole = (vectors.where(column(id).isNotNull() & column(vector).isNotNull() & finite)
             .select(column(id).cast("long").alias("id"),
                     F.transform(column(vector), lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"),
                     F.coalesce(is_query, F.lit(False)).alias("asked")))
    width, count = whole.agg(F.max(F.size("v")), F.count(F.lit(1))).first()
    result = "query long, rank int, id long, score long"
    if width is None:
        return vectors.sparkSession.createDataFrame([], result)
    chosen = whole.select("v", F.xxhash64("id").alias("_at"), "id").orderBy("_at", "id").limit(
        min(max(PIVOTS[0], int(count ** 0.5)), PIVOTS[1])).collect()
    pivots = np.unique(np.array([r["v"] + [0.0] * (width - len(r["v"])) for r in chosen]).reshape(len(chosen), width), axis=0)

    dealt = (whole.select("id", "v").mapInArrow(_deal(pivots), "id long, cell int, far double, long double, vector binary")
             .checkpoint())
    sizes = dealt.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.max("far").alias("far"),
                                      F.max("long").alias("long")).checkpoint()
    # All rows with a query's own id are left out of its results, so each id counts once, in one cell.
    ids = dealt.groupBy("id").agg(F.min(F.struct("far", "cell")).alias("row")).select("row.cell", "row.far")
    closest = (ids.select("cell", "far", F.row_number().over(Window.partitionBy("cell").orderBy("far")).alias("nth"))
               .where(F.col("nth") <= k + 1).groupBy("cell").agg(F.collect_list("far").alias("near")))
    # One row for each pivot.
    cells = {r["cell"]: r for r in sizes.join(closest, "cell", "left").collect()}
    bounds = {c: (r["far"], r["long"], r["near"] or []) for c, r in cells.items()}

    queries = (whole.where("asked").select(F.col("id").alias("_q")).distinct()
               .join(dealt, F.col("_q") == F.col("id")).groupBy("id").agg(F.min("vector").alias("vector")))
    routed = queries.mapInArrow(_route(pivots, bounds, k), "query long, vector binary, cell int")
    best = (routed_rows(dealt, routed, sizes).repartition("cell", "block").sortWithinPartitions("cell", "block", "asked", "id")
            .mapInArrow(_search(k, width), "query long, id long, score long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "rank", "id", "score")
