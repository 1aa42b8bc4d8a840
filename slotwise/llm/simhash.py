"""Near duplicates by SimHash fingerprints and a Gray-order index.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it.  Fingerprints that differ in few bits are linked,
and linked documents form groups.

Finding the links takes three steps, none of which compares all pairs:

1. Equal fingerprints are reduced to one.
2. The 64 bits are cut into segments.  Two fingerprints that differ in at most
   k bits agree on all segments but k, so each fingerprint is sent to one
   bucket for every choice of k segments to leave out.  Buckets above a size
   are dealt again with more segments, down to buckets that can hold no more
   than a few thousand different fingerprints.  No link is lost on the way.
3. Within a bucket, fingerprints are sorted by their rank in the Gray code, so
   that neighbours differ in few bits.  Upper nodes hold the bits that all
   fingerprints below share; two nodes whose shared bits already differ too
   often are dropped together with everything below them, and so are nodes
   that are already linked.

A bucket returns a spanning forest of its links, not the links themselves:
a thousand near copies give a thousand edges, not half a million.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwise.llm.texts import column, map_texts
from slotwise.operators.components import component_roots
from slotwise.session import checkpoint_dir, scratch_path

HASH_SEED = 42
FAN = 16                 # fingerprints or nodes below an index node
BUCKET = 20_000          # buckets above this size are dealt again
PAIRS_AT_ONCE = 4_096    # node pairs opened together; bounds a task's memory


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number.

    Words are split at ASCII white space, A-Z in lower case.  A text of fewer
    words is one shingle; null and blank texts have fingerprint zero.
    """
    found = text.lower().split() if text else []
    if not found:
        return 0
    joined = b" ".join(found)
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes)[:max(1, len(found) - shingle + 1)]
    ends = ends[min(shingle, len(found)) - 1:]
    total = len(starts)
    spans = zip(starts.tolist(), ends.tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), ">u8", total)
    ones = np.zeros(64, np.int64)
    for at in range(0, total, 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _merge(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put the ends of every link (a, b) under one root, the smallest."""
    while True:
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(roots, np.maximum(ra, rb), np.minimum(ra, rb))
        while (higher := roots[roots]).tobytes() != roots.tobytes():
            roots[:] = higher


def linked_roots(buckets: np.ndarray, codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For codes sorted by bucket and Gray rank: the position of the first code
    that links of at most ``max_bits`` bits within buckets lead to."""
    n = len(codes)
    roots = np.arange(n)
    for step in range(1, 4):  # near copies are mostly neighbours in Gray order
        a = np.arange(n - step) if n > step else np.arange(0)
        b = a + step
        near = (buckets[a] == buckets[b]) & (np.bitwise_count(codes[a] ^ codes[b]) <= max_bits)
        _merge(roots, a[near], b[near])
    # Levels of the index, from the codes up: shared bits, their mask, buckets.
    full = np.full(n, ~np.uint64(0))
    levels = [(codes, full, buckets, buckets)]
    while len(levels[-1][0]) > 1:
        bits, mask, low, high = levels[-1]
        cut = np.arange(0, len(bits), FAN)
        ones = np.bitwise_and.reduceat(bits & mask, cut)
        some = np.bitwise_or.reduceat(bits | ~mask, cut)
        levels.append((ones, ~(ones ^ some), np.minimum.reduceat(low, cut), np.maximum.reduceat(high, cut)))
    top = len(levels) - 1
    open_pairs = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))] if top else []
    i, j = np.divmod(np.arange(FAN * FAN), FAN)
    while open_pairs:
        level, a, b = open_pairs.pop()
        if len(a) > PAIRS_AT_ONCE:
            open_pairs.append((level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:]))
            a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
        below = level - 1
        bits, mask, low, high = levels[below]
        a, b = (a[:, None] * FAN + i).ravel(), (b[:, None] * FAN + j).ravel()
        fits = (a < b if below == 0 else a <= b) & (b < len(bits))
        a, b = a[fits], b[fits]
        fits = (low[a] <= high[b]) & (low[b] <= high[a])
        a, b = a[fits], b[fits]
        fits = np.bitwise_count((bits[a] ^ bits[b]) & mask[a] & mask[b]) <= max_bits
        a, b = a[fits], b[fits]
        if below == 0:
            _merge(roots, a, b)
            continue
        if len(a) > FAN:  # leave out pairs whose codes are all linked already
            cut = np.arange(0, n, FAN ** below)
            least, most = np.minimum.reduceat(roots, cut), np.maximum.reduceat(roots, cut)
            fits = (least[a] != most[b]) | (least[b] != most[a])
            a, b = a[fits], b[fits]
        if len(a):
            open_pairs.append((below, a, b))
    return roots


def _forest(max_bits: int):
    """Task code: rows (bucket, code) sorted by bucket to edges (code, root)."""

    def edges(buckets: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        codes = codes.view(np.uint64)
        order = np.lexsort((gray_rank(codes), buckets))
        buckets, codes = buckets[order], codes[order]
        roots = linked_roots(buckets, codes, max_bits)
        hung = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.RecordBatch.from_arrays(
            [pa.array(codes[hung].view(np.int64)), pa.array(codes[roots[hung]].view(np.int64))],
            names=["code", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_b, held_c = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            b = np.concatenate([held_b, batch.column(0).to_numpy(zero_copy_only=False)])
            c = np.concatenate([held_c, batch.column(1).to_numpy(zero_copy_only=False)])
            whole = int(np.searchsorted(b, b[-1])) if len(b) else 0  # the last bucket may go on
            held_b, held_c = b[whole:], c[whole:]
            if whole:
                yield edges(b[:whole], c[:whole])
        if len(held_b):
            yield edges(held_b, held_c)

    return run


def _masks(segments: int, max_bits: int) -> list[int]:
    """Bit masks of all choices of ``segments - max_bits`` segments, as signed
    numbers: codes within ``max_bits`` bits agree under one of them at least."""
    cuts = [64 * s // segments for s in range(segments + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, segments - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(codes: DataFrame, max_bits: int, bucket: int = BUCKET) -> DataFrame:
    """Edges (code, root) that connect the same codes as all links of at most
    ``max_bits`` differing bits do.  ``codes``: one column of different codes."""
    codes = codes.toDF("code")
    found = None
    tiers = [max_bits + 1, max_bits + 3, max_bits + 6, max_bits + 13]
    for tier in tiers:
        masks = _masks(tier, max_bits)
        keyed = codes.select("code", F.posexplode(F.array(*[F.lit(m) for m in masks])).alias("_no", "_mask"))
        # A hash names the bucket.  Should two buckets share one, more codes
        # are compared and no link is lost.
        keyed = keyed.select(F.xxhash64("_no", F.col("code").bitwiseAND(F.col("_mask"))).alias("bucket"), "code")
        dense = None
        if tier != tiers[-1]:
            dense = (keyed.groupBy("bucket").count().where(F.col("count") > bucket)
                     .select("bucket").checkpoint())
            if dense.isEmpty():
                dense = None
        sparse = keyed if dense is None else keyed.join(dense, "bucket", "left_anti")
        forest = (sparse.repartition("bucket").sortWithinPartitions("bucket").select("bucket", "code")
                  .mapInArrow(_forest(max_bits), "code long, root long"))
        found = forest if found is None else found.unionByName(forest)
        if dense is None:
            break
        codes = keyed.join(dense, "bucket", "left_semi").select("code").distinct().checkpoint()
    return found


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """``id``, ``code`` (the fingerprint) and ``component``, the smallest id of
    the documents that links lead to, for every row of ``docs``.

    Null, empty and blank texts have fingerprint zero and are linked like any
    other.  Repeated rows come out repeated.  A null id takes part through its
    text but names no component while another id is there.  Other columns of
    ``docs`` are not read; an empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    read = docs.select(column(id).alias("id"), column(text).alias("text"))
    prints = map_texts(
        read, "text", ["id"], "code long",
        lambda texts: [pa.array([fingerprint(t, shingle) for t in texts], pa.int64())]).checkpoint()
    firsts = prints.groupBy("code").agg(F.min("id").alias("first")).checkpoint()
    stars = component_roots(links(firsts.select("code"), max_bits)).withColumnRenamed("node", "code")
    rooted = (firsts.join(stars, "code", "left")
              .select("code", "first", F.coalesce("root", "code").alias("root")))
    # Only components of several codes need the smallest id brought together.
    several = stars.select("root").distinct()
    lowest = (rooted.join(several, "root", "left_semi").groupBy("root").agg(F.min("first").alias("lowest")))
    named = (rooted.join(lowest, "root", "left")
             .select("code", F.coalesce("lowest", "first").alias("component")))
    return prints.join(named, "code").select("id", "code", "component")


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3,
                         max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the
    smallest id.  Repeated ids, and rows without an id, are told apart by a number that each
    row gets; a row without an id stays only if its group has no other.  All columns are kept as they are.

    The numbered rows go to the shared checkpoint folder, so that a row keeps its number."""
    plain = [f"_doc{i}" for i in range(len(docs.columns))]
    own_id, own_text = (plain[docs.columns.index(c)] for c in (id, text))
    path = scratch_path(docs.sparkSession, "rows")
    docs.toDF(*plain).withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    key = F.struct(F.col(own_id).isNull().alias("unnamed"), F.col(own_id).alias("id"), F.col("_row").alias("row"))
    groups = near_duplicates(rows.select(key.alias("key"), own_text), "key", own_text, shingle, max_bits)
    later = groups.where("id != component").select(F.col("id.row").alias("_later"))
    return rows.join(later, F.col("_row") == F.col("_later"), "left_anti").select(*plain).toDF(*docs.columns)
