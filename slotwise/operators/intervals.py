"""Interval join on equality keys plus time overlap.

Spark has no range join.  Each interval is copied into the fixed-width
time bins its closed span touches, the two sides are equi-joined on the keys
and the bin, and a pair is kept only in the bin holding the later of the two
span starts.  That point lies in both spans whenever two intervals overlap,
so each overlapping pair comes out exactly once, without a distinct.  Bins
also split a busy key (one room on one day) over many join keys, so no task
sees the whole key, and adaptive execution splits what is still skewed.  The copies are
merged by shuffle: Spark judges a side by the table it was read from, and would send
copies many times that size to every executor.

Overlap is ``a.start < b.end AND a.end > b.start`` on seconds: back-to-back
intervals do not overlap; zero-length and inverted intervals take part as
they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BIN_SECONDS = 3600


def _bin(c: Column, width: int) -> Column:
    return F.floor(c / F.lit(width))


def with_bins(df: DataFrame, start: str, end: str, bin_col: str, width: int = BIN_SECONDS) -> DataFrame:
    lo = F.least(F.col(start), F.col(end))
    hi = F.greatest(F.col(start), F.col(end))
    return df.withColumn(bin_col, F.explode(F.sequence(_bin(lo, width), _bin(hi, width))))


def overlaps(a_start: Column, a_end: Column, b_start: Column, b_end: Column) -> Column:
    return (a_start < b_end) & (a_end > b_start)


def interval_join(left: DataFrame, right: DataFrame, on: list[tuple[str, str]],
                  left_span: tuple[str, str], right_span: tuple[str, str],
                  width: int = BIN_SECONDS) -> DataFrame:
    """Pairs of rows equal on ``on`` whose intervals overlap.

    Column names of the two sides must be distinct.  Returns all columns of
    both sides.
    """
    ls, le = left_span
    rs, re_ = right_span
    lb = with_bins(left, ls, le, "_lbin", width)
    rb = with_bins(right, rs, re_, "_rbin", width)
    cond = [lb[a] == rb[b] for a, b in on] + [lb["_lbin"] == rb["_rbin"]]
    # The join passes the rows of ``right`` one after another, so pairs of one such row come out
    # together, and what they repeat of it takes hardly any room in a file.
    joined = rb.join(lb.hint("merge"), cond)
    meet = F.greatest(F.least(F.col(ls), F.col(le)), F.least(F.col(rs), F.col(re_)))
    return (joined
            .where(overlaps(F.col(ls), F.col(le), F.col(rs), F.col(re_)))
            .where(F.col("_lbin") == _bin(meet, width))
            .drop("_lbin", "_rbin"))


def overlapping(left: DataFrame, right: DataFrame, on: list[tuple[str, str]],
                left_span: tuple[str, str], right_span: tuple[str, str],
                width: int = BIN_SECONDS) -> DataFrame:
    """Rows of ``left`` that overlap some row of ``right`` equal on ``on``.  No
    pair is built; a row may come out once for each bin in which it meets one."""
    lb = with_bins(left, *left_span, "_lbin", width)
    rb = with_bins(right, *right_span, "_rbin", width)
    cond = [lb[a] == rb[b] for a, b in on] + [lb["_lbin"] == rb["_rbin"]]
    cond.append(overlaps(*[F.col(c) for c in (*left_span, *right_span)]))
    return lb.join(rb.hint("merge"), cond, "left_semi").drop("_lbin")


def covered_before(keys: list[str]) -> Column:
    """Latest end among the key's spans that start earlier.  A key is a name
    on a date, which has no more start times than a day has seconds."""
    return F.max("end_sec").over(Window.partitionBy(*keys).orderBy("start_sec")
                                 .rowsBetween(Window.unboundedPreceding, -1))


def busy_blocks(taken: DataFrame, keys: tuple[str, ...] = ("booking_date", "key")) -> DataFrame:
    """Spans of each key and date (``keys``, start_sec, end_sec), those that overlap or touch as
    one, from ``_from`` to ``_to``."""
    spans = (taken.groupBy(*keys, "start_sec").agg(F.max("end_sec").alias("end_sec"))
             .withColumn("_before", covered_before(list(keys))))
    apart = F.coalesce((F.col("start_sec") > F.col("_before")).cast("int"), F.lit(1))
    return (spans.withColumn("_block", F.sum(apart).over(Window.partitionBy(*keys).orderBy("start_sec")))
            .groupBy(*keys, "_block").agg(F.min("start_sec").alias("_from"), F.max("end_sec").alias("_to")).drop("_block"))


# Widths of the spans of time that form a tree: seconds, minutes, quarters of an hour, hours and
# quarters of a day.  Each divides the next.
WIDTHS = [1, 60, 900, 3600, 21600]


def spans_around(at: Column) -> Column:
    """The spans, one of each width, that hold a second of the day."""
    return F.array(*[F.lit(level * 100_000) + _bin(at, width).cast("int") for level, width in enumerate(WIDTHS)])


def spans_within(start: Column, end: Column) -> Column:
    """The fewest spans that make up the time from ``start`` to just before ``end``: for
    times on the quarter hour a handful, at most some 150."""
    def run(level: int, first: Column, stop: Column) -> Column:
        numbers = F.transform(F.sequence(first, stop - 1), lambda k: k + level * 100_000)
        return F.when(first < stop, numbers).otherwise(F.array().cast("array<int>"))

    parts = []
    for level, width in enumerate(WIDTHS):
        first, stop = F.ceil(start / width).cast("int"), _bin(end, width).cast("int")
        if level + 1 == len(WIDTHS):
            parts.append(run(level, first, stop))
            continue
        # Wider spans take the middle, if there is one.
        wider, ratio = WIDTHS[level + 1], WIDTHS[level + 1] // width
        inner, outer = F.ceil(start / wider).cast("int"), _bin(end, wider).cast("int")
        middle = inner < outer
        parts += [run(level, first, F.when(middle, inner * ratio).otherwise(stop)),
                  run(level, F.when(middle, outer * ratio).otherwise(stop), stop)]
    return F.concat(*parts)


def lowest_overlapping(left: DataFrame, right: DataFrame, on: list[tuple[str, str]], left_span: tuple[str, str],
                       right_span: tuple[str, str], left_id: str, right_id: str) -> DataFrame:
    """For each ``left_id`` that overlaps some row of ``right`` equal on ``on``: the lowest ``right_id``.
    Rows of ``left`` end after they start.

    An interval overlaps one that is under way when it starts, or one that starts within it.  For both
    cases the lowest id is kept at each node of a tree of time spans, and a row looks up a few nodes.
    No pair is built, however many intervals meet.  Rows of ``right`` that end as or before they start
    are in no such tree; of equal ones the lowest id is compared with each row that it meets."""
    (ls, le), (rs, re_) = left_span, right_span
    right_keys, left_keys = [b for _, b in on], [a for a, _ in on]

    def begins(spans: Column) -> Column:
        """The same nodes in the tree of starts."""
        return F.transform(spans, lambda n: -1 - n)

    forward = F.col(rs) < F.col(re_)
    nodes = F.concat(spans_within(F.col(rs), F.col(re_)), begins(spans_around(F.col(rs))))
    tree = (right.where(forward).select(*right_keys, right_id, F.explode(nodes).alias("_node"))
            .groupBy(*right_keys, "_node").agg(F.min(right_id).alias(right_id)))
    asked = F.concat(spans_around(F.col(ls)), begins(spans_within(F.col(ls), F.col(le))))
    lookups = left.select(left_id, *left_keys, F.explode(asked).alias("_asked"))
    met = lookups.join(tree.hint("merge"), [lookups[a] == tree[b] for a, b in on] + [lookups["_asked"] == tree["_node"]])
    backward = right.where(~forward).groupBy(*right_keys, rs, re_).agg(F.min(right_id).alias(right_id))
    other = interval_join(left.select(left_id, *left_keys, ls, le), backward, on, left_span, right_span)
    return (met.select(left_id, right_id).unionByName(other.select(left_id, right_id))
            .groupBy(left_id).agg(F.min(right_id).alias(right_id)))


# Keys of a resource clash join.  A set's own tokens meet the other side's
# tokens; an empty request meets every booking through ALL; a non-empty
# request meets empty bookings through EMPTY.  Real tokens are never empty
# text, so the marker keys use kind codes with an empty token.
TOKEN, ALL, EMPTY = 0, 1, 2


def probe_keys(tokens: str) -> Column:
    """Keys of the probing side (requests, or the first of two bookings)."""
    own = F.transform(F.col(tokens), lambda t: F.struct(F.lit(TOKEN).alias("kind"), t.alias("token")))
    return F.concat(own, F.array(F.struct(day_kind(tokens).alias("kind"), F.lit("").alias("token"))))


def day_kind(tokens: str) -> Column:
    """The marker by which a request meets bookings whatever their resources: there is one set of them for each date."""
    return F.when(F.size(tokens) == 0, F.lit(ALL)).otherwise(F.lit(EMPTY))


def build_keys(tokens: str) -> Column:
    """Keys of the probed side: its tokens, ALL for every row, and EMPTY
    for an empty set."""
    own = F.transform(F.col(tokens), lambda t: F.struct(F.lit(TOKEN).alias("kind"), t.alias("token")))
    every = F.array(F.struct(F.lit(ALL).alias("kind"), F.lit("").alias("token")))
    empty = F.when(F.size(tokens) == 0,
                   F.array(F.struct(F.lit(EMPTY).alias("kind"), F.lit("").alias("token"))))
    return F.concat(own, every, F.coalesce(empty, F.array().cast("array<struct<kind:int,token:string>>")))


def token_set_join(left: DataFrame, right: DataFrame, on: list[tuple[str, str]],
                   left_tokens: str, right_tokens: str, left_span: tuple[str, str],
                   right_span: tuple[str, str], width: int = BIN_SECONDS) -> DataFrame:
    """Overlapping pairs whose token sets share a token or of which one is
    empty, in one equi-join; adds ``wildcard`` (a set was empty).  A pair
    sharing several tokens is kept at its smallest shared token only."""
    lk = left.withColumn("_lkey", F.explode(probe_keys(left_tokens)))
    rk = right.withColumn("_rkey", F.explode(build_keys(right_tokens)))
    lk = lk.withColumn("_lkind", F.col("_lkey.kind")).withColumn("_ltok", F.col("_lkey.token")).drop("_lkey")
    rk = rk.withColumn("_rkind", F.col("_rkey.kind")).withColumn("_rtok", F.col("_rkey.token")).drop("_rkey")
    pairs = interval_join(lk, rk, on + [("_lkind", "_rkind"), ("_ltok", "_rtok")], left_span, right_span, width)
    first_shared = F.array_min(F.array_intersect(F.col(left_tokens), F.col(right_tokens)))
    return (pairs.where((F.col("_lkind") != TOKEN) | (F.col("_ltok") == first_shared))
            .withColumn("wildcard", F.col("_lkind") != TOKEN)
            .drop("_lkind", "_ltok", "_rkind", "_rtok"))
