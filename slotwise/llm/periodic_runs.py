"""Periodic runs of words: stretches that say the same thing over and over.

A run is a stretch with smallest period ``q`` (words ``q`` apart are equal) that holds its
period at least twice and that no neighbouring word extends.  Runs are found by the
branching-tandem test on an enhanced suffix array of each text:

1. the suffix array, its inverse and the LCP table are built by doubling;
2. each LCP interval of depth ``q`` splits into children; a suffix ``i`` of the smaller child
   has a square beside it if suffix ``i + q`` or ``i - q`` lies in the other one.  Looking only
   at the smaller child bounds all steps by n log n, and no tree nodes are made;
3. such a square can't be rotated to the right.  Rotating it to the left as long as words match
   gives the whole run; squares of a multiple of the period fall into a run already found.

Texts are searched one by one where they lie: nothing is shuffled, and memory follows the
longest text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slotwise.llm.texts import map_texts

SHORTEST = 12            # words in the shortest run that counts
_STEP = 1 << 20          # suffixes that are tested at once

Run = tuple[int, int, int]   # start, length, period


def _suffix_table(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffix array of ``codes``, its inverse, and the length that each suffix shares
    with the one before it (0 for the first)."""
    n = len(codes)
    ranks = [codes.astype(np.int64)]
    while True:
        step = 1 << len(ranks) - 1
        following = np.zeros(n, np.int64)
        following[:n - step] = ranks[-1][step:] + 1
        pairs = ranks[-1] * (n + 1) + following
        order = np.argsort(pairs, kind="stable")
        pairs = pairs[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate(([0], np.cumsum(pairs[1:] != pairs[:-1])))
        if rank[order[-1]] == n - 1:
            break
        ranks.append(rank)
    shared = np.zeros(n, np.int64)
    before, after = order[:-1], order[1:]
    for level in range(len(ranks) - 1, -1, -1):
        a, b = before + shared[1:], after + shared[1:]
        inside = np.maximum(a, b) < n
        equal = inside & (ranks[level][np.where(inside, a, 0)] == ranks[level][np.where(inside, b, 0)])
        shared[1:] += equal.astype(np.int64) << level
    return order, rank, shared


def _branching_squares(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and periods of all squares whose next word breaks the period."""
    order, rank, shared = _suffix_table(codes)
    n = len(codes)
    # Entry k joins the suffixes from first[k] to k - 1 with those from k to last[k].
    first, last = np.zeros(n, np.int64), np.full(n, n - 1, np.int64)
    depths, open_at = shared.tolist(), [0]
    for k in range(1, n):
        while depths[open_at[-1]] >= depths[k] and len(open_at) > 1:
            last[open_at.pop()] = k - 1
        first[k] = open_at[-1]
        open_at.append(k)
    joins = np.flatnonzero(shared > 0)
    left, right = joins - first[joins], last[joins] - joins + 1
    smaller = np.minimum(left, right)
    begin = np.where(left <= right, first[joins], joins)
    other = np.where(left <= right, joins, first[joins])
    other_end = np.where(left <= right, last[joins], joins - 1)
    total = np.cumsum(smaller)
    at = 0
    while at < len(joins):
        done = total[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(total, done + _STEP)))
        count = smaller[at:upto]
        here = np.arange(total[upto - 1] - done) - np.repeat(total[at:upto] - count - done, count)
        suffix = order[np.repeat(begin[at:upto], count) + here]
        depth = np.repeat(shared[joins[at:upto]], count)
        low, high = np.repeat(other[at:upto], count), np.repeat(other_end[at:upto], count)
        for partner in (suffix + depth, suffix - depth):
            place = rank[np.clip(partner, 0, n - 1)]
            hit = (partner >= 0) & (partner < n) & (place >= low) & (place <= high)
            yield np.minimum(suffix, partner)[hit], depth[hit]
        at = upto


def _equal_before(codes: np.ndarray, start: int, period: int) -> int:
    """How many words before ``start`` equal the word one period later."""
    found, step = 0, 16
    while found < start:
        stop = start - found
        begin = max(0, stop - step)
        differ = np.flatnonzero(codes[begin:stop] != codes[begin + period:stop + period])
        if len(differ):
            return found + stop - begin - 1 - int(differ[-1])
        found += stop - begin
        step *= 4
    return found


def find_runs(words: list, shortest: int = SHORTEST) -> list[Run]:
    """All runs of at least ``shortest`` words, by start and period."""
    half = shortest // 2
    if len(words) < max(2, shortest):
        return []
    # A run of 2h words or more holds two equal stretches of h words.
    if half and len(set(zip(*(words[k:] for k in range(half))))) == len(words) - half + 1:
        return []
    known: dict = {}
    codes = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
    squares = [np.concatenate(part) for part in zip(*_branching_squares(codes))]
    if not squares:
        return []
    starts, periods = squares
    ends = starts + 2 * periods
    runs, end, reached = [], -1, 0
    for k in np.lexsort((periods, ends)).tolist():
        start, period = int(starts[k]), int(periods[k])
        if ends[k] != end:
            end, reached = int(ends[k]), int(ends[k])
        if start >= reached:
            continue      # a multiple of a period found before
        reached = start - _equal_before(codes, start, period)
        if end - reached >= shortest:
            runs.append((reached, end - reached, period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words that no run repeats, joined by spaces: of each run its first period stays,
    unless another run repeats that too."""
    if not runs:
        return b" ".join(words)
    depth = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        depth[start + period] += 1
        depth[start + length] -= 1
    return b" ".join([words[k] for k in np.flatnonzero(np.cumsum(depth[:-1]) == 0)])


def periodic_runs(docs: DataFrame, keep: list[str], text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """The columns ``keep`` of every row and

    - ``runs``: its runs of at least ``shortest`` words, as start (word number from 0),
      length and period, by start and period;
    - ``collapsed``: its words, joined by single spaces, without what runs repeat.

    Words are what ASCII white space parts, in the case they have.  A null or empty text has no runs and
    an empty ``collapsed``.  Very long texts are searched whole, repeated rows each for itself; an empty
    table gives an empty result.  A kept column with the name of an added one gives way to it.
    """
    made = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def compute(texts: list[bytes | None]) -> list[pa.Array]:
        found, left = [], []
        for doc in texts:
            words = (doc or b"").split()
            runs = find_runs(words, shortest)
            found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
            left.append(collapse(words, runs))
        return [pa.array(found, pa.list_(made)), pa.array(left, pa.binary()).cast(pa.string())]

    return map_texts(docs, text, keep, "runs array<struct<start: long, length: long, period: long>>, collapsed string",
                     compute)
