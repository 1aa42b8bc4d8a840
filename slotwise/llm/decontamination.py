"""Benchmark passages in training documents, by a positional inverted index.

The index is a stored table.  Each row is a segment of some documents: its different
words, and for each word the places where it stands (postings).  It can be kept and
asked again when a new benchmark comes out; the documents' texts are read once.

Every benchmark item is cut into windows of consecutive words.  A window is looked
up from its rarest term: the postings, moved back by the term's place in the
window, are the places where the window could start, and the lists of its other
terms, moved likewise, are intersected with them in order of rarity.  What is left
are exact occurrences.  Proximity matches may lack some of a window's words, so they are
looked up from one more of its rarest terms than may be missing.

Segments are searched apart, so tasks share no lists, however common a word is.  The
benchmark goes to the tasks in blocks of a fixed size, one after another, so a
task's memory follows neither table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from slotwise.llm.texts import column, words
from slotwise.session import scratch_path

WINDOW = 10              # consecutive words that count as benchmark text
BLOCK_WORDS = 1_000_000  # benchmark words sent to the tasks at once
SEGMENT_WORDS = 200_000  # document words after which a segment ends
ROW_GROUP = 16 << 20     # bytes of the stored index that a reader holds at once
STARTS_AT_ONCE = 200_000
NEAR_WORDS = 8           # of WINDOW words, so many make a proximity match ...
NEAR_SLACK = 2           # ... if each stands within so many words of its place

_FOUND = StructType([StructField("hit_spans", ArrayType(LongType())), StructField("items", ArrayType(StringType())),
                     StructField("near_items", ArrayType(StringType()))])


@dataclass
class Windows:
    """The windows of one block: terms by number from 1, short windows filled
    up with ``len(terms) + 1``."""
    terms: dict[bytes, int]
    grid: np.ndarray      # window x place: term
    size: np.ndarray      # words in the window
    item: np.ndarray      # position in ids
    ids: list[str | None]


def windows(items: list[tuple[str | None, bytes | None]], width: int) -> Windows:
    """Windows of ``(id, text)`` items; an item of fewer words is one window."""
    terms: dict[bytes, int] = {}
    rows, size, item = [], [], []
    for k, (_, text) in enumerate(items):
        numbers = [terms.setdefault(w, len(terms) + 1) for w in words(text)]
        for at in range(max(1, len(numbers) - width + 1) if numbers else 0):
            row = numbers[at:at + width]
            size.append(len(row))
            rows.append(row + [0] * (width - len(row)))
            item.append(k)
    grid = np.array(rows, np.int64).reshape(-1, width)
    grid[grid == 0] = len(terms) + 1
    return Windows(terms, grid, np.array(size, np.int64), np.array(item, np.int64), [i for i, _ in items])


@dataclass
class Postings:
    """A segment's postings of a block's terms.  The list of term t is
    ``places[first[t]:first[t] + count[t]]``."""
    places: np.ndarray
    first: np.ndarray
    count: np.ndarray
    term: np.ndarray      # by place: the term there, 0 for any other word or a text's end
    ends: np.ndarray      # by text: the place after its end


def _segment(texts: list[list[bytes]]) -> tuple[bytes, bytes, bytes]:
    """Different words, how often each stands and where, word after word.  One
    place stays empty after each text, so that no match crosses it."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    sizes = np.array([len(t) for t in texts])
    found = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(sizes.sum()))
    places = np.arange(len(found)) + np.repeat(np.arange(len(texts)), sizes)
    numbers.default_factory = None      # it refers back to the words and would keep them in memory
    order = np.argsort(found.astype(np.min_scalar_type(len(numbers))), kind="stable")
    return (b" ".join(numbers), np.bincount(found).astype("<u4").tobytes(), places[order].astype("<u4").tobytes())


def postings(segment: tuple[bytes, bytes, bytes], ends: np.ndarray, index: Windows) -> Postings:
    """What a stored segment, whose texts end before the places ``ends``, holds of the block's terms."""
    terms, counts, places = segment
    number = np.fromiter((index.terms.get(w, 0) for w in terms.split()), np.int64)
    counts, places = np.frombuffer(counts, "<u4").astype(np.int64), np.frombuffer(places, "<u4").astype(np.int64)
    first, count = np.zeros((2, len(index.terms) + 2), np.int64)
    known = number > 0
    first[number[known]] = (np.cumsum(counts) - counts)[known]
    count[number[known]] = counts[known]
    term = np.zeros(int(ends[-1]), np.int64)
    term[places] = np.repeat(number, counts)
    return Postings(places, first, count, term, ends)


def _places(lists: Postings, index: Windows, chosen: np.ndarray, anchor: np.ndarray
            ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``chosen`` and the postings of the term at place ``anchor`` of
    each chosen window."""
    wanted = index.grid[chosen, anchor]
    first, count = lists.first[wanted], lists.count[wanted]
    part = np.cumsum(count) // STARTS_AT_ONCE
    for p in np.unique(part):
        own = np.flatnonzero((part == p) & (count > 0))
        if len(own):
            k = np.repeat(own, count[own])
            nth = np.arange(len(k)) - np.repeat(np.cumsum(count[own]) - count[own], count[own])
            yield k, lists.places[first[k] + nth]


def _around(terms: np.ndarray) -> np.ndarray:
    """For each place, a set of bits for the terms up to twice the slack away.  Terms may
    share a bit, so a bit says that a term may be there."""
    bits = np.where(terms > 0, np.uint64(1) << (terms & 63).astype(np.uint64), np.uint64(0))
    out = bits.copy()
    for off in range(1, 2 * NEAR_SLACK + 1):
        out[off:] |= bits[:-off]
        out[:-off] |= bits[off:]
    return out


def _close(lists: Postings, index: Windows, w: np.ndarray, start: np.ndarray, at: np.ndarray, spare: np.ndarray
           ) -> np.ndarray:
    """Whether all words of a window but ``spare`` stand close to their places, for a start
    within the slack of ``start``.  Only words of the document that holds place ``at`` count."""
    doc = np.searchsorted(lists.ends, at, side="right")
    end = lists.ends[doc]
    begin = np.where(doc > 0, lists.ends[doc - 1], 0)
    offs = range(-2 * NEAR_SLACK, 2 * NEAR_SLACK + 1)
    met = np.zeros((2 * NEAR_SLACK + 1, len(w)), np.int64)
    for place in range(index.grid.shape[1]):
        inside, here = place < index.size[w], []
        for off in offs:
            p = start + place + off
            own = inside & (p >= begin) & (p < end)
            here.append(own & (lists.term[np.where(own, p, 0)] == index.grid[w, place]))
        for k in range(len(met)):
            met[k] += np.logical_or.reduce(here[k:k + 2 * NEAR_SLACK + 1])
    return (met >= index.size[w] - spare).any(axis=0)


def occurrences(lists: Postings, index: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Exact matches (window, start), then proximity matches (window, place of one of
    their words)."""
    none, terms = np.empty(0, np.int64), lists.term
    if not len(index.grid) or not len(terms):
        return none, none, none, none
    count = lists.count.copy()
    count[-1] = len(terms) + 1                      # filling: not a term, and last in order
    there = count[index.grid]
    exact, near = [], []
    absent = (there == 0).sum(axis=1)
    spare = index.size * (WINDOW - NEAR_WORDS) // WINDOW
    chosen = np.flatnonzero(absent <= spare)
    order = np.argsort(there[chosen], axis=1, kind="stable").astype(np.int16)
    whole = np.flatnonzero(absent[chosen] == 0)
    for k, at in _places(lists, index, chosen[whole], order[whole, 0]):
        k = whole[k]
        w, start = chosen[k], at - order[k, 0]
        fits = (start >= 0) & (start + index.size[w] <= len(terms))
        k, w, start = k[fits], w[fits], start[fits]
        for step in range(1, index.grid.shape[1]):
            place = order[k, step]
            inside = place < index.size[w]
            same = ~inside | (terms[np.where(inside, start + place, 0)] == index.grid[w, place])
            k, w, start = k[same], w[same], start[same]
        exact.append((w, start))
    # Of one word more than may be missing, one is there.
    around = _around(terms)
    for nth in range(int(spare.max()) + 1):
        asked = np.flatnonzero((spare[chosen] >= nth) & (absent[chosen] <= nth))
        for k, at in _places(lists, index, chosen[asked], order[asked, nth]):
            k = asked[k]
            w, start = chosen[k], at - order[k, nth]
            left = spare[w]
            for step in range(index.grid.shape[1]):
                place = order[k, step]
                bit = around[np.clip(start + place, 0, len(terms) - 1)] >> (index.grid[w, place] & 63).astype(np.uint64)
                left = left - ((place < index.size[w]) & (bit & np.uint64(1) == 0))
                fits = left >= 0
                k, w, start, at, left = k[fits], w[fits], start[fits], at[fits], left[fits]
            fits = _close(lists, index, w, start, at, spare[w])
            near.append((w[fits], at[fits]))
    joined = [np.concatenate([m[k] for m in found]) if found else none for found in (exact, near) for k in (0, 1)]
    return tuple(joined)


def _names(index: Windows, found: np.ndarray) -> list[str]:
    return [index.ids[k] for k in np.unique(index.item[found]) if index.ids[k] is not None]


def _search(segment: tuple[bytes, bytes, bytes], words_of: np.ndarray, before: list[tuple], index: Windows
            ) -> Iterator[tuple]:
    """What each document of a segment shares with a block, joined with what
    earlier blocks found.  ``words_of``: the documents' numbers of words."""
    sizes = words_of + 1
    ends = np.cumsum(sizes)
    w, start, near, near_at = occurrences(postings(segment, ends, index), index)
    doc, near_doc = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, near_at, side="right")
    order, near_order = np.argsort(doc, kind="stable"), np.argsort(near_doc, kind="stable")
    w, start, doc, near, near_doc = w[order], start[order], doc[order], near[near_order], near_doc[near_order]
    docs = np.arange(len(sizes) + 1)
    cuts, near_cuts = np.searchsorted(doc, docs), np.searchsorted(near_doc, docs)
    for d, (spans, items, close) in enumerate(before):
        own, own_near = w[cuts[d]:cuts[d + 1]], near[near_cuts[d]:near_cuts[d + 1]]
        if len(own):
            edge = np.zeros(sizes[d] + 1, np.int64)
            begin = start[cuts[d]:cuts[d + 1]] - (ends[d] - sizes[d])
            np.add.at(edge, begin, 1)
            np.add.at(edge, begin + index.size[own], -1)
            np.add.at(edge, np.array(spans[::2], np.int64), 1)
            np.add.at(edge, np.array(spans[1::2], np.int64), -1)
            hit = np.concatenate([[False], np.cumsum(edge) > 0])
            spans = np.flatnonzero(hit[1:] != hit[:-1]).tolist()
            items = sorted({*items, *_names(index, own)})
        if len(own_near):
            close = sorted({*close, *_names(index, own_near)})
        yield spans, items, close


def write_index(docs: DataFrame, path: str, keep: list[str], text: str = "text") -> None:
    """Store the positional index of ``docs`` as a Parquet table at ``path``.

    A row is a segment: ``docs``, an array of structs with each document's ``n_words`` and
    its columns ``keep`` (as ``keep0``, ``keep1`` ...), and the postings: ``terms`` (different words,
    joined by spaces), ``counts`` and ``places`` (unsigned 32-bit numbers).  A
    document lies in one segment; a long one may fill it alone."""
    read = docs.select(*[column(c).alias(f"keep{i}") for i, c in enumerate(keep)],
                       column(text).cast("string").alias("_source_text"))
    fields = [StructField("n_words", LongType()), *read.schema.fields[:-1]]
    schema = StructType([StructField("docs", ArrayType(StructType(fields))),
                         *[StructField(c, BinaryType()) for c in ("terms", "counts", "places")]])

    def segment(texts: list[list[bytes]], kept: list[pa.Array]) -> pa.RecordBatch:
        sizes = pa.array([len(t) for t in texts], pa.int64())
        rows = pa.StructArray.from_arrays([sizes, *kept], names=[f.name for f in fields])
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), rows),
             *[pa.array([part], pa.binary()) for part in _segment(texts)]], names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, source = batch.columns
            texts, first, held = [], 0, 0
            for row, t in enumerate(source.cast(pa.binary())):
                texts.append(words(t.as_py()))
                held += len(texts[-1])
                if held >= SEGMENT_WORDS or row + 1 == len(source):
                    yield segment(texts, [c.slice(first, len(texts)) for c in kept])
                    texts, first, held = [], row + 1, 0

    # A segment is large, so the size of a row group is looked at after each one, not first after a hundred.
    (read.mapInArrow(run, schema).write.option("parquet.block.size", ROW_GROUP)
     .option("parquet.page.size.row.check.min", 1).option("parquet.page.size.row.check.max", 1).parquet(path))


def _ask(block, names: list[str], last: bool):
    """Task code: segments with what their documents share with a block."""
    kind = pa.list_(pa.struct([("hit_spans", pa.list_(pa.int64())), ("items", pa.list_(pa.string())),
                               ("near_items", pa.list_(pa.string()))]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                own = batch.slice(row, 1)
                docs, *segment, found = own.columns
                sizes = docs.flatten().field("n_words").to_numpy()
                before = ([tuple(f.values()) for f in found[0].as_py()] if found[0].is_valid
                          else [([], [], [])] * len(sizes))
                now = [dict(zip(_FOUND.names, f)) for f in
                       _search(tuple(part[0].as_py() for part in segment), sizes, before, block.value)]
                yield pa.RecordBatch.from_arrays(
                    [docs, *([] if last else segment), pa.array([now], kind)], names=names)

    return run


def benchmark_blocks(items: DataFrame, id: str, text: str, width: int, send) -> Iterator:
    """The benchmark's windows in blocks of about ``BLOCK_WORDS`` words, each handed
    to ``send``; the number of blocks follows the benchmark's size."""
    rows = items.select(column(id).cast("string").alias("id"), column(text).cast("string").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // (6 * BLOCK_WORDS)
    for k in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k)
        yield send(windows([(r[0], r[1].encode() if r[1] is not None else None) for r in own.toLocalIterator()], width))


def search_index(index: DataFrame, benchmark: DataFrame, keep: list[str], item_id: str = "item_id",
                 item_text: str = "text", width: int = WINDOW) -> DataFrame:
    """What ``find_benchmark_text`` returns, from an index that ``write_index`` stored
    with the columns ``keep``."""
    asked = index.select("docs", "terms", "counts", "places", F.lit(None).cast(ArrayType(_FOUND)).alias("found"))
    whole = StructType([StructField(f.name, f.dataType) for f in asked.schema.fields])
    ends = StructType([whole["docs"], whole["found"]])
    blocks = list(benchmark_blocks(benchmark, item_id, item_text, width, index.sparkSession.sparkContext.broadcast))
    for k, block in enumerate(blocks):
        schema = ends if k + 1 == len(blocks) else whole
        asked = asked.mapInArrow(_ask(block, schema.names, schema is ends), schema)
    rows = asked.select(F.explode(F.arrays_zip("docs", "found")).alias("row"))
    return rows.select(*[F.col(f"row.docs.keep{i}").alias(c) for i, c in enumerate(keep)], "row.docs.n_words",
                       *[f"row.found.{c}" for c in _FOUND.names])


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text",
                        item_id: str = "item_id", item_text: str = "text", width: int = WINDOW) -> DataFrame:
    """The columns ``keep`` of every document and what it shares with the
    benchmark:

    - ``n_words``: its words;
    - ``hit_spans``: word spans that benchmark windows cover, as start, end,
      start, end ... with ends exclusive, joined where they touch;
    - ``items``: ids of the items with an exact match, as sorted text;
    - ``near_items``: ids of items of which most words of a window stand close to
      their places (exact matches included).

    Null and empty texts have no words.  Items without an id mark words but are
    not listed; repeated items count once.  Kept columns named like a result
    give way to it.  The index goes to the shared checkpoint folder.
    """
    keep = [c for c in keep if c not in ("n_words", *_FOUND.names)]
    path = scratch_path(docs.sparkSession, "postings")
    write_index(docs, path, keep, text)
    return search_index(docs.sparkSession.read.parquet(path), benchmark, keep, item_id, item_text, width)


def drop_benchmark_text(docs: DataFrame, benchmark: DataFrame, text: str = "text", width: int = WINDOW) -> DataFrame:
    """``docs`` without the documents that hold a window of benchmark text;
    all columns are kept as they are, whatever their names."""
    plain = [f"_doc{i}" for i in range(len(docs.columns))]
    found = find_benchmark_text(docs.toDF(*plain), benchmark, plain, plain[docs.columns.index(text)], width=width)
    return found.where(F.size("hit_spans") == 0).select(*plain).toDF(*docs.columns)


def hit_words(spans="hit_spans"):
    """Number of words that the spans of ``find_benchmark_text`` cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, edge: edge - total)
