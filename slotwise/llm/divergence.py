"""Which sources of a language use other words than the language as a whole, and than each other.

Texts are reduced to counts of (language, source, term) before anything is shuffled, and
terms that too few documents of a language hold are left out.  A term's share in a source or a
language is smoothed and scaled to whole numbers, so all results are exact.

Ranking terms, a source's terms are not compared one by one.  The difference between the
shares depends on two counts only, so terms with the same count in the source and in the language
form a cell.  Each cell is evaluated once; cells of equal value are merged and ranked by
the number of terms before them, and only those that reach the top are expanded into terms,
in UTF-8 order.

Comparing sources, most terms are absent from most sources.  An absent term has the same share
wherever it is absent, so the sum over all terms is put together from each source's own
terms and a correction for those that two sources have in common.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotwise.llm.texts import column
from slotwise.session import checkpoint_dir

SCALE = 1_000_000_000
PRIOR = 5                # occurrences added to every term
MIN_DOCS = 30            # documents of a language that must hold a term
TOP = 50
HELD = 200_000           # counts that a task holds before it passes them on

# Bytes of a term (letters, everything beyond ASCII) stay, A-Z turn into lower case.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_COUNTS = "lang string, source string, term string, count long, docs long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: terms of (lang, source, text) rows, counted as far as ``HELD`` allows."""
    counts, docs, held = defaultdict(Counter), defaultdict(Counter), 0

    def passed_on() -> pa.RecordBatch:
        rows = [(*group, term, n, docs[group][term]) for group, own in counts.items() for term, n in own.items()]
        lang, source, term, count, holders = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(source, pa.string()), pa.array(term, pa.binary()).cast(pa.string()),
             pa.array(count, pa.int64()), pa.array(holders, pa.int64())], names=["lang", "source", "term", "count", "docs"])

    for batch in batches:
        for lang, source, text in zip(*(batch.column(k) for k in range(3))):
            terms = Counter(text.as_py().encode().translate(_TERM_BYTES).split())
            group = lang.as_py(), source.as_py()
            held -= len(counts[group])
            counts[group].update(terms)
            docs[group].update(terms.keys())
            held += len(counts[group])
            if held >= HELD:
                yield passed_on()
                counts.clear()
                docs.clear()
                held = 0
    if held:
        yield passed_on()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + PRIOR) / (total + PRIOR * terms)), exact for any count."""
    part = (F.lit(SCALE).cast("decimal(10,0)") * (count + PRIOR).cast("decimal(19,0)"))
    whole = (total + PRIOR * terms.cast("long")).cast("decimal(19,0)")
    return 1 + ((part - part % whole) / whole).cast("long")


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                min_docs: int = MIN_DOCS) -> tuple[DataFrame, DataFrame]:
    """Two fixed tables:

    - all groups: ``lang``, ``source``, ``total`` (occurrences of kept terms) and ``terms`` (kept terms
      of the language);
    - their kept terms: ``lang``, ``source``, ``term``, ``count`` and ``lang_count``.

    Kept are terms that ``min_docs`` documents of the language hold."""
    checkpoint_dir(docs.sparkSession)
    read = docs.select(*[F.coalesce(column(c).cast("string"), F.lit("")).alias(n)
                         for n, c in (("lang", lang), ("source", source), ("text", text))])
    counts = (read.mapInArrow(_count_terms, _COUNTS).groupBy("lang", "source", "term")
              .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")).checkpoint())
    kept = (counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= min_docs).drop("docs"))
    terms = counts.drop("docs").join(kept, ["lang", "term"]).checkpoint()
    totals = terms.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sizes = terms.groupBy("lang", "term").count().groupBy("lang").agg(F.count("*").alias("terms"))
    groups = (read.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
              .na.fill(0, ["total", "terms"]).checkpoint())
    return groups, terms


def overused_terms(groups: DataFrame, terms: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` terms of each group whose share exceeds the language's most: ``lang``,
    ``source``, ``term``, ``value`` (the difference) and ``rank``."""
    of_lang = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    cell = ["lang", "source", "count", "lang_count"]
    cells = terms.groupBy(*cell).agg(F.count("*").alias("size")).join(groups, ["lang", "source"]).join(of_lang, "lang")
    share = _share(F.col("count"), F.col("total"), F.col("terms"))
    usual = _share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    cells = cells.select(*cell, "size", (share - usual).alias("value")).where("value > 0")
    values = cells.groupBy("lang", "source", "value").agg(F.sum("size").alias("size"))
    higher = Window.partitionBy("lang", "source").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = values.withColumn("ahead", F.coalesce(F.sum("size").over(higher), F.lit(0))).where(F.col("ahead") < top)
    chosen = cells.drop("size").join(ahead.drop("size"), ["lang", "source", "value"])
    place = F.row_number().over(Window.partitionBy("lang", "source", "value").orderBy("term"))
    # No value needs more than ``top`` terms, which Spark sorts out before it shuffles them.
    found = terms.join(chosen, cell).withColumn("place", place).where(F.col("place") <= top)
    rank = (F.col("ahead") + F.col("place")).cast("int")
    return found.select("lang", "source", "term", "value", rank.alias("rank")).where(F.col("rank") <= top)


def source_distances(groups: DataFrame, terms: DataFrame) -> DataFrame:
    """How far apart the shares of each two sources of a language are, summed over all kept terms:
    ``lang``, ``source``, ``other``, ``value`` and ``rank`` (of ``other`` for ``source``, farthest first)."""
    absent = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.greatest("terms", F.lit(1)))).otherwise(0)
    ends = groups.select("lang", "source", "terms", absent.alias("absent"))
    shares = terms.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("count"), F.col("total"), F.col("terms")).alias("share"))

    def side(df: DataFrame, mark: str) -> DataFrame:
        return df.select(*[F.col(c).alias(c if c in ("lang", "term") else mark + c) for c in df.columns])

    pairs = side(ends, "a_").join(side(ends, "b_"), "lang").where("a_source != b_source").drop("b_terms")
    apart = F.abs(F.col("a_absent") - F.col("b_absent"))
    # Terms that only one of the two has: by share, of which a source has few different ones.
    levels = shares.groupBy("lang", "source", "share").agg(F.count("*").alias("size"))
    own = (side(levels, "a_").join(pairs, ["lang", "a_source"]).groupBy("lang", "a_source", "b_source")
           .agg(F.sum(F.col("a_size") * (F.abs(F.col("a_share") - F.col("b_absent")) - apart)).alias("more")))
    common = (side(shares, "a_").join(side(shares, "b_"), ["lang", "term"]).where("a_source < b_source")
              .join(pairs, ["lang", "a_source", "b_source"])
              .groupBy("lang", "a_source", "b_source")
              .agg(F.sum(F.abs(F.col("a_share") - F.col("b_share")) - F.abs(F.col("a_share") - F.col("b_absent"))
                         - F.abs(F.col("a_absent") - F.col("b_share")) + apart).alias("more")))

    def turned(df: DataFrame) -> DataFrame:
        return df.select("lang", F.col("b_source").alias("a_source"), F.col("a_source").alias("b_source"), "more")

    base = pairs.select("lang", "a_source", "b_source", (F.col("a_terms") * apart).alias("more"))
    parts = base.unionByName(own).unionByName(turned(own)).unionByName(common).unionByName(turned(common))
    sums = parts.groupBy("lang", "a_source", "b_source").agg(F.sum("more").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "a_source").orderBy(F.desc("value"), "b_source"))
    return sums.select("lang", F.col("a_source").alias("source"), F.col("b_source").alias("other"), "value",
                       rank.alias("rank"))


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  min_docs: int = MIN_DOCS, top: int = TOP) -> DataFrame:
    """Both results in one table: ``lang``, ``source``, ``part`` (``term`` or ``pair``), ``item`` (the term
    or the other source), ``value`` and ``rank``.

    Null texts, languages and sources count as empty text.  Repeated rows count each time, texts are read
    whole, and an empty table gives an empty result.  Other columns of ``docs`` play no part."""
    groups, terms = term_counts(docs, text, lang, source, min_docs)
    parts = [(overused_terms(groups, terms, top), "term", "term"), (source_distances(groups, terms), "pair", "other")]
    found = [df.select("lang", "source", F.lit(part).alias("part"), F.col(item).alias("item"), "value", "rank")
             for df, part, item in parts]
    return found[0].unionByName(found[1])
