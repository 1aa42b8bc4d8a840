"""Personal data and secrets in texts: strict patterns first, then boosted trees.

Generators propose spans with high recall, overlapping ones included.  Spans that
also pass a check (digits of a card, parts of an address) are certain.  They teach
boosted trees how certain spans look, from a candidate's format and its
surroundings alone; the trees then pick out candidates that a strict check missed, such
as a number without its country code.  Each generator's threshold is set on documents the
trees have not seen, where enough of what it lets through is certain.

Everything over the texts is DataFrame functions.  Candidates are counted by their
features, which have few values each, so the trees grow from a small table.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.texts import column


class Generator(NamedTuple):
    kind: str
    trigger: str                                  # a text without this pattern has no candidate
    pattern: str
    check: Callable[[Column], Column] | None      # makes a candidate certain


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# A name for something secret with its value, or a key that tells by its beginning.
_SECRET = (r"""(?i:token|secret|passwo?r?d|pwd|api[_-]?key|access[_-]?key|private[_-]?key)["']?\x20{0,3}[:=]\x20{0,3}"""
           r"""["']?[^\s"']{8,}+["']?|\b(?:AKIA|ASIA)[0-9A-Z]{16}\b|\bgh[pousr]_[A-Za-z0-9]{36}""")

# A run that may begin a match is tried at its start, or where the last match ended, and
# never given back: long runs take time in proportion to their length.
GENERATORS = (
    Generator("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
              lambda m: F.lit(True)),
    Generator("ip", "[0-9]", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
              lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    Generator("card", "[0-9]", r"[0-9](?:[\x20-]?+[0-9])++",
              lambda m: F.length(_digits(m)).between(13, 19) & F.call_function("luhn_check", _digits(m))),
    Generator("phone", r"\+", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15)),
    Generator("number", "[0-9]", r"[(+]?+[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+", None),
    Generator("address", r"@|[(\[]at[)\]]", r"(?:\G|(?<![\w.%+-]))[\w.%+-]++\x20?(?:@|[(\[]at[)\]])\x20?[\w.-]++", None),
    # Its value mixes letters and digits, as words after a colon don't.
    Generator("secret", r"(?i:token|secret|passwo?r?d|pwd|key)[\"']?\x20{0,3}[:=]|AKIA|ASIA|gh[pousr]_", _SECRET,
              lambda m: m.rlike(r"[0-9][^\s:=]*[A-Za-z]|[A-Za-z][^\s:=]*[0-9]")),
)
BASE = ("email", "ip", "card", "phone")

SECRET = next(k for k, g in enumerate(GENERATORS) if g.kind == "secret")

PRECISION = 0.95         # share of certain spans above a generator's threshold
FEATURES = ("generator", "digits", "marks", "letters", "opening", "before", "after")
_CANDIDATES = ("array<struct<kind: string, start: long, stop: long, certain: boolean, "
               + ", ".join(f"{f}: int" for f in FEATURES) + ">>")


def _bin(number: Column, *limits: int) -> Column:
    return sum(((number >= limit).cast("int") for limit in limits[1:]), (number >= limits[0]).cast("int"))


def _neighbour(char: Column) -> Column:
    return (F.when(char == "", 0).when(char.rlike(r"^\s"), 1).when(char.rlike(r"^[0-9]"), 2)
            .when(char.rlike(r"^\w"), 3).when(char.rlike("^[\"'=:/#_-]"), 4).otherwise(5))


def _candidates(text: Column, number: int, generator: Generator) -> Column:
    """A generator's matches with their places and features.  The parts between
    matches tell where each match starts; nothing is searched twice."""
    between = F.split(text, generator.pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(generator.pattern), F.lit(0))
    pairs = F.arrays_zip(between.alias("gap"), matches.alias("match"), F.slice(between, 2, 2_000_000_000).alias("next"))
    none = F.array().cast("array<struct<start: long, match: string, before: string, after: string>>")

    def step(done: Column, pair: Column) -> Column:
        gap, match, after = pair["gap"], pair["match"], pair["next"]
        start = done["at"] + F.length(gap)
        return F.struct(
            (start + F.coalesce(F.length(match), F.lit(0))).alias("at"),
            F.when(match.isNull(), done["found"]).otherwise(F.concat(done["found"], F.array(F.struct(
                start.alias("start"), match.alias("match"), F.right(gap, F.lit(1)).alias("before"),
                F.left(after, F.lit(1)).alias("after"))))).alias("found"))

    placed = F.aggregate(pairs, F.struct(F.lit(0).cast("long").alias("at"), none.alias("found")), step, lambda d: d["found"])

    def describe(c: Column) -> Column:
        match = c["match"]
        certain = F.lit(False) if generator.check is None else F.coalesce(generator.check(match), F.lit(False))
        return F.struct(
            F.lit(generator.kind).alias("kind"), c["start"].alias("start"), (c["start"] + F.length(match)).alias("stop"),
            certain.alias("certain"), F.lit(number).alias("generator"),
            _bin(F.length(_digits(match)), 1, 7, 9, 11, 13, 16, 17, 20).alias("digits"),
            _bin(F.length(F.regexp_replace(match, r"[\w]", "")), 1, 2, 3, 4, 6).alias("marks"),
            match.rlike("[A-Za-z]").cast("int").alias("letters"),
            F.when(match.startswith("+"), 1).when(match.startswith("("), 2).otherwise(0).alias("opening"),
            _neighbour(c["before"]).alias("before"), _neighbour(c["after"]).alias("after"))

    return F.when(text.rlike(generator.trigger), F.transform(placed, describe))


def candidates(text: Column) -> Column:
    """All generators' candidates in a text (null: none)."""
    none = F.array().cast(_CANDIDATES)
    return F.concat(*[F.coalesce(_candidates(text, k, g).cast(_CANDIDATES), none) for k, g in enumerate(GENERATORS)])


def _meets_certain(candidate: Column, all_of_text: Column) -> Column:
    return F.exists(all_of_text, lambda o: o["certain"] & (o["start"] < candidate["stop"]) & (o["stop"] > candidate["start"]))


def _teaches(candidate: Column, all_of_text: Column) -> Column:
    """Whether a candidate counts as certain for the trees.  Digits within a secret are no numbers."""
    alike = F.filter(all_of_text, lambda o: (o["generator"] == SECRET) == (candidate["generator"] == SECRET))
    return _meets_certain(candidate, alike)


class Split(NamedTuple):
    feature: int
    limit: int
    low: Split | float
    high: Split | float


def _grow(cells: list[tuple], depth: int) -> Split | float:
    """A regression tree over (features, gradient, curvature) cells."""
    total_g, total_h = sum(c[1] for c in cells), sum(c[2] for c in cells)
    best = None
    for f in range(len(FEATURES)) if depth else ():
        for limit in sorted({c[0][f] for c in cells})[1:]:
            g, h = sum(c[1] for c in cells if c[0][f] < limit), sum(c[2] for c in cells if c[0][f] < limit)
            gain = g * g / (h + 1) + (total_g - g) ** 2 / (total_h - h + 1) - total_g ** 2 / (total_h + 1)
            if gain > 1e-6 and (best is None or gain > best[0]):
                best = gain, f, limit
    if best is None:
        return 0.3 * total_g / (total_h + 1)
    _, f, limit = best
    return Split(f, limit, _grow([c for c in cells if c[0][f] < limit], depth - 1),
                 _grow([c for c in cells if c[0][f] >= limit], depth - 1))


def _value(tree: Split | float, features: tuple[int, ...]) -> float:
    while isinstance(tree, Split):
        tree = tree.low if features[tree.feature] < tree.limit else tree.high
    return tree


def _formula(tree: Split | float, candidate: Column) -> Column:
    if not isinstance(tree, Split):
        return F.lit(float(tree))
    low = candidate[FEATURES[tree.feature]] < tree.limit
    return F.when(low, _formula(tree.low, candidate)).otherwise(_formula(tree.high, candidate))


class Model(NamedTuple):
    trees: list[Split | float]
    thresholds: dict[int, float]   # by generator; one without a threshold adds nothing

    def picks(self, candidate: Column) -> Column:
        if not self.trees or not self.thresholds:
            return F.lit(False)
        score = sum((_formula(t, candidate) for t in self.trees[1:]), _formula(self.trees[0], candidate))
        limit = F.lit(math.inf)
        for generator, threshold in self.thresholds.items():
            limit = F.when(candidate["generator"] == generator, threshold).otherwise(limit)
        return score >= limit


def boost(counts: list[tuple[tuple[int, ...], int, int, int, int]], rounds: int = 20, depth: int = 3) -> Model:
    """Trees and thresholds from (features, certain and other candidates to learn from,
    certain and other candidates to calibrate on) for each set of features."""
    learn = [(f, yes, no) for f, yes, no, _, _ in counts if yes + no]
    scores, trees = [0.0] * len(learn), []
    for _ in range(rounds if any(yes for _, yes, _ in learn) else 0):
        cells = []
        for (f, yes, no), s in zip(learn, scores):
            p = 1 / (1 + math.exp(-s))
            cells.append((f, yes - (yes + no) * p, (yes + no) * p * (1 - p)))
        trees.append(_grow(cells, depth))
        scores = [s + _value(trees[-1], f) for (f, _, _), s in zip(learn, scores)]
    thresholds = {}
    for generator in {f[0] for f, *_ in counts} if trees else ():
        held = sorted(((sum(_value(t, f) for t in trees), yes, no) for f, _, _, yes, no in counts if f[0] == generator),
                      reverse=True)
        yes = no = 0
        for k, (s, y, n) in enumerate(held):
            yes, no = yes + y, no + n
            last = k + 1 == len(held) or held[k + 1][0] < s
            if last and yes / (yes + no + 1) >= PRECISION:
                thresholds[generator] = s - 1e-9
    return Model(trees, thresholds)


def learn_spans(docs: DataFrame, text: str = "text") -> Model:
    """Trees learnt from the candidates of all documents."""
    own = docs.select(column(text).cast("string").alias("text"))
    found = (own.where(F.col("text").rlike(r"[0-9@]|[(\[]at[)\]]"))
             .select(candidates(F.col("text")).alias("all"), (F.pmod(F.xxhash64("text"), F.lit(2)) == 0).alias("held"))
             .select("held", F.explode(F.transform("all", lambda c: F.struct(
                 *[c[f].alias(f) for f in FEATURES], _teaches(c, F.col("all")).alias("yes")))).alias("c"))
             .select("held", "c.*"))
    counts = found.groupBy(*FEATURES).agg(
        F.count_if(F.col("yes") & ~F.col("held")), F.count_if(~F.col("yes") & ~F.col("held")),
        F.count_if(F.col("yes") & F.col("held")), F.count_if(~F.col("yes") & F.col("held")))
    # One row for each set of features, whose number the features' few values bound.
    return boost(sorted((tuple(r[:len(FEATURES)]), *r[len(FEATURES):]) for r in counts.collect()))


def personal_spans(text: Column, model: Model) -> Column:
    """Spans of personal data in a text as an array of structs (kind, start,
    stop) in characters from 0, stop exclusive, sorted by generator and start.

    Every certain span is there; the model adds candidates that overlap none of
    them, with ``likely_`` before their kind.  Null and empty texts have none.
    """
    none = F.array().cast(_CANDIDATES)
    pick = F.transform(F.array(candidates(text)), lambda found: F.filter(
        found, lambda c: c["certain"] | (model.picks(c) & ~_meets_certain(c, found))))[0]
    found = F.when(text.rlike(r"[0-9@]|[(\[]at[)\]]"), pick).otherwise(none)
    named = lambda c: F.when(c["certain"], c["kind"]).otherwise(F.concat(F.lit("likely_"), c["kind"]))
    return F.transform(found, lambda c: F.struct(named(c).alias("kind"), c["start"].alias("start"), c["stop"].alias("stop")))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, such as ``[EMAIL]``;
    where spans overlap, one mark stands for all of them."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["stop"], s["kind"])))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, s: Column) -> Column:
        apart = s["start"] >= done["at"]
        kept = F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        mark = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.struct(F.greatest(done["at"], s["stop"]).alias("at"),
                        F.when(apart, F.concat(done["parts"], F.array(kept, mark))).otherwise(done["parts"]).alias("parts"))

    cut = F.aggregate(ordered, start, step, lambda d: F.concat(
        F.array_join(d["parts"], ""), F.substring(text, (d["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)
