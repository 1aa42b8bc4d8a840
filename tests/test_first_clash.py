"""The lowest overlapping id by trees of time spans, against comparing every pair."""

import random

from pyspark.sql import functions as F

from slotwise.operators.intervals import lowest_overlapping, spans_around, spans_within


def _lowest(spark, asked, stored):
    left = spark.createDataFrame(asked, "a int, ak string, s int, e int")
    right = spark.createDataFrame(stored, "b int, bk string, bs int, be int")
    found = lowest_overlapping(left, right, [("ak", "bk")], ("s", "e"), ("bs", "be"), "a", "b")
    return {r["a"]: r["b"] for r in found.collect()}


def _by_pairs(asked, stored):
    met = {a: [b for b, bk, bs, be in stored if bk == k and bs < e and be > s] for a, k, s, e in asked}
    return {a: min(ids) for a, ids in met.items() if ids}


def test_lowest_id_on_a_busy_day(spark):
    """Thousands of intervals of one room, to the second and to the quarter hour; some have no length
    or end before they start."""
    rng = random.Random(7)

    def times(n, turned):
        for k in range(n):
            step = rng.choice([1, 60, 900])
            start, end = (step * rng.randrange(86400 // step) for _ in range(2))
            if not turned or rng.random() < 0.9:
                start, end = min(start, end), max(start, end)
                end = min(end, start + rng.choice([step, 7200, 86399]))
            if turned or start < end:
                yield k, "hall" if k % 10 else "oak", start, end

    stored = [(5000 - k, *rest) for k, *rest in times(3000, True)]
    asked = list(times(2000, False))
    assert any(s == e for _, _, s, e in stored) and any(s > e for _, _, s, e in stored)
    assert _lowest(spark, asked, stored) == _by_pairs(asked, stored)


def test_spans_make_up_the_time_exactly(spark):
    rng = random.Random(8)
    rows = [tuple(sorted(rng.sample(range(86401), 2))) for _ in range(40)] + [(0, 86400), (36000, 39600), (5, 6)]
    spans = spark.createDataFrame(rows, "s int, e int").select(
        "s", "e", spans_within(F.col("s"), F.col("e")).alias("n"), spans_around(F.col("s")).alias("p")).collect()
    widths = [1, 60, 900, 3600, 21600]
    for r in spans:
        parts = sorted((widths[n // 100_000] * (n % 100_000), widths[n // 100_000]) for n in r["n"])
        assert [at for at, _ in parts] + [r["e"]] == [r["s"]] + [at + width for at, width in parts]
        assert all(widths[n // 100_000] * (n % 100_000) <= r["s"] for n in r["p"]) and len(r["n"]) <= 160
