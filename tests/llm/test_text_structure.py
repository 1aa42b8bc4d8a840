"""Periodic runs, SentencePiece tokens and the source audit against plain models, on
small made-up rows: nulls, empty and long texts, ties, repeated rows and clashing names."""

import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from slotwise.llm import divergence, jobs, periodic_runs, personal_data, piece_encoding


# ------------------------------------------------------------ periodic runs

def model_runs(words, shortest):
    """Every stretch that no word extends, for every period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(shortest, 2 * period):
                found.setdefault((at, length), period)
            at = max(end, at + 1)
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_match_a_search_by_period():
    rng = random.Random(1)
    for _ in range(1500):
        kinds = rng.choice([1, 2, 2, 3, 5])
        words = [rng.randrange(kinds) for _ in range(rng.randint(0, 60))]
        if words and rng.random() < 0.4:
            start = rng.randrange(len(words))
            period = rng.randint(1, len(words) - start)
            words = [w if k < start else words[start + (k - start) % period] for k, w in enumerate(words)]
        for shortest in (1, 3, 12):
            assert periodic_runs.find_runs(words, shortest) == model_runs(words, shortest)


def test_long_texts_of_few_words():
    assert periodic_runs.find_runs(["a"] * 200_000) == [(0, 200_000, 1)]
    assert periodic_runs.find_runs(list("abc") * 50_000 + ["x"]) == [(0, 150_000, 3)]


def test_runs_of_odd_rows(spark):
    again = "one two three " * 5
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n", "a"), (4, "x " + again + "y", "a"), (4, "x " + again + "y", "a"),
            (None, again.upper() + again, "b"), (5, "no word stands twice in a row here", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed)
           for r in periodic_runs.periodic_runs(docs, ["doc_id", "runs"]).collect()]
    kept = (4, [(1, 15, 3)], "x one two three y")
    assert got == [(1, [], ""), (2, [], ""), (3, [], ""), kept, kept,
                   (None, [(0, 15, 3), (15, 15, 3)], "ONE TWO THREE one two three"), (5, [], rows[6][1])]
    assert periodic_runs.periodic_runs(docs.limit(0), ["doc_id"]).count() == 0
    longest = {r.doc_id: r for r in jobs.word_runs(docs).collect()}
    assert longest[4][1:6] == (1, 1, 15, 3, 5000) and longest[5][1:6] == (0, None, None, None, None)
    assert longest[None][1:6] == (2, 0, 15, 3, 5000)


# ------------------------------------------------------------ SentencePiece

@pytest.fixture(scope="module")
def piece_model(tokenizer_dir):
    return os.path.join(tokenizer_dir, "piece_bpe_32k.model")


def test_pieces_equal_the_library(piece_model):
    encoder = piece_encoding.PieceEncoder(piece_model)
    rng = random.Random(2)
    pieces = sorted(encoder.ids)
    odd = [" ", "  ", "▁", "a", "the", "ing", "ß", "日", "\n", "\t", "\x00", "é", "😀", "‍", "10", "==", "².",
           "<s>", "<0x0A>", "\u0085", "　"]
    texts = ["".join(rng.choice(odd if k % 2 else pieces) for _ in range(rng.randint(0, 12))) for k in range(4000)]
    texts += ["".join(rng.choice("aeinrst") for _ in range(n)) for n in (100, 5000, 20_000)]
    texts += [" " * n + "x" for n in range(70)] + ["ab" * 10_000, " " * 10_000, "日" * 10_000]
    for text in texts:
        assert memoryview(encoder.encode(text)).cast("i").tolist() == encoder.model.encode(text), text[:80]


def test_any_way_to_part_a_text_gives_the_same_tokens(piece_model):
    encoder = piece_encoding.PieceEncoder(piece_model)
    text = "Él dijo: «¿qué?»  x=3.14;\n\tfoo_bar(²)  1990s the end"
    for stretches in piece_encoding.STRETCHES:
        encoder.stretches = stretches
        encoder.known.clear()
        assert memoryview(encoder.encode(text)).cast("i").tolist() == encoder.model.encode(text)


def test_encode_and_decode_odd_rows(spark, piece_model):
    texts = ["Two words", None, "", "  two  spaces ", "日本\n\tx 😀", "Two words", "word " * 20_000]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)],
                                 "doc_id long, text string, ids string, decoded string")
    library = SentencePieceProcessor(model_file=piece_model)
    encoded = piece_encoding.encode_pieces(docs, piece_model, ["doc_id", "ids"])
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    assert ids == {k: library.encode(t or "") for k, t in enumerate(texts)}
    both = piece_encoding.encode_pieces(docs, piece_model, ["doc_id"], decode=True)
    assert {r.doc_id: (r.ids, r.decoded) for r in both.collect()} == {k: (ids[k], t or "") for k, t in enumerate(texts)}
    decoded = piece_encoding.decode_pieces(encoded, piece_model, ["doc_id"]).collect()
    assert {r.doc_id: r.decoded for r in decoded} == {k: t or "" for k, t in enumerate(texts)}
    assert piece_encoding.encode_pieces(docs.limit(0), piece_model, ["doc_id"]).count() == 0
    nothing = spark.createDataFrame([(1, None), (2, [])], "id long, ids array<int>")
    assert [r.decoded for r in piece_encoding.decode_pieces(nothing, piece_model, ["id"]).collect()] == ["", ""]


# ------------------------------------------------------------------ secrets

def test_secrets_are_found_and_cut_out(spark):
    """All keys and passwords here are made up for the test."""
    value = "0123456789abcdef" * 2
    secret = [f'token = "{value}"', "password: hunter2hunter2", f"API_KEY={value}", "AKIA" + "A1B2" * 4, "ghp_" + "a1" * 18]
    plain = ["the token: something longer", "a key of 12345 words", "secret gardens = beautiful places", f"hash {value}"]
    docs = spark.createDataFrame([(k, f"See {t} there.") for k, t in enumerate(secret + plain)], "doc_id long, text string")
    spans = personal_data.personal_spans(F.col("text"), personal_data.Model([], {}))
    got = docs.select("doc_id", personal_data.redact(F.col("text"), spans).alias("text")).orderBy("doc_id").collect()
    assert [r.text for r in got] == ["See [SECRET] there."] * len(secret) + [f"See {t} there." for t in plain]


# ------------------------------------------------------------- source audit

def model_audit(rows, min_docs, top):
    """The definition, term by term and pair by pair."""
    counts, holders, out = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= min_docs]
        groups = {s: c for (own, s), c in counts.items() if own == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        usual, share = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for s, p in share.items():
            more = sorted((usual[t] - p[t], t.encode()) for t in kept if groups[s][t] and p[t] > usual[t])[:top]
            out |= {(lang, s, "term", t.decode(), -v, k) for k, (v, t) in enumerate(more, 1)}
            far = sorted((-sum(abs(p[t] - q[t]) for t in kept), o.encode()) for o, q in share.items() if o != s)
            out |= {(lang, s, "pair", o.decode(), -v, k) for k, (v, o) in enumerate(far, 1)}
    return out


def test_audit_matches_the_definition(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = ["The", "sea", "öl", "Öl", "x1y", "río", "wind", "日本", *(f"w{chr(97 + k)}" for k in range(20))]
    rows = [(" ".join(rng.choices(vocabulary[:4 + 6 * (k % 5)], k=rng.randint(0, 30))), rng.choice(["en", "de", None, ""]),
             rng.choice(["s1", "s2", "S3", None, "é"])) for k in range(300)]
    rows += [(None, "en", "silent"), ("", "xx", "alone"), ("once", "xx", "other"), rows[0], rows[0], ("the sea " * 5000, "en", "s1")]
    monkeypatch.setattr(divergence, "HELD", 10)
    docs = spark.createDataFrame([(*r, "kept", 1) for r in rows], "text string, lang string, source string, term string, count int")
    for min_docs, top in ((5, 4), (1, 50)):
        got = [tuple(r) for r in divergence.audit_sources(docs.repartition(3), min_docs=min_docs, top=top).collect()]
        assert len(got) == len(set(got)) and set(got) == model_audit(rows, min_docs, top)
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_shares_of_huge_counts_are_exact(spark):
    count, total, terms = 7 * 10**17 + 1, 9 * 10**17 + 13, 10**9
    row = spark.range(1).select(divergence._share(F.lit(count), F.lit(total), F.lit(terms)).alias("p")).first()
    assert row.p == 1 + 10**9 * (count + 5) // (total + 5 * terms)
