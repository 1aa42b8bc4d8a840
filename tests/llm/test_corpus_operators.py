"""Corpus operators against plain models on small rows, odd ones included:
nulls, empty and long texts, ties, repeated rows, empty tables and columns
whose names clash with results.  All names, numbers and addresses are made up."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from slotwise.llm import (decontamination, license_scan, packing, personal_data, quality, sharding,
                          simhash, token_counts, url_filter, vector_search)
from slotwise.operators import components

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts(seed, n=60, words=40):
    rng = random.Random(seed)
    vocabulary = ["the", "of", "Öl", "sea", "tree", "A1", "x", "río", "code", "wind", "left", "right"]
    rows = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, words))) for _ in range(n)]
    return rows + [None, "", "  \n\t ", "one", "one two", rows[0], rows[0], "long " * 5000]


def table(spark, rows):
    """Documents with columns named like the operators' results."""
    return spark.createDataFrame([(i, t, "kept", 7) for i, t in enumerate(rows)],
                                 "doc_id long, text string, score string, n_words int")


# ------------------------------------------------------------ near duplicates

def model_fingerprint(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    if not words:
        return 0
    parts = [" ".join(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), seed=42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def model_components(codes, max_bits):
    root = list(range(len(codes)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(codes)):
        for b in range(a):
            if (codes[a] ^ codes[b]).bit_count() <= max_bits:
                ra, rb = sorted((find(a), find(b)))
                root[rb] = ra
    return [find(x) for x in range(len(codes))]


def test_near_duplicates_match_all_pairs(spark):
    rows = texts(1)
    got = {r["id"]: r for r in simhash.near_duplicates(table(spark, rows)).collect()}
    codes = [model_fingerprint(t) for t in rows]
    assert [got[i]["code"] & (1 << 64) - 1 for i in range(len(rows))] == codes
    assert [got[i]["component"] for i in range(len(rows))] == model_components(codes, 3)


@pytest.mark.parametrize("bucket", [20_000, 30])
def test_no_link_is_lost_in_dense_clusters(spark, bucket):
    """Chains and clusters of codes a few bits apart; small buckets force
    every further cut of the bits."""
    rng = random.Random(3)
    codes = {rng.getrandbits(64) for _ in range(150)}
    for _ in range(250):
        code = rng.choice(sorted(codes))
        for bit in rng.sample(range(64), rng.randint(1, 5)):
            code ^= 1 << bit
        codes.add(code)
    codes = sorted(codes)
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    edges = simhash.links(spark.createDataFrame([(c,) for c in signed], "code long"), 3, bucket)
    root = {r["node"]: r["root"] for r in components.component_roots(edges).collect()}
    groups, wanted = defaultdict(set), defaultdict(set)
    for c, s, m in zip(codes, signed, model_components(codes, 3)):
        groups[root.get(s, s)].add(c)
        wanted[m].add(c)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, wanted.values()))


def test_one_document_of_each_group_stays(spark):
    docs = table(spark, ["a b c d", "A B C D", "quite another text here", None, ""])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_are_dropped_by_row(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (1, "some words stand here"), (1, "some words stand here"),
            (2, "first text of all"), (0, "first text of all"), (2, "quite another text here")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted({rows[i] for i in (0, 2, 5, 6)}, key=str)


# -------------------------------------------------------------- benchmark text

def model_overlap(rows, items, width):
    windows = defaultdict(set)
    for i, t in items:
        w = WORD.findall(lower(t))
        for k in range(max(1, len(w) - width + 1) if w else 0):
            windows[tuple(w[k:k + width])].add(i)
    out = []
    for t in rows:
        w, hit, found = WORD.findall(lower(t)), set(), set()
        for size in {len(k) for k in windows}:
            for k in range(len(w) - size + 1):
                if own := windows.get(tuple(w[k:k + size])):
                    hit |= set(range(k, k + size))
                    found |= own
        out.append((len(w), len(hit), sorted(str(i) for i in found if i is not None)))
    return out


@pytest.mark.parametrize("block_words, segment_words", [(1_000_000, 500_000), (10, 50)])
def test_benchmark_overlap_matches_model(spark, monkeypatch, block_words, segment_words):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(decontamination, "SEGMENT_WORDS", segment_words)
    rows = texts(5) + ["left right left right left right", "The SEA, of tree!"]
    items = [(10, "the sea of tree"), (2, "left right left right"), (2, "x"), (None, "one two"), (5, None), (6, ""),
             (7, rows[3]), (7, rows[3])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_text(table(spark, rows), benchmark, ["doc_id", "n_words"], width=4)
    got = found.select("doc_id", "n_words", decontamination.hit_words().alias("hit"), "items").orderBy("doc_id").collect()
    assert [(r["n_words"], r["hit"], r["items"]) for r in got] == model_overlap(rows, items, 4)


def test_stored_index_answers_later_benchmarks(spark, tmp_path):
    path = str(tmp_path / "index")
    decontamination.write_index(table(spark, ["a b c d", "c d e", None]), path, ["doc_id", "score"])
    index = spark.read.parquet(path)
    for asked, wanted in [("b c", [["1"], [], []]), ("c d", [["1"], ["1"], []]), ("d c", [[], [], []])]:
        found = decontamination.search_index(
            index, spark.createDataFrame([(1, asked)], "item_id long, text string"), ["doc_id", "score"])
        assert found.columns[:3] == ["doc_id", "score", "n_words"]
        assert [r["items"] for r in found.orderBy("doc_id").collect()] == wanted


@pytest.mark.parametrize("together", [False, True])
def test_proximity_matches_and_dropping(spark, together):
    passage = "one two three four five six seven eight nine ten"
    docs = table(spark, ["so " + passage + " so", passage.replace("three", "other"), "nothing here", None])
    docs = docs.coalesce(1) if together else docs
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    found = decontamination.find_benchmark_text(docs, benchmark, ["doc_id"]).orderBy("doc_id").collect()
    assert [r["items"] for r in found] == [["1"], [], [], []]
    assert [r["near_items"] for r in found] == [["1"], ["1"], [], []]
    kept = decontamination.drop_benchmark_text(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3]
    assert decontamination.drop_benchmark_text(docs, benchmark.limit(0)).count() == 4


def model_near(text, item, width=10, slack=2):
    """Whether at least eight of ten words of a window stand close to their places."""
    w, t = WORD.findall(lower(text)), WORD.findall(lower(item))
    for k in range(max(1, len(t) - width + 1) if t else 0):
        own = t[k:k + width]
        for start in range(-len(own) - slack, len(w) + slack):
            met = sum(x in w[max(0, start + i - slack):max(0, start + i + slack + 1)] for i, x in enumerate(own))
            if met >= len(own) - len(own) * 2 // 10:
                return True
    return False


def test_proximity_matches_do_not_depend_on_neighbours(spark):
    """Near copies beside untouched ones, in one segment and apart."""
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(30)]
    items = [[rng.choice(vocabulary) for _ in range(n)] for n in (10, 12, 25, 9, 5, 1)]
    rows = [" ".join(t) for t in items] + [" ".join(items[0][:5]), " ".join(items[0][5:]), None, ""]
    for t in items[:4] * 12:
        t = list(t)
        for _ in range(rng.randint(1, 4)):
            at = rng.randrange(len(t))
            t[at:at + rng.randint(0, 1)] = rng.choice([[], ["new"], ["new", "w3"]])
        rows.append(" ".join(t[rng.randint(0, 2):]))
    texts = [" ".join(t) for t in items]
    benchmark = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    wanted = [[str(i) for i, t in enumerate(texts) if model_near(r, t)] for r in rows]
    for parts in (1, 7):
        docs = table(spark, rows).repartition(parts) if parts > 1 else table(spark, rows).coalesce(1)
        found = decontamination.find_benchmark_text(docs, benchmark, ["doc_id"]).orderBy("doc_id").collect()
        assert [r["near_items"] for r in found] == wanted


# --------------------------------------------------------------- personal data

PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
]


def luhn(digits):
    d = [int(c) for c in reversed(digits)]
    return (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0


def test_certain_spans_match_patterns(spark):
    rng = random.Random(11)
    parts = ["a@b.c", "a.b@c-d.e.f", "@", ".", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "+1 (407) 555-7710", "+", "é",
             "😀", " ", "-", "7", "000000000000000", "x", "\n", "_", "1.2.3.4.5.6.7.8", "a@b.c_x@d.e"]
    rows = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 12))) for _ in range(300)]
    rows += [None, "", "a" * 50_000, "1" * 50_000, "a@" + ".a" * 20_000, "+1" + " " * 20_000]
    docs = table(spark, rows)
    model = personal_data.learn_spans(docs)
    got = docs.select("doc_id", personal_data.personal_spans(F.col("text"), model).alias("s")).orderBy("doc_id").collect()
    for text, row in zip(rows, got):
        wanted = [(k, m.start(), m.end()) for k, p, ok in PATTERNS for m in re.finditer(p, text or "") if ok(m[0])]
        assert [tuple(s) for s in row["s"] if s["kind"] in personal_data.BASE] == wanted, text


def test_redaction_leaves_other_text(spark):
    docs = table(spark, ["é write to a@b.c or +1 (407) 555-7710.", "clean text of 12 words", None, ""])
    model = personal_data.Model([], {})
    found = docs.withColumn("s", personal_data.personal_spans(F.col("text"), model)).orderBy("doc_id")
    assert [r[0] for r in found.select(personal_data.redact(F.col("text"), F.col("s"))).collect()] == [
        "é write to [EMAIL] or [PHONE].", "clean text of 12 words", None, ""]


def test_trees_learn_format_and_threshold():
    certain, other = (4, 5, 0, 0, 0, 1, 1), (4, 2, 1, 0, 0, 1, 1)
    model = personal_data.boost([(certain, 95, 1, 99, 1), (other, 2, 300, 1, 300)])
    score = {f: sum(personal_data._value(t, f) for t in model.trees) for f in (certain, other)}
    assert score[certain] >= model.thresholds[4] > score[other]
    assert personal_data.boost([]).thresholds == {}


# ---------------------------------------------------------------------- others

def test_licenses(spark):
    mit = license_scan.NOTICES[0].text
    docs = table(spark, ["MIT License, mit license", "see: " + mit.upper(), "a general public licence", None, "",
                         mit.replace("without restriction", "with care"), "Apache-License 2.0"])
    found = license_scan.scan_licenses(docs, ["doc_id", "n_words"]).orderBy("doc_id").collect()
    assert [[(n["label"], n["start"], n["phrase"]) for n in r["notices"]] for r in found] == [
        [("mit", 0, True), ("mit", 2, True)], [("mit", 1, False)], [], [], [], [], [("apache", 0, True)]]
    assert [r["n_words"] for r in found][:1] == [4]


def test_license_short_forms_and_variants(spark):
    notice = {n.label: n.text for n in reversed(license_scan.NOTICES[:10])}
    rows = {
        "Licensed under CC BY-NC 4.0.": {"cc-by-nc"},
        "CC-BY-4.0": {"cc-by"},
        "under a Creative Commons Attribution-ShareAlike 3.0 Unported License": {"cc-by-sa"},
        "cc: by mail": set(),
        "so " + notice["isc"].replace("and/or distribute", "and distribute"): {"isc"},
        notice["lgpl"].replace("as published", "version 2.1 as published"): {"lgpl", "gpl"},
        notice["agpl"].replace("as published", "version 3, as published"): {"agpl", "gpl"},
        notice["bsd"].replace("with or without modification, ", ""): {"bsd"},
    }
    found = license_scan.scan_licenses(table(spark, list(rows)), ["doc_id"]).orderBy("doc_id").collect()
    assert [{n["label"] for n in r["notices"]} for r in found] == list(rows.values())
    assert [(n["start"], n["coverage"]) for n in found[4]["notices"]] == [(1, 0.95)]
    long = [max(r["notices"], key=lambda n: (not n["phrase"], -n["start"])) for r in found[5:7]]
    assert [(n["start"], n["coverage"]) for n in long] == [(0, 1.0)] * 2


def test_top_inner_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "DATA_BLOCK", 40)
    monkeypatch.setattr(vector_search, "ROWS_AT_ONCE", 7)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(4, 6))
    rows = [(i, [float(x) for x in centres[i % 4] + 0.1 * rng.normal(size=6)]) for i in range(200)]
    rows += [(200 + i, rows[0][1]) for i in range(60)]
    odd = [(300, None), (301, [float("nan")] * 6), (302, [None] * 6), (None, rows[1][1]), (310, [1.0]), (320, [])]
    found = vector_search.top_inner_products(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, k=5)
    got = {(r["query"], r["rank"]): (r["id"], r["score"]) for r in found.collect()}
    whole = rows + [(310, [1.0]), (320, [])]
    v = {i: [int(np.floor(1024 * x)) for x in e] + [0] * (6 - len(e)) for i, e in whole}
    wanted = {}
    for q in (i for i in v if i % 10 == 0):
        best = sorted((-sum(a * b for a, b in zip(v[q], v[i])), i) for i in v if i != q)[:5]
        wanted |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(best)}
    assert got == wanted
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.top_inner_products(empty, F.lit(True)).count() == 0


def test_vectors_are_sent_once(spark, monkeypatch):
    """More queries send no more copies of the vectors; queries go where a result may be."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(8, 6)) * 10
    rows = [(i, [float(x) for x in centres[i % 8] + 0.01 * rng.normal(size=6)]) for i in range(1200)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    monkeypatch.setattr(vector_search, "DATA_BLOCK", 40)
    sent, kept = [], vector_search.routed_rows
    monkeypatch.setattr(vector_search, "routed_rows", lambda *given: sent.append(kept(*given)) or sent[-1])
    for every in (100, 2):
        vector_search.top_inner_products(vectors, F.col("vec_id") % every == 0, k=5)
        rows_sent = sent[-1].groupBy("asked").agg(F.count("*").alias("n"), F.countDistinct("cell", "block").alias("blocks")).collect()
        n = {r["asked"]: r["n"] for r in rows_sent}
        blocks = max(r["blocks"] for r in rows_sent)
        assert n[False] == 1200 and n[True] < 1200 / every * blocks / 2


@pytest.mark.parametrize("own", [[[10.0, 0.0]] * 2, [[10.0, 0.0]] * 11, [[10.0, float(i)] for i in range(11)]])
def test_repeated_queries_leave_their_results(spark, own):
    """Copies of a query, also with other vectors, take no other row's place."""
    rows = [(0, v) for v in own] + [(i, [5.0, 0.0]) for i in range(1, 10)] + [(i, [4.0, 0.0]) for i in range(10, 60)]
    found = vector_search.top_inner_products(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=10, scale=1.0)
    assert [(r["id"], r["score"]) for r in found.orderBy("rank").collect()] == [(i, 50) for i in range(1, 10)] + [(10, 40)]


def test_url_rules_and_templates(spark):
    urls = ["HTTP://A.Example.NET/en/1", "x://example.net/en/", "http://net/", "http://net", "http://notnet.com/a", None, "none",
            "a://b://c/d", "http://x.org/fr/?q", "http://example.com/de/1#f"]
    urls += [f"http://shop.com/item/{i}/buy" for i in range(40)] + [f"http://shop.com/help/{i}" for i in range(40)]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, host string")
    bad = F.when(F.col("url").contains("/item/") & (F.col("page_id") % 2 == 0), True).when(
        F.col("url").contains("/help/") & (F.col("page_id") % 2 == 0), False)
    got = url_filter.judge_urls(pages, ["page_id", "host"], blocked=bad).orderBy("page_id").collect()
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in got[:10]] == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/en/", "example.net/en/", "allow"),
        ("net", "/", "net/", "block"), ("net", "", None, "allow"), ("notnet.com", "/a", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("b:", "//c/d", None, "allow"), ("x.org", "/fr/", "org/fr/", "allow"),
        ("example.com", "/de/1", "example.com/de/", "block")]
    assert Counter(r["verdict"] for r in got[10:50]) == {"block": 40}
    assert Counter(r["verdict"] for r in got[50:]) == {"allow": 40}


def test_path_rules_do_not_label_other_paths(spark):
    """Pages under a blocked path, among many different first segments."""
    urls = [f"http://www.example.com/{a}{b}/123" for a in "abcdef" for b in "uvwxyz"]
    urls += [f"http://www.example.com/de/{i}" for i in range(8)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(pages, ["page_id"]).orderBy("page_id").collect()
    assert [r["verdict"] for r in got] == ["allow"] * 36 + ["block"] * 8


def test_unlabelled_paths_follow_other_hosts(spark):
    """A path that is blocked on ten hosts is blocked on one without labels.  A path that only some hosts
    block is not, nor one that was blocked with its whole host."""
    urls = [f"http://h{h}.example.com/de/{i}" for h in range(10) for i in range(2)]
    urls += [f"http://h{h}.net/es/{i}" for h in range(10) for i in range(2)]
    urls += [f"http://new.org/{part}/7" for part in ("de", "es", "en", "fr")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge_urls(pages, ["page_id"]).orderBy("page_id").collect()
    assert [r["verdict"] for r in got] == ["block"] * 41 + ["allow"] * 3
    assert [r["rule"] for r in got[40:]] == [None, None, None, "org/fr/"]
    mixed = F.when(F.col("url").contains("/es/") & F.col("url").contains("new"), None).when(
        F.col("url").contains("/es/"), F.col("page_id") % 4 < 2)
    split = url_filter.judge_urls(pages, ["page_id"], rules=(), blocked=mixed).where("page_id = 41").first()
    assert split["verdict"] == "allow"


def test_deep_branches_have_their_own_verdicts(spark):
    urls = [f"http://shop.com/a/b/c/d/e/f/g/h/{branch}/{i}" for branch in ("item", "help") for i in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    bad = F.when(F.col("page_id") % 2 == 0, F.col("url").contains("/item/"))
    got = url_filter.judge_urls(pages, ["page_id"], blocked=bad).orderBy("page_id").collect()
    assert [r["verdict"] for r in got] == ["block"] * 40 + ["allow"] * 40


def test_shards_grow_in_place(spark):
    docs = table(spark, ["x"] * 3000).unionByName(table(spark, ["again", None]))
    got = sharding.assign_shards(docs, "doc_id", ["doc_id"], [1.0, 1.0, 2.0], [1.0, 1.0, 2.0, 1.0]).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 1300 < len(slots[2]) < 1700
    assert {r["grown_shard"] for r in got if r["grown_shard"] != r["shard"]} == {3}


def test_packing_round_trip(spark, tokenizer_dir):
    from tokenizers import Tokenizer
    path = f"{tokenizer_dir}/word_bpe_49k.json"
    rows = texts(8) + ["It's THEY'RE <|endoftext|> ﬁ é́ 日本 don't!! 12345", "a\u001cb\u0085c\td", "Ärger×÷ß"]
    packed = packing.pack(table(spark, rows), path, longest=64).collect()
    assert len({r["sequence_id"] for r in packed}) == len(packed)
    ids = defaultdict(list)
    for r in sorted(packed, key=lambda r: (r["id"], r["start"])):
        assert r["length"].bit_count() == 1 and r["length"] <= 64 and r["start"] == len(ids[r["id"]])
        ids[r["id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    reference = Tokenizer.from_file(path)
    assert [ids[i] for i in range(len(rows))] == [reference.encode(t or "", add_special_tokens=False).ids + [1] for t in rows]


def test_edited_counts_match_a_fresh_count(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.tiktoken"
    count = token_counts.token_counter(path)
    rng = random.Random(4)
    parts = [" ", "\n", "\t", "'", "'s", "a", "re", "é", "1", "  ", "!", "word ", "\r\n"]
    for _ in range(400):
        text = "".join(rng.choices(parts, k=rng.randint(0, 80)))
        tree = token_counts.Tree(text, count, leaf=rng.randint(1, 12))
        for _ in range(4):
            start = rng.randint(0, len(text))
            text, _ = tree.edit(text, start, min(len(text), start + rng.randint(0, 9)), "".join(rng.choices(parts, k=3)), count)
            assert tree.total == count(text)
    docs = spark.createDataFrame([(1, "one two three", [(4, 7, "2"), None, (99, -5, "!")]), (2, None, None), (3, "x", [(None, 1, "y")])],
                                 "doc_id long, text string, edits array<struct<start: int, stop: int, put: string>>")
    got = {r["id"]: r for r in token_counts.edited_token_counts(docs, path).collect()}
    assert (got[1]["tokens_before"], got[1]["tokens_after"], got[1]["chars_after"]) == (3, count("one 2 three!"), 12)
    assert got[2]["tokens_after"] == 0 and got[3]["tokens_after"] == 1


def test_quality_held_out_accuracy(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(600):
        words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(rng.randint(5, 60))]
        good = i % 3 > 0
        rows.append(" ".join(words if good else [w + "***" for w in words]))
        labels.append((i, int(good)))
    docs = table(spark, rows + [None, ""])
    known = spark.createDataFrame([x for x in labels if zlib.crc32(str(x[0]).encode()) % 3 != 1] + [(None, 1), (3, None)],
                                  "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality.score(docs, quality.train(docs, known), ["doc_id", "score"]).collect()}
    held = [(scores[i] >= 0.5) == bool(y) for i, y in labels if zlib.crc32(str(i).encode()) % 3 == 1]
    assert np.mean(held) > 0.97 and scores[600] == scores[601]
    assert set(r["score"] for r in quality.score(docs, quality.train(docs, known.limit(0)), []).collect()) == {0.5}


def test_pipeline_keeps_the_columns_of_documents(spark, tokenizer_dir, tmp_path):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    good = "wind over the sea brings rain to the old town while people walk home along the river"
    rows = [good, good, good + " tonight", "mail me at a@b.c when the ship comes in", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1) for i, t in enumerate(rows)],
                                 "doc_id long, text string, lang string, source string, n_chars long, _quality int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, 1), (3, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, "not in any of these texts at all")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r["doc_id"]: r for r in docs.collect()}
    assert 0 in kept and 1 not in kept and kept[3]["text"] == "mail me at [EMAIL] when the ship comes in"
    assert corpus_pipeline.run(spark, str(tmp_path)).where("doc_id = 3").count() > 0
