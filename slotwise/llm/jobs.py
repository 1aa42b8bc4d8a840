"""Ready jobs over a folder of Parquet tables: ``documents`` (doc_id, text),
``labels`` (doc_id, quality), ``benchmark`` (item_id, text), ``pages`` (page_id, url)
and ``embeddings`` (vec_id, embedding).

Each job takes ``(spark, folder)``, reads its whole table and returns one row for
each document, page, sequence or search result, in a form that is easy to compare: keys, counts,
positions and checksums.  The operators beside this module return the texts,
spans and tokens themselves."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import (decontamination, divergence, license_scan, packing, periodic_runs, personal_data,
                          piece_encoding, quality, sharding, simhash, url_filter, vector_search)

SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id among its
    near duplicates: fingerprints of 3-word shingles, linked at 3 bits."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=3)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document names or quotes."""
    found = license_scan.scan_licenses(_table(spark, folder, "documents"), ["doc_id"])
    base = F.filter("notices", lambda n: n["phrase"])
    starts = F.transform(base, lambda n: n["start"])

    def labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["coverage"])), F.lit(0.0)).alias("score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    found = vector_search.top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), ["page_id"])


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    found = decontamination.find_benchmark_text(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark"), ["doc_id"])
    hit = decontamination.hit_words()
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, as kind:start:end."""
    docs = _table(spark, folder, "documents")
    model = personal_data.learn_spans(docs)
    found = docs.select("doc_id", personal_data.personal_spans(F.col("text"), model).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.coalesce(F.size(F.filter("spans", lambda s: s["kind"] == kind)), F.lit(0)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE))
    return found.select("doc_id", *[count(k) for k in personal_data.BASE],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard and slot among 24 equal shards, and its shard
    if there were one more."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"))
    return sharding.assign_shards(docs, "doc_id", docs.columns, [1.0] * SHARDS, [1.0] * (SHARDS + 1))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequences that the documents' tokens are cut into."""
    packed = packing.pack(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select(F.col("id").alias("doc_id"), "start", F.col("length").cast("long"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by id, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_weights(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """The quality classifier, learnt from labelled documents that aren't held out."""
    return quality.train(docs, labels.where(~held_out(F.col("doc_id"))))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality."""
    docs = _table(spark, folder, "documents")
    scored = quality.score(docs, quality_weights(docs, _table(spark, folder, "labels")), ["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def word_runs(docs: DataFrame) -> DataFrame:
    """How many periodic runs of words each document holds, the longest of them (the first
    of equals), and checksums of all runs and of the text without what they repeat."""
    found = periodic_runs.periodic_runs(docs, ["doc_id"])
    # Longest first; then the smallest start and period.
    ranked = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"]))
    longest = F.array_max(ranked)
    length, start, period = longest["length"], -longest["col2"], -longest["col3"]
    exponent = (1000 * length - (1000 * length) % period) / period
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), exponent.cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """How many SentencePiece tokens each document has, and checksums of their ids and
    of the text that they decode to."""
    found = piece_encoding.encode_pieces(_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"),
                                         ["doc_id"], decode=True)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's choice of words is from the other sources of its language, and
    which terms it uses most above the language's average."""
    return divergence.audit_sources(_table(spark, folder, "documents"))
