"""Prepares a corpus for training: from raw documents to packed sequences.

Documents of bad quality go first, then all but one of each group of near duplicates,
then documents that hold benchmark passages.  Personal data is cut out of what is left,
and the texts are packed into sequences of tokens.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the stage before
has kept; ``folder`` holds the tables ``documents``, ``labels`` and ``benchmark``.  All but the last keep the
columns of ``documents``, whatever their names.  A null or empty text is scored, compared and packed as a text
without words; texts are read whole; repeated rows are near duplicates, of which one stays; an empty table
gives no sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwise.llm import decontamination, jobs, packing, personal_data, quality, simhash
from slotwise.session import scratch_path


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` does not have, whatever the case."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    weights = jobs.quality_weights(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    score = _unused(docs, "quality")
    return quality.score(docs, weights, docs.columns, into=score).where(F.col(score) >= 0.5).drop(score)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.drop_benchmark_text(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in place of each piece of personal data."""
    model = personal_data.learn_spans(docs)
    spans = _unused(docs, "spans")
    found = docs.withColumn(spans, personal_data.personal_spans(F.col("text"), model))
    clean = found.withColumn("text", personal_data.redact(F.col("text"), F.col(spans))).drop(spans)
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens as training sequences."""
    return packing.pack(docs, jobs.tokenizer_file("word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", good_text),
    ("near duplicates", one_of_each),
    ("benchmark passages", without_benchmarks),
    ("personal data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's documents.  Each stage's result is a
    table in the shared checkpoint folder, from which the next one reads."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"stage{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
