"""The stored index of document words."""

import os

import pyarrow.parquet as pq

from slotwise.llm import decontamination


def test_row_groups_stay_small(spark, tmp_path, monkeypatch):
    """A reader holds a whole row group, however few rows it has."""
    monkeypatch.setattr(decontamination, "ROW_GROUP", 1 << 16)
    docs = spark.createDataFrame([(k, f"word{k} " * 1000) for k in range(90)], "doc_id long, text string").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 1)  # a segment for each document
    try:
        decontamination.write_index(docs, str(tmp_path / "index"), ["doc_id", "text"])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    files = [pq.ParquetFile(tmp_path / "index" / f) for f in os.listdir(tmp_path / "index") if f.endswith(".parquet")]
    assert sum(f.metadata.num_rows for f in files) == 90
    assert max(f.metadata.row_group(k).num_rows for f in files for k in range(f.num_row_groups)) < 30
