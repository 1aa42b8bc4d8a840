"""Helpers for operators that read whole texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Bytes of a word (digits, letters, everything beyond ASCII) stay, A-Z turn
# into lower case, all others into a space.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: runs of ASCII letters and digits and
    of any characters beyond ASCII.  Null and empty texts have none."""
    return text.translate(_WORD_BYTES).split() if text else []


def column(name: str):
    """The top-level column of that very name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def map_texts(df: DataFrame, text: str, keep: list[str], added: str,
              compute: Callable[[list[bytes | None]], list[pa.Array]]) -> DataFrame:
    """The columns ``keep`` of every row, then the columns ``added`` (DDL) that
    ``compute`` makes from a batch of texts, one Arrow array for each.

    Batches stream through the task, so memory follows the batch, not the
    partition.  A kept column with the name of an added one gives way to it.
    """
    new = StructType.fromDDL(added)
    keep = [c for c in keep if c not in new.names]
    sent = df.select(*[column(c) for c in keep], column(text).cast("string").alias("_source_text"))
    schema = StructType(sent.schema.fields[:-1] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, texts = batch.columns
            made = compute(texts.cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([*kept, *made], names=schema.names)

    return sent.mapInArrow(run, schema)
