"""JSON export and import of booking tables.

Dates are written as YYYY-MM-DD and timestamps as ISO text with
microseconds, without zone, so a round trip moves no date by a day.  Reading
uses the declared schema; a line that is not valid JSON is kept whole in a
corrupt-record column instead of stopping the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotwise.session import checkpoint_dir

CORRUPT = "_corrupt_record"
_TS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_json(df: DataFrame, path: str) -> None:
    (df.write.mode("overwrite")
     .option("dateFormat", "yyyy-MM-dd")
     .option("timestampNTZFormat", _TS)
     .option("ignoreNullFields", "false")
     .json(path))


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All lines of the export: declared columns plus the corrupt-record
    column, which holds the raw text of lines that are not valid JSON.

    The parsed lines are checkpointed once, so the good rows and the corrupt
    lines are split from one parse (Spark does not let a raw JSON scan be
    queried for the corrupt-record column alone)."""
    checkpoint_dir(spark)
    with_corrupt = T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])
    return (spark.read.schema(with_corrupt)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", CORRUPT)
            .option("dateFormat", "yyyy-MM-dd")
            .option("timestampNTZFormat", _TS)
            .json(path)
            .checkpoint())


def good_rows(read: DataFrame, schema: T.StructType) -> DataFrame:
    return read.where(F.col(CORRUPT).isNull()).select(*[f.name for f in schema.fields])


def corrupt_lines(read: DataFrame) -> DataFrame:
    """Lines that are not valid JSON, kept whole."""
    return read.where(F.col(CORRUPT).isNotNull()).select(CORRUPT)
