"""The input tables and the record type of a sample batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The two partition keys of every batch table: day, then minute, of batch time.
PARTITION_KEYS = ("yyyy_mm_dd", "hh_mm")

# One sample-batch record. The keys are strings so that values such as "007"
# or "09-05" keep their text when read back from directory names.
BATCH_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("datetime_now", T.TimestampNTZType()),
        T.StructField("yyyy_mm_dd", T.StringType()),
        T.StructField("hh_mm", T.StringType()),
        T.StructField("i", T.LongType()),
        T.StructField("random_text", T.StringType()),
        T.StructField("random_float", T.DoubleType()),
    ]
)

# A landed row: a batch record plus the load and the stored file it came from.
LANDED_ROW_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("object_id", T.LongType()),
        T.StructField("yyyy_mm_dd", T.StringType()),
        T.StructField("hh_mm", T.StringType()),
        T.StructField("i", T.LongType()),
        T.StructField("datetime_now", T.TimestampNTZType()),
        T.StructField("random_text", T.StringType()),
        T.StructField("random_float", T.DoubleType()),
    ]
)
LANDED_ROW_COLUMNS = [f.name for f in LANDED_ROW_SCHEMA.fields]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
