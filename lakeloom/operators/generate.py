"""Reproducible sample batches of the record type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.random_values import random_float, random_text
from lakeloom.functions.time_keys import day_key, minute_key


def sample_batch(
    spark: SparkSession,
    at: str,
    n: int = 100,
    seed: int = 42,
    num_partitions: int | None = None,
) -> DataFrame:
    """``n`` batch records sharing the naive timestamp ``at`` (``'yyyy-MM-dd HH:mm:ss'``).

    ``i`` runs from 0 to n-1; the text and amount of each row depend only on
    ``seed`` and ``i``, so the batch is identical for any number of tasks. The
    rows are generated on the executors (``spark.range``), not on the driver.
    """
    at_col = F.lit(at).cast("timestamp_ntz")
    ids = spark.range(0, n, numPartitions=num_partitions) if num_partitions else spark.range(0, n)
    return ids.select(
        at_col.alias("datetime_now"),
        day_key(at_col).alias("yyyy_mm_dd"),
        minute_key(at_col).alias("hh_mm"),
        F.col("id").alias("i"),
        random_text("id", 5, seed).alias("random_text"),
        random_float("id", seed=seed).alias("random_float"),
    )
