"""Per-partition summaries of batch rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.amounts import cents
from lakeloom.sources.tables import PARTITION_KEYS


def blank_keys_as_null(df: DataFrame, keys: Sequence[str] = PARTITION_KEYS) -> DataFrame:
    """Treat an empty key as null, as a partitioned write and read-back does."""
    for k in keys:
        df = df.withColumn(k, F.when(F.col(k) != "", F.col(k)))
    return df


def partition_summary(
    df: DataFrame, by: Sequence[str] = (), keys: Sequence[str] = PARTITION_KEYS, more: Sequence[Column] = ()
) -> DataFrame:
    """One row per ``(*by, *keys)``: ``n_rows`` (repeats included), ``sum_i``,
    and ``sum_cents``, the sum of ``round(random_float * 100)`` as integers
    (nulls ignored; null when a group has none), and the aggregates ``more``.
    Nulls form one group.

    Partial aggregation runs before the shuffle, so a hot partition costs one
    row per task, not its row count, in the exchange.
    """
    return df.groupBy(*by, *keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("i").cast("bigint").alias("sum_i"),
        F.sum(cents("random_float")).cast("bigint").alias("sum_cents"),
        *more,
    )
