"""Partitioned Parquet sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakeloom.sources.tables import PARTITION_KEYS

SHARES = 2000  # into which keys are dealt; small ones are joined again


def rebalanced(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shuffle rows so that each partition key lands in few tasks.

    Without it every input task writes one file for every key it holds, which
    on a large input multiplies the file count by the task count. The
    ``rebalance`` hint lets adaptive execution split an oversized share (a hot
    day or minute) over several tasks instead of sending it to one. Each part
    of a split share holds all keys of that share, so keys are dealt into many
    shares: then a large input splits hot keys only.
    """
    return df.hint("rebalance", SHARES, *keys) if keys else df


def write_partitioned(
    df: DataFrame,
    path: str,
    keys: Sequence[str] = PARTITION_KEYS,
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as Parquet under ``path``, one ``key=value`` level per key.

    The default mode refuses a path that already exists, even when the new
    partitions would not overlap; ``mode="append"`` adds files next to the
    existing ones. An empty or null key is written as
    ``__HIVE_DEFAULT_PARTITION__`` and reads back as null.
    """
    rebalanced(df, keys).write.mode(mode).partitionBy(*keys).parquet(path)
