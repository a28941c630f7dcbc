"""Scan a ``key=value`` partitioned Parquet tree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def size_listing(spark: SparkSession) -> None:
    """List partition folders in a few tasks per core, unless the session has its own number.

    By default Spark lists up to 10,000 folders in a task each, and starting a task
    takes far longer than listing a folder.
    """
    if spark.conf.get(LISTING, "0") == "0":
        spark.conf.set(LISTING, max(200, 4 * spark.sparkContext.defaultParallelism))


def scan_partitioned(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    base_path: str | None = None,
) -> DataFrame:
    """Read ``path`` (a tree, a subtree, or several subtrees), restoring the
    partition columns from directory names.

    ``schema`` must list the data and the partition columns; partition values
    then keep the declared types (strings stay strings) instead of being
    inferred, and an empty dataset reads as zero rows instead of failing.
    ``base_path`` is the tree root when ``path`` is a subtree, so the keys
    above the subtree are restored too. A ``__HIVE_DEFAULT_PARTITION__``
    directory (an empty or null key) reads back as null.
    """
    size_listing(spark)
    paths = [path] if isinstance(path, str) else list(path)
    root = base_path or (paths[0] if len(paths) == 1 else None)
    reader = spark.read.schema(schema)
    if root is not None:
        reader = reader.option("basePath", root)
    if not paths:
        return spark.createDataFrame([], schema)
    return reader.parquet(*paths)


def scan_files(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The rows of a whole tree without its partition columns ``keys``, for instance to count them.

    Restoring these columns takes Spark's driver a time that grows with the square of
    the number of partitions; this read does without.
    """
    size_listing(spark)
    stored = T.StructType([f for f in schema.fields if f.name not in keys])
    return spark.read.schema(stored).option("recursiveFileLookup", "true").parquet(path)
