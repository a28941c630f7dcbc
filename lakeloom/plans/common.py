"""Inputs and small steps that several jobs share."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.joins import measured_broadcast
from lakeloom.sources.tables import LANDED_ROW_COLUMNS, read_table

# Loads that started before this instant form the first set of the
# create-then-append scenarios; all other rows (and rows of unknown loads)
# form the second.
SPLIT_INSTANT = dt.datetime(2025, 2, 15, tzinfo=dt.timezone.utc)


def landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_rows").select(*LANDED_ROW_COLUMNS)


def loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loads")


def distinct_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits with repeated listing rows removed (rows equal in commit_id are copies)."""
    return read_table(spark, data_dir, "commits").dropDuplicates(["commit_id"])


def distinct_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects with repeated listing rows removed (rows equal in object_id are copies)."""
    return read_table(spark, data_dir, "objects").dropDuplicates(["object_id"])


def rows_of_loads(landed: DataFrame, load_ids: DataFrame) -> DataFrame:
    """Landed rows whose load is in ``load_ids`` (a ``load_id`` column).

    A semi join: a load row never multiplies landed rows. The load side is
    measured and broadcast when small, so the landed rows are not shuffled by
    their skewed load id; otherwise adaptive execution splits the hot load.
    """
    return landed.join(measured_broadcast(load_ids.select("load_id")), "load_id", "left_semi")


def rows_not_of_loads(landed: DataFrame, load_ids: DataFrame) -> DataFrame:
    """Landed rows whose load is not in ``load_ids``, unknown loads included."""
    return landed.join(measured_broadcast(load_ids.select("load_id")), "load_id", "left_anti")


def split_by_load_start(landed: DataFrame, load_table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of loads started before the split instant, all other rows)."""
    early = load_table.filter(F.col("started_at") < F.lit(SPLIT_INSTANT))
    return rows_of_loads(landed, early), rows_not_of_loads(landed, early)


def freeze(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` now and read it back.

    Captures a state eagerly (a later step cannot change what was seen) and
    cuts the lineage, in the shared folder rather than on executor disks.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
