"""Cutting lineage with tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeloom.workspace import run_folder


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` once to the shared folder and read it back.

    Later steps then read the stored rows instead of repeating the work, also
    after an executor is lost.
    """
    path = f"{run_folder(frame.sparkSession, name)}/rows"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
