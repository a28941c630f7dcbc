"""Readers: the input tables of a data folder and partitioned Parquet trees."""

from lakeloom.sources.partitioned import scan_partitioned
from lakeloom.sources.tables import (
    BATCH_RECORD_SCHEMA,
    LANDED_ROW_SCHEMA,
    PARTITION_KEYS,
    read_table,
)

__all__ = [
    "BATCH_RECORD_SCHEMA",
    "LANDED_ROW_SCHEMA",
    "PARTITION_KEYS",
    "read_table",
    "scan_partitioned",
]
