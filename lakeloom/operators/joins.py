"""Broadcast a join side only after measuring it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DEFAULT_THRESHOLD = 10 * 1024 * 1024


def _threshold(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", str(_DEFAULT_THRESHOLD))
    value = value.strip().lower()
    units = {"b": 1, "k": 1024, "kb": 1024, "m": 1024**2, "mb": 1024**2, "g": 1024**3, "gb": 1024**3}
    for suffix in sorted(units, key=len, reverse=True):
        if value.endswith(suffix):
            return int(float(value[: -len(suffix)]) * units[suffix])
    return int(value)


def _row_width(data_type: T.DataType) -> int:
    """Bytes per value, roughly as Spark's planner assumes them."""
    if isinstance(data_type, T.StructType):
        return sum(_row_width(f.dataType) for f in data_type.fields)
    if isinstance(data_type, (T.StringType, T.BinaryType)):
        return 20
    if isinstance(data_type, (T.ArrayType, T.MapType)):
        return 100
    return 8


def measured_broadcast(side: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """``side`` marked for broadcast when its measured size is small, else as is.

    The size is the row count (one job over ``side``, which should be the
    small, filtered side of a join) times the row width Spark assumes for the
    schema. A filtered side looks as big as its whole table to the planner,
    which would then shuffle the large side of the join; measuring first lets
    the large side stay where it is. Above the limit (the session's broadcast
    threshold unless given) the planner chooses as usual, with adaptive
    execution splitting skewed partitions.
    """
    limit = _threshold(side) if max_bytes is None else max_bytes
    if limit <= 0:
        return side
    width = max(_row_width(side.schema), 1)
    rows = side.count()
    return F.broadcast(side) if rows * width <= limit else side
