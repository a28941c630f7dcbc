"""Running a Python function over a text column in Arrow batches."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_texts(
    frame: DataFrame, id_col: str, text_col: str, schema: str, kernel: Callable[[], Callable], at_once: int | None = None
) -> DataFrame:
    """Rows ``(id_col, *kernel's values)``: one per input row.

    ``schema`` names the added columns. ``kernel()`` is called once per task and
    returns the function that turns one text (null counts as empty) into a tuple
    of their values. With ``at_once``, a task holds the results of so many rows at a
    time: for results that take much more memory than the text.
    """
    out = frame.select(id_col).schema
    added = frame.sparkSession.createDataFrame([], schema).schema
    for field in added:
        out = out.add(field)
    names = [f.name for f in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(added)
        each = kernel()
        size = at_once or sys.maxsize
        for batch in (b.slice(at, size) for b in batches for at in range(0, max(b.num_rows, 1), size)):
            rows = [each(_value(text) or "") for text in batch.column(1)]
            columns = zip(*rows) if rows else [[] for _ in names]
            arrays = [pa.array(list(c), type=f.type) for c, f in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], [id_col, *names])

    return frame.select(id_col, F.col(text_col)).mapInArrow(run, out)


def _value(scalar: pa.Scalar):
    """The Python value of ``scalar``; that of a list of integers without a step for each one."""
    if isinstance(scalar, pa.ListScalar) and scalar.is_valid and pa.types.is_integer(scalar.type.value_type):
        return scalar.values.to_numpy(zero_copy_only=False).tolist()
    return scalar.as_py()
