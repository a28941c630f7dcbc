"""Reproducible pseudo-random values keyed on a row id.

A value depends only on the seed and the id, never on how the rows are split
into tasks or ordered, so a generated batch is the same on any cluster size.
``h(tag)`` is the first 32 bits of the MD5 of the text ``'<seed>:<id>:<tag>'``,
read as an unsigned integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LETTERS = 26  # the lowercase ASCII letters a-z
FIRST_LETTER = 97  # code of 'a'


def hash32(seed: int, id_col: Column | str, tag: str | int) -> Column:
    """``h(tag)`` for every row, as a bigint in ``[0, 2**32)``."""
    id_col = F.col(id_col) if isinstance(id_col, str) else id_col
    text = F.concat_ws(":", F.lit(str(seed)), id_col.cast("string"), F.lit(str(tag)))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def random_text(id_col: Column | str, length: int = 5, seed: int = 42) -> Column:
    """``length`` lowercase letters; letter k is ``chr(97 + h(k) mod 26)``."""
    letters = [
        F.char(F.lit(FIRST_LETTER) + F.pmod(hash32(seed, id_col, k), F.lit(LETTERS)))
        for k in range(1, length + 1)
    ]
    return F.concat(*letters)


def random_float(
    id_col: Column | str, low: float = 0.01, high: float = 10000.01, seed: int = 42
) -> Column:
    """An amount with two decimals, uniform over the cents from ``low`` to ``high``.

    With the defaults this is ``(1 + h('f') mod 1000001) / 100``.
    """
    low_cents = round(low * 100)
    span = round(high * 100) - low_cents + 1
    drawn = F.lit(low_cents) + F.pmod(hash32(seed, id_col, "f"), F.lit(span))
    return (drawn.cast("double") / F.lit(100.0)).cast("double")
