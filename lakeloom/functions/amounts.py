"""Amounts in integer cents, so that sums do not depend on summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(amount: Column | str) -> Column:
    """``round(amount * 100)`` (half away from zero) as a bigint; null stays null."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.round(amount * F.lit(100)).cast("bigint")
