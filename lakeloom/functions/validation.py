"""Validation rules for partition keys and record fields, as boolean columns.

Each rule is true for a valid value and false (never null) otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_day_key(key: Column | str) -> Column:
    """A real calendar date written ``yyyy-MM-dd``."""
    key = _col(key)
    shape = key.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    # Parsing is strict: a day or month out of range gives null.
    return F.coalesce(shape & F.try_to_date(key, "yyyy-MM-dd").isNotNull(), F.lit(False))


def is_minute_key(key: Column | str) -> Column:
    """``HH-mm`` with hour 00-23 and minute 00-59."""
    return F.coalesce(_col(key).rlike(r"^([01][0-9]|2[0-3])-[0-5][0-9]\z"), F.lit(False))


def is_five_letters(text: Column | str) -> Column:
    """Exactly five characters a-z (case and spaces matter)."""
    return F.coalesce(_col(text).rlike(r"^[a-z]{5}\z"), F.lit(False))


def is_quadkey(key: Column | str, zoom: int = 16) -> Column:
    """Exactly ``zoom`` digits 0-3 (a map tile at that zoom level)."""
    return F.coalesce(_col(key).rlike(rf"^[0-3]{{{zoom}}}\z"), F.lit(False))
