"""Day and minute partition keys from a batch timestamp.

Keys are built from the timestamp's own fields (year, month, day, hour,
minute). For ``timestamp_ntz`` values those fields are the stored wall-clock
time, whatever the session time zone; ``date_format`` would instead pass the
value through the session zone and can shift it across a daylight-saving gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _padded(value: Column, width: int) -> Column:
    """Zero-padded decimal text of a non-negative integer field, never cut short."""
    text = value.cast("string")
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, "0"))


def day_key(ts: Column | str) -> Column:
    """``yyyy-MM-dd`` of the timestamp; null for a null timestamp."""
    ts = _col(ts)
    return F.concat(
        _padded(F.year(ts), 4), F.lit("-"), _padded(F.month(ts), 2), F.lit("-"), _padded(F.dayofmonth(ts), 2)
    )


def minute_key(ts: Column | str) -> Column:
    """``HH-mm`` (24-hour, zero-padded) of the timestamp; null for a null timestamp."""
    ts = _col(ts)
    return F.concat(_padded(F.hour(ts), 2), F.lit("-"), _padded(F.minute(ts), 2))


def with_time_keys(
    df: DataFrame, ts_col: str, day_col: str = "yyyy_mm_dd", minute_col: str = "hh_mm"
) -> DataFrame:
    """Add the day and minute keys of ``ts_col`` to every row."""
    return df.withColumn(day_col, day_key(ts_col)).withColumn(minute_col, minute_key(ts_col))


def utc_wall_clock(instant: Column | str) -> Column:
    """The UTC wall-clock time (``timestamp_ntz``) of an instant, in any session zone."""
    seconds = F.unix_micros(_col(instant)).cast("decimal(18,0)") / F.lit(1_000_000)
    zero = F.lit(0)
    since = F.make_dt_interval(zero, zero, zero, seconds.cast("decimal(18,6)"))
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def epoch_micros_utc(ts_ntz: Column | str) -> Column:
    """Microseconds since the epoch of a wall-clock timestamp read as UTC.

    Computed from the date and time fields, so the session zone plays no part.
    """
    ts = _col(ts_ntz)
    day_micros = F.unix_date(F.to_date(ts)).cast("bigint") * F.lit(86_400_000_000)
    hour_minute_micros = (
        F.hour(ts).cast("bigint") * 3_600_000_000 + F.minute(ts).cast("bigint") * 60_000_000
    )
    seconds = F.date_part(F.lit("SECOND"), ts)  # decimal(8,6): seconds with fraction
    return day_micros + hour_minute_micros + (seconds * 1_000_000).cast("bigint")
