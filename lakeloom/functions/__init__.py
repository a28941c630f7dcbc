"""Column expressions shared by the jobs. All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from lakeloom.functions.amounts import cents
from lakeloom.functions.random_values import hash32, random_float, random_text
from lakeloom.functions.time_keys import day_key, epoch_micros_utc, minute_key, with_time_keys
from lakeloom.functions.validation import (
    is_day_key,
    is_five_letters,
    is_minute_key,
    is_quadkey,
)

__all__ = [
    "cents",
    "day_key",
    "epoch_micros_utc",
    "hash32",
    "is_day_key",
    "is_five_letters",
    "is_minute_key",
    "is_quadkey",
    "minute_key",
    "random_float",
    "random_text",
    "with_time_keys",
]
