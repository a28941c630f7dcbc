"""Jobs that derive columns from whole tables: partition keys, reproducible
random values, and a sample batch sized to the landed data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.random_values import random_float as random_float_col
from lakeloom.functions.random_values import random_text as random_text_col
from lakeloom.functions.time_keys import day_key, minute_key
from lakeloom.operators.generate import sample_batch
from lakeloom.plans.common import landed_rows, loads
from lakeloom.sources.tables import read_table

SEED = 42

# SQL over the input tables giving the rows the key job returns.
TIME_KEYS_PER_STORED_ROW_SQL = """
SELECT object_id, i,
       strftime(datetime_now, '%Y-%m-%d') AS day_key,
       strftime(datetime_now, '%H-%M') AS minute_key,
       coalesce(strftime(datetime_now, '%Y-%m-%d') = yyyy_mm_dd
                AND strftime(datetime_now, '%H-%M') = hh_mm, false) AS keys_match
FROM (SELECT DISTINCT ON (object_id, i) * FROM landed_rows)
"""

EVENT_MINUTE_KEYS_SQL = """
SELECT event_id, ts, strftime(ts, '%Y-%m-%d') AS yyyy_mm_dd, strftime(ts, '%H-%M') AS hh_mm
FROM events
"""

LOAD_RANDOM_TEXT_SQL = """
SELECT load_id,
       chr(97 + (('0x' || substr(md5('42:' || load_id || ':1'), 1, 8))::BIGINT % 26)::INT)
    || chr(97 + (('0x' || substr(md5('42:' || load_id || ':2'), 1, 8))::BIGINT % 26)::INT)
    || chr(97 + (('0x' || substr(md5('42:' || load_id || ':3'), 1, 8))::BIGINT % 26)::INT)
    || chr(97 + (('0x' || substr(md5('42:' || load_id || ':4'), 1, 8))::BIGINT % 26)::INT)
    || chr(97 + (('0x' || substr(md5('42:' || load_id || ':5'), 1, 8))::BIGINT % 26)::INT)
       AS random_text
FROM loads
"""

LOAD_RANDOM_FLOAT_SQL = """
SELECT load_id,
       (1 + ('0x' || substr(md5('42:' || load_id || ':f'), 1, 8))::BIGINT % 1000001) / 100.0
       AS random_float
FROM loads
"""

SAMPLE_BATCH_SQL = """
SELECT TIMESTAMP '2025-01-01 09:05:00' AS datetime_now, '2025-01-01' AS yyyy_mm_dd,
       '09-05' AS hh_mm, i,
       chr(97 + (('0x' || substr(md5('42:' || i || ':1'), 1, 8))::BIGINT % 26)::INT)
    || chr(97 + (('0x' || substr(md5('42:' || i || ':2'), 1, 8))::BIGINT % 26)::INT)
    || chr(97 + (('0x' || substr(md5('42:' || i || ':3'), 1, 8))::BIGINT % 26)::INT)
    || chr(97 + (('0x' || substr(md5('42:' || i || ':4'), 1, 8))::BIGINT % 26)::INT)
    || chr(97 + (('0x' || substr(md5('42:' || i || ':5'), 1, 8))::BIGINT % 26)::INT)
       AS random_text,
       (1 + ('0x' || substr(md5('42:' || i || ':f'), 1, 8))::BIGINT % 1000001) / 100.0
       AS random_float
FROM range((SELECT count(*) FROM landed_rows)) t(i)
"""


def time_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each distinct stored row ``(object_id, i)``: the day and minute keys
    of its batch time and whether the stored keys equal them. Writes nothing.

    Stored copies are equal in every column, so the keys are derived first and
    the narrow result is de-duplicated with a hash aggregate.
    """
    rows = landed_rows(spark, data_dir)
    day, minute = day_key("datetime_now"), minute_key("datetime_now")
    keyed = rows.select(
        "object_id",
        "i",
        day.alias("day_key"),
        minute.alias("minute_key"),
        F.coalesce((day == F.col("yyyy_mm_dd")) & (minute == F.col("hh_mm")), F.lit(False)).alias(
            "keys_match"
        ),
    )
    return keyed.distinct()


def events_minute_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day and minute keys of every event's timestamp; a narrow map, no shuffle."""
    events = read_table(spark, data_dir, "events")
    return events.select(
        "event_id", "ts", day_key("ts").alias("yyyy_mm_dd"), minute_key("ts").alias("hh_mm")
    )


def random_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible five-letter text for every load, keyed on ``load_id``."""
    return loads(spark, data_dir).select(
        "load_id", random_text_col("load_id", 5, SEED).alias("random_text")
    )


def random_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible two-decimal amount in [0.01, 10000.01] for every load."""
    return loads(spark, data_dir).select(
        "load_id", random_float_col("load_id", 0.01, 10000.01, SEED).alias("random_float")
    )


def sample_batch_job(spark: SparkSession, data_dir: str, at: str = "2025-01-01 09:05:00") -> DataFrame:
    """A sample batch with as many rows as the landed data holds, all at ``at``."""
    n = landed_rows(spark, data_dir).count()
    return sample_batch(spark, at, n, SEED)
