"""Column functions: partition keys, reproducible random values, validation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakeloom.functions import (
    cents,
    day_key,
    epoch_micros_utc,
    is_day_key,
    is_five_letters,
    is_minute_key,
    is_quadkey,
    minute_key,
)
from lakeloom.functions import validation
from lakeloom.operators.generate import sample_batch


def test_keys_ignore_the_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00' AS t").select(
            day_key("t").alias("d"), minute_key("t").alias("m")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (row.d, row.m) == ("2024-03-10", "02-30")


def test_keys_of_null_are_null(spark):
    row = spark.sql("SELECT CAST(NULL AS timestamp_ntz) AS t").select(day_key("t"), minute_key("t")).first()
    assert tuple(row) == (None, None)


def test_epoch_of_wall_clock_read_as_utc(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        micros = spark.sql("SELECT timestamp_ntz'2025-01-02 03:04:05.678901' AS t").select(
            epoch_micros_utc("t")
        ).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    expected = dt.datetime(2025, 1, 2, 3, 4, 5, 678901, tzinfo=dt.timezone.utc)
    assert micros == int(expected.timestamp()) * 1_000_000 + 678901


def test_sample_batch_starts_with_the_known_values(spark):
    rows = sample_batch(spark, "2024-01-01 09:05:00", 100).orderBy("i").collect()
    assert [(r.random_text, r.random_float) for r in rows[:3]] == [
        ("itatu", 6021.13),
        ("fvgrs", 1592.43),
        ("ehhlj", 8347.21),
    ]
    amounts = [r.random_float for r in rows]
    assert (min(amounts), max(amounts), round(sum(amounts), 2)) == (45.93, 9900.18, 445839.53)
    assert {(r.yyyy_mm_dd, r.hh_mm) for r in rows} == {("2024-01-01", "09-05")}


def test_sample_batch_does_not_depend_on_task_count(spark):
    one = sample_batch(spark, "2025-01-01 09:05:00", 500, num_partitions=1)
    seven = sample_batch(spark, "2025-01-01 09:05:00", 500, num_partitions=7)
    assert one.exceptAll(seven).count() == 0 and seven.exceptAll(one).count() == 0


def test_cents_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (None,), (10000.01,)], "x double")
    assert [r[0] for r in df.select(cents("x")).collect()] == [13, 268, None, 1000001]


def test_validation_rules(spark):
    df = spark.createDataFrame(
        [
            ("2025-02-28", "23-59", "abcde", "0123012301230123"),
            ("2025-02-30", "24-00", "abcd", "0123012301230124"),
            ("2025-2-28", "9-05", "Abcde", "012301230123012"),
            (None, None, None, None),
            ("", "", " abcd", ""),
        ],
        "d string, m string, t string, q string",
    )
    got = df.select(is_day_key("d"), is_minute_key("m"), is_five_letters("t"), is_quadkey("q")).collect()
    assert [tuple(r) for r in got] == [
        (True, True, True, True),
        (False, False, False, False),
        (False, False, False, False),
        (False, False, False, False),
        (False, False, False, False),
    ]


def test_no_python_udf_in_key_expressions(spark):
    df = spark.range(3).select(F.lit("2025-01-01 00:00:00").cast("timestamp_ntz").alias("t"))
    plan = df.select(day_key("t"), minute_key("t"), epoch_micros_utc("t"))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_keys_of_early_and_late_years(spark):
    df = spark.sql(
        "SELECT timestamp_ntz'0999-01-02 03:04:00' AS a, make_timestamp_ntz(12345, 6, 7, 8, 9, 0) AS b"
    )
    row = df.select(day_key("a"), minute_key("a"), day_key("b"), minute_key("b")).first()
    assert tuple(row) == ("0999-01-02", "03-04", "12345-06-07", "08-09")


def test_day_key_rule_knows_the_calendar(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2025-02-29",), ("2025-04-31",), ("2025-00-10",), ("0000-01-01",)], "d string")  # year 0 is 1 BC, a valid proleptic date
    assert [r[0] for r in df.select(is_day_key("d")).collect()] == [True, False, False, False, True]


def test_a_trailing_newline_is_not_valid(spark):
    row = spark.createDataFrame([("abcde\n", "09-05\n", "2025-01-01\n", "0" * 16 + "\n")], "t string, m string, d string, q string")
    rules = [validation.is_five_letters("t"), validation.is_minute_key("m"), validation.is_day_key("d"), validation.is_quadkey("q")]
    assert list(row.select(*rules).first()) == [False] * 4
