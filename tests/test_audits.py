"""Audits on small lakes made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from lakeloom.plans import audits

AT = dt.datetime(2025, 1, 1)
SCHEMAS = {
    "loads": "load_id long, started_at timestamp",
    "objects": "object_id long, load_id long, logical_path string, size_bytes long",
    "landed_rows": "load_id long, object_id long, i long, yyyy_mm_dd string, hh_mm string, datetime_now timestamp_ntz, random_text string, random_float double",
}


def row(load, file, i, day="2025-01-01", minute="00-00", at=AT, text="abcde", amount=1.0):
    return load, file, i, day, minute, at, text, amount


def lake(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def result(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def started(hours, seconds=0):
    return dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours, seconds=seconds)


def test_each_bad_row_is_quarantined_for_its_first_fault(spark, scratch):
    rows = [
        row(1, 10, 1),
        row(1, 10, 1),
        row(1, 10, 2, text="abcde\n"),
        row(1, 10, 3, amount=None),
        row(1, 10, 4, amount=float("nan")),
        row(1, 10, 5, day="", text=None),
        row(1, 10, 6, minute="00-00\n"),
        row(1, 10, 7, minute="01-00"),
        row(9, 11, 8),
        row(9, 11, 9, day=None),
        row(9, 11, 9, day=None),
    ]
    data_dir = lake(spark, scratch, loads=[(1, started(0)), (1, started(0))], landed_rows=rows)
    assert result(audits.quarantine_bad_rows(spark, data_dir)) == [
        (10, 2, 1, "bad_text"),
        (10, 3, 1, "bad_amount"),
        (10, 4, 1, "bad_amount"),
        (10, 5, 1, "bad_day_key"),
        (10, 6, 1, "bad_minute_key"),
        (10, 7, 1, "key_mismatch"),
        (11, 8, 9, "unknown_load"),
        (11, 9, 9, "bad_day_key"),
    ]
    clean = audits.validated_rows(spark, data_dir).where("verdict = 'clean'")
    assert result(clean.select("object_id", "i", "reason")) == [(10, 1, None), (10, 1, None)]


def test_no_quarantine_without_bad_rows(spark, scratch):
    data_dir = lake(spark, scratch, loads=[(1, started(0))], landed_rows=[row(1, 10, 1)])
    assert result(audits.quarantine_bad_rows(spark, data_dir)) == []


def test_writes_without_a_load_record(spark, scratch):
    objects = [(10, 1, "a", 5), (20, 9, "b", 7), (20, 9, "b", 7), (21, 9, "c", 3)]
    rows = [row(1, 10, 1), row(9, 20, 1), row(8, 30, 1), row(8, 30, 2)]
    data_dir = lake(spark, scratch, loads=[(1, started(0))], objects=objects, landed_rows=rows)
    assert result(audits.orphan_writes(spark, data_dir)) == [(8, 0, 2, 0), (9, 2, 1, 10)]
    assert result(audits.unreferenced_objects(spark, data_dir)) == [(21, 9, "c", 3)]


def test_a_batch_is_late_after_more_than_a_day(spark, scratch):
    loads = [(1, started(24)), (2, started(24, 36)), (3, started(99)), (4, None)]
    rows = [row(1, 10, 1), row(2, 11, 1), row(2, 11, 2, at=AT + dt.timedelta(days=1)), row(4, 12, 1), row(9, 13, 1)]
    late = audits.late_batches(spark, lake(spark, scratch, loads=loads, landed_rows=rows))
    assert result(late.select("load_id", "earliest_batch_time", "lag_hours")) == [(2, AT, 24.01)]


def test_rows_whose_keys_disagree_with_their_batch_time(spark, scratch):
    rows = [row(1, 10, 1), row(1, 10, 2, day=None), row(1, 10, 3, day=None), row(2, 11, 1, minute="03-00")]
    rows.append(row(2, 11, 2, at=None))
    found = audits.partition_key_mismatch(spark, lake(spark, scratch, landed_rows=rows))
    assert result(found) == [
        (1, None, "00-00", "2025-01-01", "00-00", 2),
        (2, "2025-01-01", "00-00", None, None, 1),
        (2, "2025-01-01", "03-00", "2025-01-01", "00-00", 1),
    ]


def test_double_written_rows_are_dealt_by_their_number(spark, scratch, monkeypatch, capsys):
    monkeypatch.setattr(audits, "DISTINCT_ROWS_PER_TASK", 2)
    rows = [row(1, 10, 1), row(1, 11, 1), row(1, 11, 1), row(1, 11, 2), row(1, None, None), row(2, 20, 1), row(2, 21, 2)]
    found = audits.double_written_loads(spark, lake(spark, scratch, landed_rows=rows))
    assert result(found) == [(1, 3, 4, 3)]
    found.explain()
    assert "hashpartitioning(load_id" in (plan := capsys.readouterr().out) and ", 4), REPARTITION_BY_NUM" in plan
