"""Tracing and taking out what failed loads left, on small lakes made up for the tests."""

from __future__ import annotations

import datetime as dt

from lakeloom.operators import catalog
from lakeloom.plans import failed_loads
from lakeloom.sources.tables import LANDED_ROW_SCHEMA
from lakeloom.workspace import unique_name

DAY = {n: dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc) for n in range(1, 21)}


def lake(spark, folder, branches, loads, rows_of):
    """Stored tables; ``rows_of`` maps a load to the days of its rows."""
    landed = [
        (load, load, day, "00-00", i, dt.datetime(2025, 1, 1), None, None)
        for load, days in rows_of.items()
        for i, day in enumerate(days)
    ]
    tables = {
        "branches": (branches, "branch_id long, repo_id long, branch_name string, source_branch string, created_at timestamp, deleted_at timestamp"),
        "loads": (loads, "load_id long, branch_id long, dataset string, status string, finished_at timestamp"),
        "commits": ([("a", 1, DAY[3]), ("b", 2, DAY[8])], "commit_id string, branch_id long, committed_at timestamp"),
        "landed_rows": (landed, LANDED_ROW_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_failed_rows_are_traced_through_deleted_branches(spark, scratch):
    branches = [
        (1, 1, "main", None, DAY[1], None),
        (2, 1, "old", "main", DAY[5], DAY[20]),
        (3, 1, "new", "old", DAY[10], None),
    ]
    loads = [
        (10, 1, "t", "failed", DAY[2]),
        (11, 2, "t", "failed", DAY[6]),
        (12, 2, "t", "failed", DAY[9]),  # after the last commit
        (13, 3, "t", "failed", None),
        (14, 3, "t", "failed", DAY[11]),  # left no rows
        (15, 1, "t", "succeeded", DAY[2]),
    ]
    lake(spark, scratch, branches, loads, {10: ["x", "x"], 11: ["x"], 12: ["x"], 13: ["x"], 15: ["x"]})
    got = failed_loads.failed_load_impact(spark, scratch)
    assert sorted(map(tuple, got.collect())) == [(1, 10, 1, 0, 2), (3, 10, 1, 2, 2), (3, 11, 2, 1, 1), (3, 13, 3, 0, 1)]


def test_cleaned_tables_are_published_without_failed_loads(spark, scratch):
    branches = [
        (1, 1, "main", None, DAY[1], None),
        (2, 1, "dev", "main", DAY[5], None),
        (3, 2, "main", None, DAY[1], None),
    ]
    loads = [
        (10, 1, "t", "failed", DAY[2]),
        (11, 1, "t", "succeeded", DAY[2]),
        (12, 1, "Odd name", "failed", DAY[2]),
        (13, 2, "t", "succeeded", DAY[6]),  # not in a main table
        (14, 3, "t", "running", None),
    ]
    lake(spark, scratch, branches, loads, {10: ["x", "", None], 11: ["x"], 12: ["x"], 13: ["x"], 14: ["x", "x"]})
    database = unique_name("cleaned")
    got = failed_loads.revert_failed_loads(spark, scratch, database)
    assert sorted(map(tuple, got.collect()), key=str) == [
        (1, "Odd name", "x", 1, 0, 1),
        (1, "t", "x", 2, 1, 1),
        (1, "t", None, 2, 0, 1),
        (2, "t", "x", 2, 2, 0),
    ]
    assert [r.load_id for r in catalog.scan_table(spark, f"{database}.repo1_t").collect()] == [11]
    assert [r.load_id for r in catalog.scan_table(spark, f"{database}.repo2_t").collect()] == [14, 14]


def test_without_loads_there_is_nothing_to_take_out(spark, scratch):
    lake(spark, scratch, [(1, 1, "main", None, DAY[1], None)], [], {})
    assert failed_loads.revert_failed_loads(spark, scratch).count() == 0
    assert failed_loads.failed_load_impact(spark, scratch).count() == 0
