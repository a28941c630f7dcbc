"""Ledger reports on small ledgers made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from lakeloom.plans import ledger_reports, snapshots

SCHEMAS = {
    "branches": "branch_id long, repo_id long, branch_name string, source_branch string, created_at timestamp, deleted_at timestamp",
    "commits": "commit_id string, branch_id long, parent_id string, committed_at timestamp",
    "loads": "load_id long, branch_id long, dataset string, finished_at timestamp",
    "objects": "object_id long, load_id long, size_bytes long",
    "landed_rows": "load_id long, object_id long, yyyy_mm_dd string, hh_mm string, i long, datetime_now timestamp_ntz, random_text string, random_float double",
}


def day(n):
    return dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)


def lake(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def result(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_the_latest_living_bearer_of_a_name_is_the_source(spark):
    branches = [
        (1, 1, "dev", None, day(1), None),  # outlives the next three of its name
        (2, 1, "dev", None, day(3), day(4)),
        (3, 1, "dev", None, day(5), day(6)),
        (4, 1, "dev", "dev", day(8), day(9)),  # not its own source
        (5, 1, "a", "dev", day(5), None),  # made with 3, so 3 is no source; 2 is deleted
        (6, 1, "b", "dev", day(6), None),  # 3 is deleted at that instant
        (7, 1, "c", "dev", day(3), None),
        (8, 1, "d", "Dev", day(9), None),
        (9, 2, "e", "dev", day(9), None),  # the name of another repository
        (10, 1, None, None, day(2), None),
        (11, 1, "f", "dev", dt.datetime(2025, 1, 5, 12, tzinfo=dt.timezone.utc), None),
    ]
    sources = ledger_reports.resolve_sources(spark.createDataFrame(branches, SCHEMAS["branches"]))
    got = {r.branch_id: r.source_branch_id for r in sources.collect()}
    assert got == {1: None, 2: None, 3: None, 4: 1, 5: 1, 6: 1, 7: 1, 8: None, 9: None, 10: None, 11: 3}


def small_ledger(first_commit_at, **changed):
    row = ("2025-01-01", "00-00", 1, None, None, None)
    tables = {
        "commits": [
            ("a", 1, None, first_commit_at),
            ("b", 1, "a", day(4)),
            ("b", 1, "a", day(4)),
            ("c", 2, "b", day(6)),
            ("d", 3, "missing", day(6)),
        ],
        "loads": [(1, 1, "x", day(1)), (2, 1, "x", day(3)), (3, 2, "y", day(6)), (4, 1, "x", day(5)), (5, 1, "x", None)],
        "objects": [(10, 1, 5), (10, 1, 5), (11, 1, 0), (12, 2, 7), (13, 3, 1), (14, 4, 9), (15, 5, 9)],
        "landed_rows": [(1, 10, *row), (1, 10, *row), (2, 12, *row), (4, 14, *row)],
    }
    return tables | changed


def test_commits_hold_what_their_ancestors_hold(spark, scratch):
    data_dir = lake(spark, scratch, **small_ledger(day(2)))
    assert result(snapshots.commit_snapshot_files(spark, data_dir)) == [
        ("a", "x", 2, 2, 5),
        ("b", "x", 3, 3, 12),
        ("c", "x", 3, 3, 12),
        ("c", "y", 1, 0, 1),
    ]


def test_commits_in_a_cycle_count_once(spark, scratch):
    commits = [("a", 1, "c", day(2)), ("b", 9, "a", day(2)), ("c", 9, "b", day(2)), ("e", 1, "b", day(4))]
    data_dir = lake(spark, scratch, **small_ledger(day(2), commits=commits))
    held = [(c, "x", 2, 2, 5) for c in "abc"]
    assert result(snapshots.commit_snapshot_files(spark, data_dir)) == [*held, ("e", "x", 3, 3, 12)]


def test_parents_made_later_count_too(spark, scratch):
    commits = [("a", 1, "b", day(2)), ("b", 1, "a", day(4))]  # each is the other's parent
    loads = [(1, 1, "x", day(1)), (2, 1, "x", day(3))]
    objects = [(10, 1, 5), (20, 2, 7)]
    data_dir = lake(spark, scratch, commits=commits, loads=loads, objects=objects, landed_rows=[])
    assert result(snapshots.commit_snapshot_files(spark, data_dir)) == [("a", "x", 2, 0, 12), ("b", "x", 2, 0, 12)]


def test_an_empty_ledger_has_no_snapshots(spark, scratch):
    data_dir = lake(spark, scratch, commits=[], loads=[], objects=[], landed_rows=[])
    assert result(snapshots.commit_snapshot_files(spark, data_dir)) == []
