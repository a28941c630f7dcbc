"""Upkeep jobs on small lakes made up for the tests."""

from __future__ import annotations

import datetime as dt

from lakeloom.operators.chains import with_ancestors
from lakeloom.plans import loading, upkeep
from lakeloom.workspace import unique_name


def day(n):
    return dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc)


def test_with_ancestors_follows_long_chains(spark):
    nodes = spark.createDataFrame([(n, n - 1 if n % 20 else None) for n in range(60)], "node int, parent int")
    found = with_ancestors(nodes, spark.createDataFrame([(13,), (37,), (99,)], "node int"))
    assert sorted(r.node for r in found.collect()) == [*range(14), *range(20, 38), 99]


def test_inherited_files_are_kept(spark, scratch):
    branches = [
        (1, 1, "main", None, day(1), None),
        (2, 1, "old", "main", day(5), day(20)),  # deleted, but the source of 3
        (3, 1, "new", "old", day(10), None),
        (4, 1, "gone", "main", day(6), day(7)),
    ]
    load_rows = [(10, 2, day(6)), (11, 2, day(9)), (12, 4, day(6)), (13, 3, None), (14, 2, None)]
    objects = [(100 + n, load, f"file-{n}", 5) for n, load in enumerate([10, 11, 12, 13, 14, 99])]
    objects += [objects[2], (110, 12, "file-0", 5)]  # a repeated row; a file that load 10 needs too
    tables = {
        "branches": (branches, "branch_id long, repo_id long, branch_name string, source_branch string, created_at timestamp, deleted_at timestamp"),
        "loads": (load_rows, "load_id long, branch_id long, finished_at timestamp"),
        "commits": ([("a", 2, day(8)), ("b", 2, day(12))], "commit_id string, branch_id long, committed_at timestamp"),
        "objects": (objects, "object_id long, load_id long, physical_address string, size_bytes long"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    got = upkeep.expired_branch_files(spark, scratch).select("object_id", "branch_id").collect()
    assert sorted(map(tuple, got)) == [(101, 2), (102, 4), (104, 2), (105, None)]


def test_a_large_day_is_dealt_to_several_files(spark, data_root):
    days = upkeep.compact_day_files(spark, f"{data_root}/sf0.001", rows_per_file=200).collect()
    assert max(r.files_after for r in days) > 1
    assert all(1 <= r.files_after <= 1 + r.n_rows / 200 for r in days)


def test_a_second_load_adds_to_the_callers_table(spark, data_root, scratch):
    database, data_dir = unique_name("own"), f"{data_root}/sf0.001"
    once = loading.generate_table_load(spark, data_dir, database).agg({"n_rows": "sum"}).first()[0]
    assert loading.generate_table_load(spark, data_dir, database).agg({"n_rows": "sum"}).first()[0] == 2 * once
