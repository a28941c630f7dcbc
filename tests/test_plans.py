"""Physical plans: no Python in any job, and scans read only what they need."""

from __future__ import annotations

import pytest

from lakeloom.plans import audits, catalog_jobs, derived, ledger_reports
from lakeloom.workspace import check_identifier

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

READ_ONLY_JOBS = [
    derived.time_partition_keys,
    derived.events_minute_keys,
    derived.random_text,
    derived.random_float,
    ledger_reports.branch_create,
    ledger_reports.branch_commit,
    ledger_reports.branch_file_inventory,
    audits.partition_row_summary,
    audits.double_written_loads,
    audits.late_batches,
    audits.orphan_writes,
    audits.tile_ingest_validation,
]


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)


def test_summary_reads_only_the_columns_it_needs(spark, data_root):
    plan = _plan(audits.partition_row_summary(spark, f"{data_root}/sf0.001"))
    landed_scan = [line for line in plan.splitlines() if "landed_rows.parquet" in line][0]
    assert "random_float" in landed_scan and "random_text" not in landed_scan and "object_id" not in landed_scan


def test_landed_rows_are_reduced_before_meeting_loads(spark, data_root):
    plan = _plan(audits.partition_row_summary(spark, f"{data_root}/sf0.001"))
    join_at = plan.index("Join")
    assert "partial_count" in plan[join_at:]  # the partial aggregate sits below the join


def test_day_scan_reads_only_that_day(spark, data_root):
    df = catalog_jobs.scan_partitioned_day(spark, f"{data_root}/sf0.01")
    files = df.inputFiles()
    assert files and all("yyyy_mm_dd=2025-02-14" in f for f in files)


def test_a_filter_on_a_catalog_table_prunes_partitions(spark, data_root):
    df = catalog_jobs.scan_catalog_table(spark, f"{data_root}/sf0.001")
    plan = _plan(df.filter("yyyy_mm_dd = '2025-01-01'"))
    assert "PartitionFilters: [isnotnull(yyyy_mm_dd" in plan


def test_hyphenated_names_are_refused():
    with pytest.raises(ValueError):
        check_identifier("branch_2025-04-01_09-05")
    assert check_identifier("lake.t") == "`lake`.`t`"


def test_measured_broadcast_checks_the_size(spark):
    from lakeloom.operators.joins import measured_broadcast

    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    joined = spark.range(100).withColumnRenamed("id", "k").join(measured_broadcast(small, 10_000), "k", "left_semi")
    assert "BroadcastHashJoin" in _plan(joined)
    kept = measured_broadcast(big, 100)
    assert "ResolvedHint" not in kept._jdf.queryExecution().analyzed().toString()


def test_a_cluster_needs_a_shared_folder():
    from lakeloom.workspace import needs_shared_folder

    assert needs_shared_folder("spark://host:7077", "/opt/warehouse")
    assert needs_shared_folder("yarn", "file:/opt/warehouse")
    assert not needs_shared_folder("yarn", "hdfs://lake/warehouse")
    assert not needs_shared_folder("local[8]", "/opt/warehouse")
