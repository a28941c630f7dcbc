"""A stored summary of committed data per day, kept current from new commits only."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.catalog import path_has_files
from lakeloom.operators.summaries import blank_keys_as_null
from lakeloom.plans.common import distinct_commits, landed_rows, loads, rows_of_loads
from lakeloom.plans.ledger_reports import loads_with_commit
from lakeloom.workspace import run_folder

RUN_ENDS = tuple(dt.datetime(2025, month, 1, tzinfo=dt.timezone.utc) for month in (2, 3))  # of all runs but the last

COMMITTED_ROWS_PER_DAY_SQL = """
WITH c AS (SELECT DISTINCT ON (commit_id) * FROM commits),
l AS (
  SELECT load_id, repo_id, dataset,
         (SELECT min(c.committed_at) FROM c
          WHERE c.branch_id = loads.branch_id AND c.committed_at >= loads.finished_at) AS committed_at
  FROM loads)
SELECT l.repo_id, l.dataset, nullif(r.yyyy_mm_dd, '') AS yyyy_mm_dd,
       count(DISTINCT r.load_id) AS n_loads, count(*) AS n_rows,
       count(DISTINCT (r.load_id, r.i)) AS n_records, max(l.committed_at) AS last_changed_at
FROM landed_rows r JOIN l USING (load_id) WHERE l.committed_at IS NOT NULL
GROUP BY ALL
"""


def update_day_summary(spark: SparkSession, data_dir: str, folder: str, until: dt.datetime | None = None) -> bool:
    """Add what new commits bring to the summary in ``folder``; returns whether there were any.

    New are the commits after the last one that the summary covers, up to ``until`` if
    given. A load belongs to one commit, so each run's totals are stored as they are
    and never changed. Totals are written before the row that covers their commits; if
    a run fails in between, they count for nothing and the next run adds them again.
    """
    covered = {"run": 0, "committed_at": None, "commit_id": None}
    if path_has_files(spark, f"{folder}/covered"):
        covered = spark.read.parquet(f"{folder}/covered").orderBy(F.desc("run")).first().asDict()
    new = distinct_commits(spark, data_dir).select("committed_at", "commit_id")
    if until is not None:
        new = new.where(F.col("committed_at") <= F.lit(until))
    if covered["run"]:
        last = F.struct(F.lit(covered["committed_at"]).alias("committed_at"), F.lit(covered["commit_id"]).alias("commit_id"))
        new = new.where(F.struct("committed_at", "commit_id") > last)
    newest = new.agg(F.max(F.struct("committed_at", "commit_id")).alias("last")).select("last.*").first()
    if newest.commit_id is None:
        return False

    committed = loads_with_commit(spark, data_dir).select("load_id", "commit_id").join(new, "commit_id")
    committed = committed.join(loads(spark, data_dir).select("load_id", "repo_id", "dataset"), "load_id")
    rows = blank_keys_as_null(rows_of_loads(landed_rows(spark, data_dir), committed), ["yyyy_mm_dd"])
    records = rows.groupBy("load_id", "yyyy_mm_dd", "i").agg(F.count("*").alias("copies"))
    per_load = records.groupBy("load_id", "yyyy_mm_dd").agg(F.sum("copies").alias("n_rows"), F.count("*").alias("n_records"))
    run = covered["run"] + 1
    attempt = f"{run_folder(spark, 'attempt').rsplit('-', 1)[1]}"
    per_load.join(committed, "load_id").groupBy("repo_id", "dataset", "yyyy_mm_dd").agg(
        F.count("*").alias("n_loads"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_records").alias("n_records"),
        F.max("committed_at").alias("last_changed_at"),
    ).write.parquet(f"{folder}/totals/attempt=a{attempt}")
    row = spark.createDataFrame(
        [(run, f"a{attempt}", newest.committed_at, newest.commit_id)],
        "run int, attempt string, committed_at timestamp, commit_id string",
    )
    row.coalesce(1).write.mode("append").parquet(f"{folder}/covered")
    return True


def read_day_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Loads, rows and records per repository, dataset and day, and when each day last changed."""
    totals = spark.read.parquet(f"{folder}/totals")
    covered = spark.read.parquet(f"{folder}/covered").select("attempt")
    return totals.join(covered, "attempt", "left_semi").groupBy("repo_id", "dataset", "yyyy_mm_dd").agg(
        F.sum("n_loads").alias("n_loads"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_records").alias("n_records"),
        F.max("last_changed_at").alias("last_changed_at"),
    )


def committed_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary in several runs, month by month, and return it."""
    folder = run_folder(spark, "committed_day_summary")
    for until in (*RUN_ENDS, None):
        update_day_summary(spark, data_dir, folder, until)
    return read_day_summary(spark, folder)
