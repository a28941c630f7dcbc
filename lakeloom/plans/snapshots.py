"""What the commits of a versioned lake hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.chains import totals_to_root
from lakeloom.operators.checks import CheckFailed
from lakeloom.plans.common import distinct_commits, distinct_objects, landed_rows
from lakeloom.plans.ledger_reports import commits_with_parent, loads_with_commit

FILES_HELD_BY_EACH_COMMIT_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT ON (commit_id) * FROM commits),
owner AS (
  SELECT l.load_id, l.dataset,
         (SELECT arg_min(c.commit_id, (c.committed_at, c.commit_id)) FROM c
          WHERE c.branch_id = l.branch_id AND c.committed_at >= l.finished_at) AS commit_id
  FROM loads l WHERE l.finished_at IS NOT NULL),
walk(start, cur) AS (
  SELECT commit_id, commit_id FROM c
  UNION
  SELECT w.start, p.commit_id FROM walk w JOIN c ON c.commit_id = w.cur JOIN c p ON p.commit_id = c.parent_id),
o AS (SELECT DISTINCT ON (object_id) * FROM objects),
r AS (SELECT object_id, count(*) AS n FROM landed_rows GROUP BY object_id)
SELECT w.start AS commit_id, owner.dataset, count(*) AS n_files,
       coalesce(sum(r.n), 0)::BIGINT AS n_rows, sum(o.size_bytes)::BIGINT AS total_bytes
FROM walk w JOIN owner ON owner.commit_id = w.cur JOIN o USING (load_id) LEFT JOIN r USING (object_id)
GROUP BY w.start, owner.dataset
"""


def commit_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, rows and bytes that each commit holds per dataset, inherited ones included.

    Fails if a load finished after the commit it belongs to was made: then a later
    load changed what had been frozen. Commits may be each other's parents; each
    counts once.
    """
    rows = landed_rows(spark, data_dir).groupBy("object_id").agg(F.count("*").alias("n_rows"))
    files = distinct_objects(spark, data_dir).select("object_id", "load_id", "size_bytes")
    own = (
        files.join(loads_with_commit(spark, data_dir), "load_id")
        .join(rows, "object_id", "left")
        .groupBy(F.col("commit_id").alias("node"), "dataset")
        .agg(
            F.count("*").alias("n_files"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("finished_at").alias("last_load"),
        )
    )
    changed = own.join(distinct_commits(spark, data_dir), F.col("node") == F.col("commit_id")).where("last_load > committed_at")
    examples = [r.commit_id for r in changed.select("commit_id").limit(5).collect()]
    if examples:
        raise CheckFailed(f"later loads changed the commits {examples}")
    totals = {"n_files": F.sum, "n_rows": F.sum, "total_bytes": F.sum}
    held = totals_to_root(commits_with_parent(spark, data_dir), own.drop("last_load"), "dataset", totals)
    return held.withColumnRenamed("node", "commit_id")
