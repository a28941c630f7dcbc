"""Upkeep of a versioned lake: merging audited branches, compacting small files,
and finding files that no branch needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.time_keys import day_key, minute_key
from lakeloom.operators.asof import asof_join
from lakeloom.operators.chains import with_ancestors
from lakeloom.operators.checks import reconcile_report, require
from lakeloom.operators.joins import measured_broadcast
from lakeloom.operators.sinks import write_partitioned
from lakeloom.operators.summaries import blank_keys_as_null
from lakeloom.plans.common import distinct_commits, distinct_objects, freeze, landed_rows, loads
from lakeloom.plans.ledger_reports import resolve_sources
from lakeloom.sources.tables import LANDED_ROW_SCHEMA, read_table
from lakeloom.workspace import run_folder

# A day of fewer than 500,000 rows fits one file.
SMALL_DAYS_IN_ONE_FILE_SQL = """
SELECT nullif(yyyy_mm_dd, '') AS yyyy_mm_dd, count(*) AS n_rows, sum(i)::BIGINT AS sum_i,
       count(DISTINCT object_id) AS files_before, 1 AS files_after
FROM landed_rows GROUP BY 1
"""

FILES_NO_LIVE_BRANCH_NEEDS_SQL = """
WITH RECURSIVE src AS (
  SELECT b.branch_id, b.created_at, arg_max(s.branch_id, (s.created_at, s.branch_id)) AS source_id
  FROM branches b JOIN branches s
    ON s.repo_id = b.repo_id AND s.branch_name = b.source_branch AND s.created_at < b.created_at
   AND (s.deleted_at IS NULL OR s.deleted_at > b.created_at)
  GROUP BY b.branch_id, b.created_at),
live AS (SELECT branch_id FROM branches WHERE deleted_at IS NULL),
kept AS (SELECT branch_id FROM live UNION SELECT src.source_id FROM kept JOIN src USING (branch_id)),
frozen AS (
  SELECT src.source_id AS branch_id, max(c.committed_at) AS until
  FROM kept JOIN src USING (branch_id)
  JOIN commits c ON c.branch_id = src.source_id AND c.committed_at <= src.created_at
  GROUP BY 1),
needed AS (
  SELECT l.load_id FROM loads l LEFT JOIN frozen f USING (branch_id)
  WHERE l.branch_id IN (SELECT branch_id FROM live) OR l.finished_at <= f.until),
o AS (SELECT DISTINCT ON (object_id) * FROM objects)
SELECT o.object_id, o.load_id, l.branch_id, o.physical_address, o.size_bytes
FROM o LEFT JOIN loads l USING (load_id)
WHERE o.load_id NOT IN (SELECT load_id FROM needed)
  AND o.physical_address NOT IN (SELECT physical_address FROM o JOIN needed USING (load_id))
"""

BRANCH_VERDICTS_SQL = """
WITH r AS (
  SELECT load_id, count(*) AS n,
         bool_or(coalesce(yyyy_mm_dd <> strftime(datetime_now, '%Y-%m-%d')
                          OR hh_mm <> strftime(datetime_now, '%H-%M'), true)) AS off
  FROM landed_rows GROUP BY load_id),
b AS (
  SELECT l.branch_id, coalesce(sum(r.n), 0)::BIGINT AS n, bool_or(l.status <> 'succeeded') AS bad,
         bool_or(coalesce(r.off, false)) AS off
  FROM loads l LEFT JOIN r USING (load_id) GROUP BY l.branch_id),
v AS (
  SELECT x.branch_id, x.repo_id, coalesce(b.n, 0) AS n_rows,
         CASE WHEN x.deleted_at IS NOT NULL THEN 'deleted' WHEN coalesce(b.n, 0) = 0 THEN 'empty'
              WHEN b.bad THEN 'bad_load' WHEN b.off THEN 'key_mismatch' ELSE 'merged' END AS verdict
  FROM branches x LEFT JOIN b USING (branch_id) WHERE x.source_branch IS NOT NULL)
SELECT branch_id, repo_id, verdict, n_rows, CASE verdict WHEN 'merged' THEN n_rows ELSE 0 END AS merged_rows
FROM v
"""


def compact_day_files(spark: SparkSession, data_dir: str, rows_per_file: int = 500_000) -> DataFrame:
    """Rewrite the landed rows, stored in many small files, as few files per day.

    A day's rows are dealt to one file for each ``rows_per_file`` of them, so a
    large day is written by several tasks. The old files stay as they are, and
    the job fails unless the new table has as many rows.
    """
    rows = blank_keys_as_null(landed_rows(spark, data_dir), ["yyyy_mm_dd"])
    folder = run_folder(spark, "compact_day_files")
    day = F.coalesce("yyyy_mm_dd", F.lit(""))
    files = F.expr(f"1 + count(*) div {rows_per_file}").alias("files")
    days = freeze(rows.groupBy(day.alias("day")).agg(files), f"{folder}/days")
    place = F.pmod(F.xxhash64(*rows.columns), F.col("files"))
    dealt = rows.join(measured_broadcast(days), day == days["day"]).withColumn("place", place)
    (
        dealt.repartition("yyyy_mm_dd", "place")
        .select(*rows.columns)
        .write.option("maxRecordsPerFile", 2 * rows_per_file)
        .partitionBy("yyyy_mm_dd")
        .parquet(f"{folder}/compacted")
    )
    compacted = spark.read.schema(LANDED_ROW_SCHEMA).parquet(f"{folder}/compacted")
    require(reconcile_report(rows, compacted, allow_empty=True), "rows before and after compaction")
    per_file = compacted.groupBy("yyyy_mm_dd", "object_id", F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("n"), F.sum("i").alias("sum_i")
    )
    return per_file.groupBy("yyyy_mm_dd").agg(
        F.sum("n").alias("n_rows"),
        F.sum("sum_i").alias("sum_i"),
        F.count_distinct("object_id").alias("files_before"),
        F.count_distinct("file").alias("files_after"),
    )


def expired_branch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored files that no live branch needs, as its own or as inherited data.

    A branch inherits what its source had committed when the branch was made, and
    what the source itself had inherited. Files at the address of a needed one are
    left out. Nothing is deleted.
    """
    branches = read_table(spark, data_dir, "branches")
    load_table = loads(spark, data_dir).select("load_id", "branch_id", "finished_at")
    sources = freeze(
        resolve_sources(branches).where("source_branch_id is not null"),
        f"{run_folder(spark, 'expired_branch_files')}/sources",
    )
    live = branches.where("deleted_at is null").select("branch_id")
    kept = with_ancestors(
        sources.select(F.col("branch_id").alias("node"), F.col("source_branch_id").alias("parent")),
        live.select(F.col("branch_id").alias("node")),
    )
    commits = distinct_commits(spark, data_dir).select(F.col("branch_id").alias("on"), "commit_id", "committed_at")
    frozen = asof_join(
        sources.join(kept.select(F.col("node").alias("branch_id")), "branch_id", "left_semi"),
        commits,
        query_key="source_branch_id",
        query_time="created_at",
        event_key="on",
        event_time="committed_at",
        tie_break=["commit_id"],
        values=["committed_at"],
    )
    until = frozen.groupBy(F.col("source_branch_id").alias("branch_id")).agg(F.max("committed_at").alias("until"))
    needed = (
        load_table.join(live.distinct().withColumn("live", F.lit(True)), "branch_id", "left")
        .join(until, "branch_id", "left")
        .where("live or finished_at <= until")
        .select("load_id", F.lit(True).alias("needed"))
    )
    files = distinct_objects(spark, data_dir).join(needed, "load_id", "left")
    held = files.where("needed").select("physical_address").distinct()
    return (
        files.where("needed is null")
        .join(held, "physical_address", "left_anti")
        .join(load_table.select("load_id", "branch_id"), "load_id", "left")
        .select("object_id", "load_id", "branch_id", "physical_address", "size_bytes")
    )


def audited_branch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the branches whose loads pass the audit into their repository's main table.

    The main tables start with the rows of branches that have no source. A branch
    is merged wholly or, with the first reason as its verdict, not at all; its own
    rows stay where they are.
    """
    rows = landed_rows(spark, data_dir)
    folder = run_folder(spark, "audited_branch_merge")
    agrees = (F.col("yyyy_mm_dd") == day_key("datetime_now")) & (F.col("hh_mm") == minute_key("datetime_now"))
    per_load = rows.groupBy("load_id").agg(
        F.count("*").alias("n"), F.bool_or(~F.coalesce(agrees, F.lit(False))).alias("off")
    )
    load_table = loads(spark, data_dir).select("load_id", "branch_id", "status")
    per_branch = load_table.join(per_load, "load_id", "left").groupBy("branch_id").agg(
        F.sum("n").alias("n"), F.bool_or(F.col("status") != "succeeded").alias("bad"), F.bool_or("off").alias("off")
    )
    verdict = (
        F.when(F.col("source_branch").isNull(), "main")
        .when(F.col("deleted_at").isNotNull(), "deleted")
        .when(F.col("n").isNull(), "empty")
        .when(F.col("bad"), "bad_load")
        .when(F.col("off"), "key_mismatch")
        .otherwise("merged")
    )
    judged = read_table(spark, data_dir, "branches").join(per_branch, "branch_id", "left")
    n_rows = F.coalesce("n", F.lit(0)).alias("n_rows")
    judged = freeze(judged.select("branch_id", "repo_id", verdict.alias("verdict"), n_rows), f"{folder}/verdicts")

    taken = judged.where("verdict in ('main', 'merged')").select("branch_id", "repo_id")
    taken = load_table.select("load_id", "branch_id").join(taken, "branch_id")
    merged = rows.join(measured_broadcast(taken), "load_id").select(*rows.columns, "branch_id", "repo_id")
    write_partitioned(merged, f"{folder}/main", ["repo_id"])
    main = spark.read.schema(T.StructType(merged.schema.fields)).parquet(f"{folder}/main")
    found = main.groupBy("branch_id").agg(F.count("*").alias("found"))
    return judged.where("verdict <> 'main'").join(found, "branch_id", "left").select(
        "branch_id", "repo_id", "verdict", "n_rows", F.coalesce("found", F.lit(0)).alias("merged_rows")
    )
