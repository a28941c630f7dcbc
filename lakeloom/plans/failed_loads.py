"""What failed loads left behind: who still reads it, and taking it out."""

from __future__ import annotations

import hashlib
import re
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import catalog
from lakeloom.operators.asof import asof_join
from lakeloom.operators.chains import totals_to_root, walk_to_root
from lakeloom.operators.joins import measured_broadcast
from lakeloom.operators.summaries import blank_keys_as_null
from lakeloom.operators.versions import NothingToCommit, Repository
from lakeloom.plans.common import distinct_commits, freeze, landed_rows, loads, rows_of_loads
from lakeloom.plans.ledger_reports import resolve_sources
from lakeloom.sources.tables import read_table
from lakeloom.workspace import check_identifier, run_folder, sql_string, unique_name

AT_ONCE = 4  # repositories that are cleaned at the same time

FAILED_LOADS_SEEN_BY_LIVE_BRANCHES_SQL = """
WITH RECURSIVE src AS (
  SELECT b.branch_id, b.created_at, arg_max(s.branch_id, (s.created_at, s.branch_id)) AS source_id
  FROM branches b JOIN branches s
    ON s.repo_id = b.repo_id AND s.branch_name = b.source_branch AND s.created_at < b.created_at
   AND (s.deleted_at IS NULL OR s.deleted_at > b.created_at)
  GROUP BY b.branch_id, b.created_at),
u AS (
  SELECT src.branch_id, source_id, max(c.committed_at) AS until
  FROM src LEFT JOIN commits c ON c.branch_id = source_id AND c.committed_at <= src.created_at
  GROUP BY ALL),
f AS (
  SELECT load_id, branch_id, finished_at, count(*) AS n_rows
  FROM loads JOIN landed_rows USING (load_id) WHERE status = 'failed' GROUP BY ALL),
sees(branch_id, load_id, generations) AS (
  SELECT branch_id, load_id, 0::BIGINT FROM f
  UNION ALL
  SELECT u.branch_id, s.load_id, s.generations + 1
  FROM sees s JOIN u ON u.source_id = s.branch_id JOIN f USING (load_id)
  WHERE s.generations > 0 OR f.finished_at <= u.until)
SELECT s.branch_id, s.load_id, f.branch_id AS origin_branch_id, s.generations, f.n_rows
FROM sees s JOIN f USING (load_id) JOIN branches b ON b.branch_id = s.branch_id WHERE b.deleted_at IS NULL
"""

MAIN_ROWS_WITH_AND_WITHOUT_FAILED_LOADS_SQL = """
SELECT b.repo_id, l.dataset, nullif(r.yyyy_mm_dd, '') AS yyyy_mm_dd, count(*) AS rows_before,
       count(*) FILTER (l.status <> 'failed') AS rows_after,
       count(DISTINCT l.load_id) FILTER (l.status = 'failed') AS n_reverted
FROM landed_rows r JOIN loads l USING (load_id) JOIN branches b USING (branch_id)
WHERE b.source_branch IS NULL GROUP BY ALL
"""


def failed_load_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live branch with each failed load whose rows it reads, and where it has them from.

    A branch inherits what its source had committed when the branch was made, and all
    that the source had inherited. ``generations`` counts the sources from the branch
    to the one that the load wrote to.
    """
    folder = run_folder(spark, "failed_load_impact")
    failed = loads(spark, data_dir).where("status = 'failed'").select("load_id", "branch_id", "finished_at")
    n_rows = rows_of_loads(landed_rows(spark, data_dir), failed).groupBy("load_id").agg(F.count("*").alias("n_rows"))
    failed = freeze(failed.join(n_rows, "load_id").withColumnRenamed("branch_id", "origin_branch_id"), f"{folder}/failed")

    branches = read_table(spark, data_dir, "branches")
    sources = freeze(resolve_sources(branches).select("branch_id", "created_at", "source_branch_id"), f"{folder}/sources")
    commits = distinct_commits(spark, data_dir).select(F.col("branch_id").alias("on"), "commit_id", "committed_at")
    held = asof_join(
        sources.where("source_branch_id is not null"),
        commits,
        query_key="source_branch_id",
        query_time="created_at",
        event_key="on",
        event_time="committed_at",
        tie_break=["commit_id"],
        values=["committed_at"],
    )
    passed_on = held.join(
        failed, (F.col("source_branch_id") == F.col("origin_branch_id")) & (F.col("finished_at") <= F.col("committed_at"))
    )
    links = sources.select(F.col("branch_id").alias("node"), F.col("source_branch_id").alias("parent"))
    first_heirs = passed_on.select(F.col("branch_id").alias("node"), "load_id", "n_rows")
    inherited = totals_to_root(links, first_heirs, "load_id", {"n_rows": F.max}).select("node", "load_id")
    own = failed.select(F.col("origin_branch_id").alias("node"), "load_id")
    live = branches.where("deleted_at is null").select(F.col("branch_id").alias("node"))
    depths = freeze(walk_to_root(links).select("node", "steps"), f"{folder}/depths")
    origin_depths = depths.select(F.col("node").alias("origin_branch_id"), F.col("steps").alias("origin_steps"))
    return (
        own.union(inherited)
        .join(live, "node", "left_semi")
        .join(failed, "load_id")
        .join(depths, "node")
        .join(origin_depths, "origin_branch_id")
        .select(
            F.col("node").alias("branch_id"),
            "load_id",
            "origin_branch_id",
            (F.col("steps") - F.col("origin_steps")).alias("generations"),
            "n_rows",
        )
    )


def take_out_failed(repo: Repository, branch: str, failed: DataFrame) -> str | None:
    """Commit ``branch`` without the writes ``failed``; None if it holds none of them."""
    try:
        return repo.commit(branch, "failed loads taken out", without=failed)
    except NothingToCommit:
        return None


def table_name(dataset: str) -> str:
    """A catalog name for ``dataset``: its own if that is a plain one."""
    plain = re.fullmatch(r"[a-z][a-z0-9_]*", dataset)
    return dataset if plain else f"dataset_{hashlib.md5(dataset.encode()).hexdigest()}"


def revert_failed_loads(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Take the rows of failed loads out of every repository's main tables, and report both states.

    The rows of failed loads are stored as writes of their own, so a commit takes them
    out without rewriting data and the commit before still reads as it did. The cleaned
    tables are published in ``database`` as ``repo<id>_<dataset>``.
    """
    folder = run_folder(spark, "revert_failed_loads")
    repo = Repository.create(spark, f"{folder}/repo")
    roots = read_table(spark, data_dir, "branches").where("source_branch is null").select("branch_id", "repo_id")
    state = F.when(F.col("status") == "failed", "failed").otherwise("kept")
    mains = loads(spark, data_dir).select("load_id", "branch_id", "dataset", state.alias("state")).join(roots, "branch_id")
    mains = mains.select("load_id", "repo_id", "dataset", F.concat_ws("-", "repo_id", "state").alias("part"))

    rows = landed_rows(spark, data_dir).join(measured_broadcast(mains), "load_id")
    parts = mains.select(F.col("part").alias("write_id"), F.concat(F.lit("repo"), "repo_id").alias("branch")).distinct()
    repo.create_branches(parts)
    writes = repo.write_many("batches", rows.drop("repo_id"), ["dataset"], "part", parts)
    failed = freeze(writes.where("given like '%-failed'").select("write_id"), f"{folder}/failed")

    database = database or unique_name("cleaned")
    catalog.create_database(spark, database, f"{folder}/{database}.db")
    columns = ", ".join(f"`{c}`" for c in landed_rows(spark, data_dir).columns)

    def clean(branch: str) -> list[DataFrame]:
        first = repo.commit(branch, "all loads")
        last = take_out_failed(repo, branch, failed) or first
        store = f"{database}.{branch}"
        repo.publish(branch, "batches", store, committed=True)
        for dataset in (r.dataset for r in catalog.scan_table(spark, store).select("dataset").distinct().collect()):
            view = check_identifier(f"{store}_{table_name(dataset)}")
            rows = f"SELECT {columns} FROM {check_identifier(store)} WHERE dataset = {sql_string(dataset)}"
            spark.sql(f"CREATE VIEW {view} AS {rows}")
        repo_id = F.lit(branch.removeprefix("repo")).cast("long").alias("repo_id")
        return [
            repo.read(branch, "batches", commit=commit).select(
                repo_id, "dataset", "yyyy_mm_dd", "load_id", F.lit(before).alias("before")
            )
            for commit, before in ((first, 1), (last, 0))
        ]

    branches = [r.branch for r in repo.writes().select("branch").distinct().collect()]  # one for each repository
    with ThreadPoolExecutor(max_workers=AT_ONCE) as pool:
        states = [state for both in pool.map(clean, branches) for state in both]
    if not states:
        return spark.createDataFrame(
            [], "repo_id long, dataset string, yyyy_mm_dd string, rows_before long, rows_after long, n_reverted long"
        )
    day = ["repo_id", "dataset", "yyyy_mm_dd"]
    per_load = blank_keys_as_null(reduce(DataFrame.union, states), ["yyyy_mm_dd"]).groupBy(*day, "load_id").agg(
        F.sum("before").alias("rows_before"), F.sum(1 - F.col("before")).alias("rows_after")
    )
    return per_load.groupBy(*day).agg(
        F.sum("rows_before").alias("rows_before"),
        F.sum("rows_after").alias("rows_after"),
        F.count_if(F.col("rows_after") < F.col("rows_before")).alias("n_reverted"),
    )
