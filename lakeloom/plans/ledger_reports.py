"""Reports over the version ledger: branch sources and heads, commit chains,
what each commit froze, and what each branch's workspace holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.functions.amounts import cents
from lakeloom.operators.asof import asof_join
from lakeloom.operators.chains import walk_to_root
from lakeloom.operators.summaries import blank_keys_as_null
from lakeloom.plans.common import distinct_commits, distinct_objects, landed_rows, loads
from lakeloom.sources.tables import PARTITION_KEYS, read_table

# ------------------------------------------------- the results, stated in SQL

BRANCH_HEADS_SQL = """
WITH c AS (SELECT DISTINCT ON (commit_id) * FROM commits),
h AS (SELECT branch_id, arg_max(commit_id, (committed_at, commit_id)) AS head_commit_id,
             count(*) AS n_commits FROM c GROUP BY branch_id)
SELECT b.branch_id, h.head_commit_id, coalesce(h.n_commits, 0) AS n_commits
FROM branches b LEFT JOIN h USING (branch_id)
"""

BRANCH_SOURCES_AND_BASE_COMMITS_SQL = """
WITH c AS (SELECT DISTINCT ON (commit_id) * FROM commits),
src AS (
  SELECT b.branch_id, b.created_at,
         arg_max(s.branch_id, (s.created_at, s.branch_id)) AS source_branch_id
  FROM branches b LEFT JOIN branches s
    ON s.repo_id = b.repo_id AND s.branch_name = b.source_branch
   AND s.branch_id <> b.branch_id AND s.created_at < b.created_at
   AND (s.deleted_at IS NULL OR s.deleted_at > b.created_at)
  WHERE b.source_branch IS NOT NULL
  GROUP BY b.branch_id, b.created_at)
SELECT src.branch_id, src.source_branch_id,
       (SELECT arg_max(c.commit_id, (c.committed_at, c.commit_id)) FROM c
        WHERE c.branch_id = src.source_branch_id AND c.committed_at <= src.created_at)
       AS base_commit_id
FROM src
"""

COMMITS_WITH_LOADS_SQL = """
WITH c AS (SELECT DISTINCT ON (commit_id) * FROM commits),
owner AS (
  SELECT l.load_id,
         (SELECT arg_min(c.commit_id, (c.committed_at, c.commit_id)) FROM c
          WHERE c.branch_id = l.branch_id AND c.committed_at >= l.finished_at) AS commit_id
  FROM loads l WHERE l.finished_at IS NOT NULL),
r AS (SELECT load_id, count(*) AS n FROM landed_rows GROUP BY load_id)
SELECT c.commit_id, c.branch_id, count(owner.load_id) AS n_loads,
       coalesce(sum(r.n), 0)::BIGINT AS n_rows
FROM c LEFT JOIN owner USING (commit_id) LEFT JOIN r USING (load_id)
GROUP BY c.commit_id, c.branch_id
"""

WORKSPACE_AND_COMMITTED_ROWS_SQL = """
WITH last_commit AS (SELECT branch_id, max(committed_at) AS at FROM commits GROUP BY branch_id),
r AS (SELECT load_id, count(*) AS n FROM landed_rows GROUP BY load_id),
per_load AS (
  SELECT l.branch_id, coalesce(r.n, 0) AS n,
         coalesce(l.finished_at IS NOT NULL AND l.finished_at <= lc.at, false) AS committed
  FROM loads l LEFT JOIN r USING (load_id) LEFT JOIN last_commit lc USING (branch_id))
SELECT branch_id, sum(n)::BIGINT AS workspace_rows,
       sum(CASE WHEN committed THEN n ELSE 0 END)::BIGINT AS committed_rows,
       (sum(n) - sum(CASE WHEN committed THEN n ELSE 0 END))::BIGINT AS uncommitted_rows
FROM per_load GROUP BY branch_id
"""

WORKSPACE_FILES_SQL = """
WITH o AS (SELECT DISTINCT ON (object_id) * FROM objects),
last_commit AS (SELECT branch_id, max(committed_at) AS at FROM commits GROUP BY branch_id),
r AS (SELECT object_id, count(*) AS n FROM landed_rows GROUP BY object_id)
SELECT o.object_id, l.branch_id, o.logical_path, o.size_bytes, coalesce(r.n, 0) AS n_rows,
       coalesce(l.finished_at IS NOT NULL AND l.finished_at <= lc.at, false) AS committed
FROM o JOIN loads l USING (load_id) LEFT JOIN r USING (object_id)
LEFT JOIN last_commit lc ON lc.branch_id = l.branch_id
"""

OWN_ROWS_PER_BRANCH_PARTITION_SQL = """
SELECT l.branch_id, nullif(r.yyyy_mm_dd, '') AS yyyy_mm_dd, nullif(r.hh_mm, '') AS hh_mm,
       count(*) AS n_rows, sum(r.i)::BIGINT AS sum_i,
       sum(round(r.random_float * 100)::BIGINT)::BIGINT AS sum_cents
FROM landed_rows r JOIN loads l USING (load_id)
GROUP BY ALL
"""

BRANCH_ROW_COUNTS_SQL = """
WITH n AS (SELECT l.branch_id, count(*) AS n FROM landed_rows r JOIN loads l USING (load_id)
           GROUP BY l.branch_id)
SELECT b.branch_id, coalesce(n.n, 0) AS n_rows, coalesce(n.n, 0) > 0 AS passed
FROM branches b LEFT JOIN n USING (branch_id)
"""

COMMIT_DEPTHS_AND_ROOTS_SQL = """
WITH RECURSIVE c AS (SELECT DISTINCT ON (commit_id) commit_id, parent_id FROM commits),
p AS (SELECT c.commit_id, k.commit_id AS parent FROM c LEFT JOIN c k ON k.commit_id = c.parent_id),
walk(start, cur, depth) AS (
  SELECT commit_id, commit_id, 0 FROM p
  UNION ALL
  SELECT w.start, p.parent, w.depth + 1 FROM walk w JOIN p ON p.commit_id = w.cur
  WHERE p.parent IS NOT NULL AND w.depth < (SELECT count(*) FROM c))
SELECT start AS commit_id,
       CASE WHEN max(depth) < (SELECT count(*) FROM c) THEN max(depth) END AS depth,
       CASE WHEN max(depth) < (SELECT count(*) FROM c) THEN arg_max(cur, depth) END AS root_id
FROM walk GROUP BY start
"""

BRANCH_GENERATIONS_SQL = """
WITH RECURSIVE src AS (
  SELECT b.branch_id, b.source_branch,
         arg_max(s.branch_id, (s.created_at, s.branch_id)) AS source_branch_id
  FROM branches b LEFT JOIN branches s
    ON s.repo_id = b.repo_id AND s.branch_name = b.source_branch
   AND s.branch_id <> b.branch_id AND s.created_at < b.created_at
   AND (s.deleted_at IS NULL OR s.deleted_at > b.created_at)
  GROUP BY b.branch_id, b.source_branch),
walk(start, cur, gen) AS (
  SELECT branch_id, branch_id, 0 FROM src
  UNION ALL
  SELECT w.start, s.source_branch_id, w.gen + 1 FROM walk w JOIN src s ON s.branch_id = w.cur
  WHERE s.source_branch_id IS NOT NULL AND w.gen < (SELECT count(*) FROM src)),
ends AS (SELECT start, max(gen) AS gen, arg_max(cur, gen) AS root FROM walk GROUP BY start)
SELECT e.start AS branch_id,
       CASE WHEN s.source_branch IS NULL THEN e.gen END AS generations,
       CASE WHEN s.source_branch IS NULL THEN e.root END AS root_branch_id,
       s.source_branch IS NULL AS resolved
FROM ends e JOIN src s ON s.branch_id = e.root
"""

# ------------------------------------------------------------------- helpers


def resolve_sources(branches: DataFrame) -> DataFrame:
    """Each branch with its resolved source branch.

    The source is the other branch of the same repository whose name equals
    ``source_branch`` exactly, created strictly before the branch and not
    deleted by then; the latest created wins. Returns ``branch_id``,
    ``created_at``, ``source_branch`` and ``source_branch_id`` (null when no
    such branch exists).

    An as-of join finds the latest earlier bearer of the name. Only where that
    one was deleted already are older bearers looked at, and of these only the
    ones that were still alive when the name was given again.
    """

    def full_name(name: str) -> Column:
        known = F.col("repo_id").isNotNull() & F.col(name).isNotNull()
        return F.when(known, F.struct("repo_id", F.col(name).alias("name")))

    bearers = branches.select(
        full_name("branch_name").alias("name"),
        F.col("branch_id").alias("bearer"),
        F.col("created_at").alias("since"),
        F.col("deleted_at").alias("until"),
    )
    wanted = branches.select(
        "branch_id",
        "created_at",
        "source_branch",
        full_name("source_branch").alias("wanted"),
        (F.col("created_at") - F.expr("interval 1 microsecond")).alias("before"),
    )
    latest = asof_join(
        wanted,
        bearers,
        query_key="wanted",
        query_time="before",
        event_key="name",
        event_time="since",
        tie_break=["bearer"],
        values=["bearer", "until"],
    )
    alive = F.col("until").isNull() | (F.col("until") > F.col("created_at"))
    latest = latest.select(
        "branch_id", "created_at", "source_branch", "wanted", F.when(alive, F.col("bearer")).alias("nearest")
    )
    by_age = Window.partitionBy("name").orderBy("since", "bearer")
    outliving = bearers.withColumn("again", F.lead("since").over(by_age)).where(
        "again is not null and (until is null or until > again)"
    )
    older = (
        F.col("nearest").isNull()
        & (F.col("wanted") == F.col("name"))
        & (F.col("since") < F.col("created_at"))
        & alive
    )
    return (
        latest.join(outliving, older, "left")
        .groupBy("branch_id", "created_at", "source_branch", "nearest")
        .agg(F.max_by("bearer", F.struct("since", "bearer")).alias("older"))
        .select("branch_id", "created_at", "source_branch", F.coalesce("nearest", "older").alias("source_branch_id"))
    )


def loads_with_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """``load_id``, ``dataset``, ``finished_at`` and ``commit_id`` of every committed load.

    A finished load belongs to the first commit on its branch at or after its
    finish time (a forward as-of join, with no load-commit pairs formed).
    """
    return asof_join(
        loads(spark, data_dir).select("load_id", "dataset", "branch_id", "finished_at"),
        distinct_commits(spark, data_dir).select(F.col("branch_id").alias("c_branch"), "committed_at", "commit_id"),
        query_key="branch_id",
        query_time="finished_at",
        event_key="c_branch",
        event_time="committed_at",
        tie_break=["commit_id"],
        values=["commit_id"],
        direction="forward",
    ).where("commit_id is not null").select("load_id", "dataset", "finished_at", "commit_id")


def commits_with_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(node, parent)`` per commit; a parent that is not in the table counts as none."""
    commits = distinct_commits(spark, data_dir).select("commit_id", "parent_id")
    known = commits.select(F.col("commit_id").alias("known_id"))
    return commits.join(known, commits["parent_id"] == known["known_id"], "left").select(
        F.col("commit_id").alias("node"), F.col("known_id").alias("parent")
    )


def _rows_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_rows(spark, data_dir).groupBy("load_id").agg(F.count(F.lit(1)).alias("n_rows"))


def _last_commit_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "commits").groupBy("branch_id").agg(
        F.max("committed_at").alias("last_committed_at")
    )


def _committed(finished: str = "finished_at", last: str = "last_committed_at") -> F.Column:
    return F.coalesce(F.col(finished).isNotNull() & (F.col(finished) <= F.col(last)), F.lit(False))


# ---------------------------------------------------------------------- jobs


def branch_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each branch's head commit (latest by time, then id) and its commit count."""
    heads = distinct_commits(spark, data_dir).groupBy("branch_id").agg(
        F.max_by("commit_id", F.struct("committed_at", "commit_id")).alias("head_commit_id"),
        F.count(F.lit(1)).alias("n_commits"),
    )
    branches = read_table(spark, data_dir, "branches").select("branch_id")
    return branches.join(heads, "branch_id", "left").select(
        "branch_id", "head_commit_id", F.coalesce("n_commits", F.lit(0)).alias("n_commits")
    )


def branch_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay branch creations: each branch's source and the source's head
    commit when the branch was created. No data is copied."""
    sources = resolve_sources(read_table(spark, data_dir, "branches")).filter(
        F.col("source_branch").isNotNull()
    )
    with_base = asof_join(
        sources,
        distinct_commits(spark, data_dir),
        query_key="source_branch_id",
        query_time="created_at",
        event_key="branch_id",
        event_time="committed_at",
        tie_break=["commit_id"],
        values=["commit_id"],
        direction="backward",
    )
    return with_base.select(
        "branch_id", "source_branch_id", F.col("commit_id").alias("base_commit_id")
    )


def branch_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each commit with the loads it first froze on its branch and their rows."""
    commits = distinct_commits(spark, data_dir)
    owners = loads_with_commit(spark, data_dir)
    per_commit = (
        owners.join(_rows_per_load(spark, data_dir), "load_id", "left")
        .groupBy("commit_id")
        .agg(
            F.count(F.lit(1)).alias("n_loads"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        )
    )
    return commits.select("commit_id", "branch_id").join(per_commit, "commit_id", "left").select(
        "commit_id",
        "branch_id",
        F.coalesce("n_loads", F.lit(0)).cast("bigint").alias("n_loads"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
    )


def branch_committed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch: rows in the workspace, rows frozen by its commits, and the rest.

    A load is committed when it finished at or before the branch's last
    commit, so one aggregate per branch replaces any load-commit pairing.
    """
    per_load = (
        loads(spark, data_dir)
        .select("load_id", "branch_id", "finished_at")
        .join(_rows_per_load(spark, data_dir), "load_id", "left")
        .join(_last_commit_per_branch(spark, data_dir), "branch_id", "left")
        .select("branch_id", F.coalesce("n_rows", F.lit(0)).alias("n"), _committed().alias("c"))
    )
    totals = per_load.groupBy("branch_id").agg(
        F.sum("n").cast("bigint").alias("workspace_rows"),
        F.sum(F.when(F.col("c"), F.col("n")).otherwise(0)).cast("bigint").alias("committed_rows"),
    )
    return totals.withColumn("uncommitted_rows", F.col("workspace_rows") - F.col("committed_rows"))


def branch_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored file of each branch's workspace, with its rows and whether
    the branch's last commit includes it."""
    rows_per_object = landed_rows(spark, data_dir).groupBy("object_id").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    files = (
        distinct_objects(spark, data_dir)
        .select("object_id", "load_id", "logical_path", "size_bytes")
        .join(loads(spark, data_dir).select("load_id", "branch_id", "finished_at"), "load_id")
        .join(_last_commit_per_branch(spark, data_dir), "branch_id", "left")
        .join(rows_per_object, "object_id", "left")
    )
    return files.select(
        "object_id",
        "branch_id",
        "logical_path",
        "size_bytes",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        _committed().alias("committed"),
    )


def branch_own_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each branch's own written rows, committed or not, per day/minute partition.

    Rows are reduced per (load, partition) before meeting the loads table.
    """
    per_load = blank_keys_as_null(landed_rows(spark, data_dir)).groupBy("load_id", *PARTITION_KEYS)
    reduced = per_load.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("i").alias("sum_i"),
        F.sum(cents("random_float")).alias("sum_cents"),
    )
    with_branch = reduced.join(loads(spark, data_dir).select("load_id", "branch_id"), "load_id")
    return with_branch.groupBy("branch_id", *PARTITION_KEYS).agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("sum_i").cast("bigint").alias("sum_i"),
        F.sum("sum_cents").cast("bigint").alias("sum_cents"),
    )


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every branch (deleted ones too): its own landed rows and whether it
    holds any. ``operators.checks.require`` fails a job on a false row."""
    per_branch = (
        _rows_per_load(spark, data_dir)
        .join(loads(spark, data_dir).select("load_id", "branch_id"), "load_id")
        .groupBy("branch_id")
        .agg(F.sum("n_rows").cast("bigint").alias("n_rows"))
    )
    branches = read_table(spark, data_dir, "branches").select("branch_id")
    counted = branches.join(per_branch, "branch_id", "left").select(
        "branch_id", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")
    )
    return counted.withColumn("passed", F.col("n_rows") > 0)


def commit_ancestry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each commit's depth in history and root commit, following parents until
    a null parent or one missing from the table; null for walks into a cycle."""
    walked = walk_to_root(commits_with_parent(spark, data_dir))
    return walked.select(
        F.col("node").alias("commit_id"),
        F.col("steps").alias("depth"),
        F.col("root").alias("root_id"),
    )


def branch_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each branch's number of source generations back to a root branch, and
    that root; unresolved when some source on the chain cannot be found."""
    sources = resolve_sources(read_table(spark, data_dir, "branches"))
    nodes = sources.select(
        F.col("branch_id").alias("node"),
        F.col("source_branch_id").alias("parent"),
        F.col("source_branch").isNull().alias("is_root"),
    )
    walked = walk_to_root(nodes, root_ok=F.col("is_root"))
    return walked.select(
        F.col("node").alias("branch_id"),
        F.col("steps").alias("generations"),
        F.col("root").alias("root_branch_id"),
        "resolved",
    )
