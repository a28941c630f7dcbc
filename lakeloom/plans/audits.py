"""Audits of what loads left behind: repeated and double-written rows, keys
that disagree with batch times, late batches, invalid rows, files without
rows and writes without a load record.

Every job aggregates the large ``landed_rows`` table down to one row per load
(or per load and partition) before joining it to anything, so the exchange
carries groups, not rows, and a hot load is collapsed by partial aggregation
on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.amounts import cents
from lakeloom.functions.time_keys import day_key, epoch_micros_utc, minute_key
from lakeloom.functions.validation import (
    is_day_key,
    is_five_letters,
    is_minute_key,
    is_quadkey,
)
from lakeloom.operators.joins import measured_broadcast
from lakeloom.plans.common import distinct_objects, landed_rows, loads
from lakeloom.sources.tables import LANDED_ROW_COLUMNS, PARTITION_KEYS, read_table
from lakeloom.workspace import run_folder

DISTINCT_ROWS_PER_TASK = 500_000

# ------------------------------------------------- the results, stated in SQL

FIRST_STORED_COPY_PER_BATCH_ROW_SQL = """
SELECT DISTINCT ON (load_id, i)
       load_id, i, yyyy_mm_dd, hh_mm, datetime_now, random_text, random_float
FROM landed_rows ORDER BY load_id, i, object_id
"""

REPEATED_ROWS_IN_A_FILE_SQL = """
SELECT object_id, i, any_value(load_id) AS load_id, count(*) AS copies
FROM landed_rows GROUP BY object_id, i HAVING count(*) > 1
"""

LOADS_STORED_IN_SEVERAL_COPIES_SQL = """
WITH stored AS (SELECT DISTINCT load_id, object_id, i FROM landed_rows),
per_load AS (
  SELECT load_id, count(DISTINCT i) AS n_batch_rows, count(*) AS n_stored_rows,
         count(DISTINCT object_id) AS n_objects
  FROM stored GROUP BY load_id)
SELECT * FROM per_load
WHERE load_id IN (SELECT load_id FROM stored GROUP BY load_id, i HAVING count(*) > 1)
"""

KEY_MISMATCHES_PER_LOAD_SQL = """
SELECT load_id, yyyy_mm_dd, hh_mm, day_key, minute_key, count(*) AS n_rows
FROM (SELECT load_id, yyyy_mm_dd, hh_mm, strftime(datetime_now, '%Y-%m-%d') AS day_key,
             strftime(datetime_now, '%H-%M') AS minute_key FROM landed_rows)
WHERE yyyy_mm_dd IS DISTINCT FROM day_key OR hh_mm IS DISTINCT FROM minute_key
   OR yyyy_mm_dd IS NULL OR hh_mm IS NULL
GROUP BY ALL
"""

LATE_LOADS_SQL = """
SELECT l.load_id, l.started_at, b.earliest_batch_time,
       (epoch_us(l.started_at) - epoch_us(b.earliest_batch_time)) / 3600e6 AS lag_hours
FROM loads l JOIN (SELECT load_id, min(datetime_now) AS earliest_batch_time
                   FROM landed_rows GROUP BY load_id) b USING (load_id)
WHERE (epoch_us(l.started_at) - epoch_us(b.earliest_batch_time)) / 3600e6 > 24
"""

QUARANTINED_ROWS_SQL = """
WITH checked AS (
  SELECT r.object_id, r.i, r.load_id,
    CASE
      WHEN r.yyyy_mm_dd IS NULL OR NOT regexp_full_match(r.yyyy_mm_dd, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           OR try_strptime(r.yyyy_mm_dd, '%Y-%m-%d') IS NULL
           OR strftime(try_strptime(r.yyyy_mm_dd, '%Y-%m-%d'), '%Y-%m-%d') <> r.yyyy_mm_dd
        THEN 'bad_day_key'
      WHEN r.hh_mm IS NULL OR NOT regexp_full_match(r.hh_mm, '([01][0-9]|2[0-3])-[0-5][0-9]')
        THEN 'bad_minute_key'
      WHEN strftime(r.datetime_now, '%Y-%m-%d') <> r.yyyy_mm_dd
           OR strftime(r.datetime_now, '%H-%M') <> r.hh_mm THEN 'key_mismatch'
      WHEN r.random_text IS NULL OR NOT regexp_full_match(r.random_text, '[a-z]{5}') THEN 'bad_text'
      WHEN r.random_float IS NULL OR r.random_float < 0.01 OR r.random_float > 10000.01
           OR isnan(r.random_float) THEN 'bad_amount'
      WHEN r.load_id NOT IN (SELECT load_id FROM loads) THEN 'unknown_load'
    END AS reason
  FROM landed_rows r)
SELECT DISTINCT ON (object_id, i) object_id, i, load_id, reason FROM checked
WHERE reason IS NOT NULL
"""

LOADS_BY_STATUS_SQL = """
WITH o AS (SELECT load_id, count(DISTINCT object_id) AS n FROM objects GROUP BY load_id),
r AS (SELECT load_id, count(*) AS n FROM landed_rows GROUP BY load_id)
SELECT l.repo_id, l.dataset, l.transport, l.status, count(*) AS n_loads,
       coalesce(sum(o.n), 0)::BIGINT AS n_objects, coalesce(sum(r.n), 0)::BIGINT AS n_rows
FROM loads l LEFT JOIN o USING (load_id) LEFT JOIN r USING (load_id)
GROUP BY ALL
"""

FILES_WITHOUT_ROWS_SQL = """
SELECT DISTINCT ON (object_id) object_id, load_id, logical_path, size_bytes
FROM objects WHERE object_id NOT IN (SELECT object_id FROM landed_rows)
"""

WRITES_WITHOUT_LOAD_RECORD_SQL = """
WITH o AS (SELECT load_id, count(*) AS n_objects, sum(size_bytes) AS total_bytes
           FROM (SELECT DISTINCT ON (object_id) * FROM objects) GROUP BY load_id),
r AS (SELECT load_id, count(*) AS n_rows FROM landed_rows GROUP BY load_id),
k AS (SELECT load_id FROM o UNION SELECT load_id FROM r)
SELECT k.load_id, coalesce(o.n_objects, 0) AS n_objects, coalesce(r.n_rows, 0) AS n_rows,
       coalesce(o.total_bytes, 0)::BIGINT AS total_bytes
FROM k LEFT JOIN o USING (load_id) LEFT JOIN r USING (load_id)
WHERE k.load_id NOT IN (SELECT load_id FROM loads)
"""

ROWS_PER_DATASET_PARTITION_SQL = """
SELECT l.dataset, r.yyyy_mm_dd, r.hh_mm, count(*) AS n_rows,
       count(DISTINCT r.load_id) AS n_loads,
       sum(round(r.random_float * 100)::BIGINT)::BIGINT AS sum_cents
FROM landed_rows r LEFT JOIN loads l USING (load_id)
GROUP BY ALL
"""

TILE_VERDICTS_PER_PARTITION_SQL = """
WITH copies AS (
  SELECT *, count(*) AS c FROM perf_tiles GROUP BY ALL),
judged AS (
  SELECT kind, year, quarter, c,
    CASE
      WHEN NOT regexp_full_match(quadkey, '[0-3]{16}') THEN 'bad_quadkey'
      WHEN tests < 1 OR devices < 1 OR devices > tests THEN 'bad_counts'
      WHEN avg_d_kbps < 0 OR avg_u_kbps < 0 OR avg_lat_ms < 0 THEN 'bad_speed'
      WHEN kind NOT IN ('mobile', 'fixed') OR quarter NOT BETWEEN 1 AND 4 THEN 'bad_partition'
      ELSE 'ok' END AS reason
  FROM copies)
SELECT kind, year, quarter, reason, sum(n)::BIGINT AS n_rows FROM (
  SELECT kind, year, quarter, reason, 1 AS n FROM judged
  UNION ALL SELECT kind, year, quarter, 'repeat', c - 1 FROM judged WHERE c > 1)
GROUP BY ALL
"""

# ------------------------------------------------------------------------ jobs


def dedup_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per batch record ``(load_id, i)``, taking the values stored in
    the copy with the smallest ``object_id``; written as a table and read back.

    ``min_by`` is a declarative aggregate, so copies collapse in the partial
    aggregation before the shuffle.
    """
    rows = landed_rows(spark, data_dir)
    values = ["yyyy_mm_dd", "hh_mm", "datetime_now", "random_text", "random_float"]
    first_copy = rows.groupBy("load_id", "i").agg(
        F.min_by(F.struct(*values), F.col("object_id")).alias("v")
    )
    deduplicated = first_copy.select("load_id", "i", *[F.col(f"v.{c}").alias(c) for c in values])
    path = f"{run_folder(spark, 'dedup_landed_rows')}/batch_records"
    deduplicated.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def duplicate_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored more than once in the same file, with their number of copies.

    Copies are equal in every column, so ``load_id`` is part of the key.
    """
    rows = landed_rows(spark, data_dir)
    counted = rows.groupBy("object_id", "i", "load_id").agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") > 1).select("object_id", "i", "load_id", "copies")


def double_written_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads with a batch ordinal stored in two or more files.

    Stored rows are first reduced to distinct ``(load_id, object_id, i)``;
    per-ordinal and per-file counts are then aggregated separately and joined
    on ``load_id`` (one row per load on each side). No group is much smaller than
    its rows there, so rows are dealt into as many tasks as their number asks for.
    """
    rows = landed_rows(spark, data_dir).select("load_id", "object_id", "i")
    tasks = 1 + rows.count() // DISTINCT_ROWS_PER_TASK
    stored = rows.repartition(tasks, "load_id", "i").distinct()
    per_ordinal = stored.groupBy("load_id", "i").agg(F.count(F.lit(1)).alias("n_copies"))
    per_load = per_ordinal.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("n_batch_rows"),
        F.sum("n_copies").cast("bigint").alias("n_stored_rows"),
        F.max("n_copies").alias("max_copies"),
    )
    objects_per_load = (
        rows.select("load_id", "object_id").distinct().groupBy("load_id").agg(
            F.count(F.lit(1)).alias("n_objects")
        )
    )
    doubled = per_load.filter(F.col("max_copies") > 1)
    return doubled.join(objects_per_load, "load_id").select(
        "load_id", "n_batch_rows", "n_stored_rows", "n_objects"
    )


def partition_key_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load, rows whose stored keys disagree with the keys of their batch
    time, grouped by the stored and the derived keys (null is a value)."""
    rows = landed_rows(spark, data_dir).select(
        "load_id",
        "yyyy_mm_dd",
        "hh_mm",
        day_key("datetime_now").alias("day_key"),
        minute_key("datetime_now").alias("minute_key"),
    )
    agrees = F.coalesce(
        (F.col("yyyy_mm_dd") == F.col("day_key")) & (F.col("hh_mm") == F.col("minute_key")),
        F.lit(False),
    )
    return (
        rows.filter(~agrees)
        .groupBy("load_id", "yyyy_mm_dd", "hh_mm", "day_key", "minute_key")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def late_batches(spark: SparkSession, data_dir: str, max_lag_hours: float = 24.0) -> DataFrame:
    """Loads whose earliest batch time (read as UTC) lies more than
    ``max_lag_hours`` before the load started."""
    earliest = landed_rows(spark, data_dir).groupBy("load_id").agg(
        F.min("datetime_now").alias("earliest_batch_time")
    )
    joined = loads(spark, data_dir).select("load_id", "started_at").join(earliest, "load_id")
    lag_micros = F.unix_micros("started_at") - epoch_micros_utc("earliest_batch_time")
    with_lag = joined.withColumn("lag_hours", lag_micros.cast("double") / F.lit(3_600_000_000.0))
    return with_lag.filter(F.col("lag_hours") > max_lag_hours).select(
        "load_id", "started_at", "earliest_batch_time", "lag_hours"
    )


def _quarantine_reason(known_load: F.Column) -> F.Column:
    """The first rule a landed row fails, in rule order, or null when valid."""
    keys_agree = (F.col("yyyy_mm_dd") == day_key("datetime_now")) & (
        F.col("hh_mm") == minute_key("datetime_now")
    )
    amount = F.col("random_float")
    amount_ok = F.coalesce(amount.between(0.01, 10000.01) & ~F.isnan(amount), F.lit(False))
    return (
        F.when(~is_day_key("yyyy_mm_dd"), "bad_day_key")
        .when(~is_minute_key("hh_mm"), "bad_minute_key")
        .when(~F.coalesce(keys_agree, F.lit(False)), "key_mismatch")
        .when(~is_five_letters("random_text"), "bad_text")
        .when(~amount_ok, "bad_amount")
        .when(~known_load, "unknown_load")
    )


def validated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landed rows as a clean and a quarantine table, and read both.

    Both tables come from one pass: the verdict is a partition column of a
    single write, so ``verdict=clean`` and ``verdict=quarantine`` are the two
    tables. ``reason`` is the first rule that a row fails.
    """
    rows = landed_rows(spark, data_dir)
    folder = run_folder(spark, "quarantine_bad_rows")
    # The loads are measured and broadcast when small, so that landed rows are
    # not shuffled by their skewed load id.
    known = loads(spark, data_dir).select("load_id").distinct().withColumn("known_load", F.lit(True))
    checked = rows.join(measured_broadcast(known), "load_id", "left").withColumn(
        "reason", _quarantine_reason(F.col("known_load").isNotNull())
    )
    verdict = F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    root = f"{folder}/validated"
    (
        checked.select(*LANDED_ROW_COLUMNS, "reason", verdict.alias("verdict"))
        .write.mode("errorifexists")
        .partitionBy("verdict")
        .parquet(root)
    )
    fields = [checked.schema[c] for c in [*LANDED_ROW_COLUMNS, "reason"]]
    schema = T.StructType([*fields, T.StructField("verdict", T.StringType())])
    return spark.read.schema(schema).parquet(root)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the landed rows into a clean and a quarantine table; return the
    quarantine, one row per stored row ``(object_id, i)``, with the reason."""
    quarantined = validated_rows(spark, data_dir).where("verdict = 'quarantine'")
    return quarantined.dropDuplicates(["object_id", "i"]).select("object_id", "i", "load_id", "reason")


def load_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads per repository, dataset, transport and status, with the distinct
    files and the rows they left."""
    objects_per_load = distinct_objects(spark, data_dir).groupBy("load_id").agg(
        F.count(F.lit(1)).alias("n_objects")
    )
    rows_per_load = landed_rows(spark, data_dir).groupBy("load_id").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    per_load = (
        loads(spark, data_dir)
        .select("load_id", "repo_id", "dataset", "transport", "status")
        .join(objects_per_load, "load_id", "left")
        .join(rows_per_load, "load_id", "left")
    )
    return per_load.groupBy("repo_id", "dataset", "transport", "status").agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.coalesce(F.sum("n_objects"), F.lit(0)).cast("bigint").alias("n_objects"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    )


def unreferenced_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored files that hold no landed row: candidates for cleanup."""
    referenced = landed_rows(spark, data_dir).select("object_id").distinct()
    return distinct_objects(spark, data_dir).join(referenced, "object_id", "left_anti").select(
        "object_id", "load_id", "logical_path", "size_bytes"
    )


def orphan_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads that left files or rows but have no load record, with what they left."""
    objects_per_load = distinct_objects(spark, data_dir).groupBy("load_id").agg(
        F.count(F.lit(1)).alias("n_objects"), F.sum("size_bytes").alias("total_bytes")
    )
    rows_per_load = landed_rows(spark, data_dir).groupBy("load_id").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    written = objects_per_load.join(rows_per_load, "load_id", "full")
    orphans = written.join(loads(spark, data_dir).select("load_id"), "load_id", "left_anti")
    return orphans.select(
        "load_id",
        F.coalesce("n_objects", F.lit(0)).cast("bigint").alias("n_objects"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes"),
    )


def partition_row_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per dataset and stored day/minute partition, with the number of
    loads that wrote into each (rows of unknown loads have dataset null).

    Rows are first reduced to one row per ``(load_id, day, minute)``, then
    joined to the loads; the distinct-load count is then a plain count.
    """
    per_load_partition = landed_rows(spark, data_dir).groupBy("load_id", *PARTITION_KEYS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(cents("random_float")).alias("sum_cents"),
    )
    with_dataset = per_load_partition.join(
        loads(spark, data_dir).select("load_id", "dataset"), "load_id", "left"
    )
    return with_dataset.groupBy("dataset", *PARTITION_KEYS).agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_loads"),
        F.sum("sum_cents").cast("bigint").alias("sum_cents"),
    )


def _tile_reason() -> F.Column:
    lat = F.col("avg_lat_ms")
    return (
        F.when(~is_quadkey("quadkey", 16), "bad_quadkey")
        .when(
            (F.col("tests") < 1) | (F.col("devices") < 1) | (F.col("devices") > F.col("tests")),
            "bad_counts",
        )
        .when(
            (F.col("avg_d_kbps") < 0) | (F.col("avg_u_kbps") < 0) | F.coalesce(lat < 0, F.lit(False)),
            "bad_speed",
        )
        .when(
            ~F.col("kind").isin("mobile", "fixed") | ~F.col("quarter").between(1, 4),
            "bad_partition",
        )
        .otherwise("ok")
    )


def tile_ingest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the speed-test tile source: per (kind, year, quarter), rows
    accepted, rejected by the first failed rule, or repeated.

    Exact copies are grouped first; the first copy is judged and the others
    count as ``repeat``, so one exploded row per verdict replaces a second pass.
    """
    tiles = read_table(spark, data_dir, "perf_tiles")
    copies = tiles.groupBy(*tiles.columns).agg(F.count(F.lit(1)).alias("copies"))
    verdicts = F.array(
        F.struct(_tile_reason().alias("reason"), F.lit(1).cast("bigint").alias("n")),
        F.struct(F.lit("repeat").alias("reason"), (F.col("copies") - 1).alias("n")),
    )
    exploded = copies.select("kind", "year", "quarter", F.inline(verdicts)).filter(F.col("n") > 0)
    return exploded.groupBy("kind", "year", "quarter", "reason").agg(
        F.sum("n").cast("bigint").alias("n_rows")
    )
