"""Generate batch records, and load them into a partitioned catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.random_values import random_float, random_text
from lakeloom.functions.time_keys import utc_wall_clock, with_time_keys
from lakeloom.operators import catalog
from lakeloom.operators.checks import reconcile_report, require
from lakeloom.operators.sinks import write_partitioned
from lakeloom.operators.summaries import partition_summary
from lakeloom.plans.common import loads
from lakeloom.sources.partitioned import scan_partitioned
from lakeloom.sources.tables import BATCH_RECORD_SCHEMA, PARTITION_KEYS
from lakeloom.workspace import run_folder, unique_name

_LETTERS = " || ".join(f"chr((97 + ('0x' || substr(md5(k || '{n}'), 1, 8))::BIGINT % 26)::INT)" for n in range(1, 6))

BATCH_PER_LOAD_PARTITIONS_SQL = f"""
WITH g AS (
  SELECT l.started_at AT TIME ZONE 'UTC' AS started, r.i, '42:' || l.load_id || ':' || r.i || ':' AS k
  FROM loads l, range(100) r(i)),
h AS (
  SELECT strftime(started, '%Y-%m-%d') AS yyyy_mm_dd, strftime(started, '%H-%M') AS hh_mm, i,
         {_LETTERS} AS random_text,
         1 + ('0x' || substr(md5(k || 'f'), 1, 8))::BIGINT % 1000001 AS cents
  FROM g)
SELECT yyyy_mm_dd, hh_mm, count(*) AS n_rows, sum(i)::BIGINT AS sum_i, sum(cents)::BIGINT AS sum_cents,
       min(random_text) AS min_text, max(random_text) AS max_text
FROM h GROUP BY yyyy_mm_dd, hh_mm
"""


def batch_per_run(runs: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """``n`` batch records for each run (``load_id``, ``started_at``), all at its start.

    Values depend on the seed, the run and the record's number only.
    """
    numbers = F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    records = runs.select("load_id", utc_wall_clock("started_at").alias("datetime_now"), numbers.alias("i"))
    record = F.concat_ws(":", "load_id", "i")
    records = with_time_keys(records, "datetime_now").withColumns(
        {"random_text": random_text(record, 5, seed), "random_float": random_float(record, seed=seed)}
    )
    return records.select(*BATCH_RECORD_SCHEMA.fieldNames())


def generate_table_load(
    spark: SparkSession, data_dir: str, database: str | None = None, table: str = "generated"
) -> DataFrame:
    """Generate a batch for every load run and append all to one catalog table.

    Database and table are created if missing. Returns the rows per partition,
    with the first and last text, read by name.
    """
    folder = run_folder(spark, "generate_table_load")
    database = database or unique_name("generated")
    catalog.create_database(spark, database, f"{folder}/{database}.db")
    name = f"{database}.{table}"
    catalog.create_or_append(batch_per_run(loads(spark, data_dir)), name, f"{folder}/{table}")
    texts = F.min("random_text").alias("min_text"), F.max("random_text").alias("max_text")
    return partition_summary(catalog.scan_table(spark, name), more=texts)


def load_and_verify(spark: SparkSession, batches: DataFrame) -> DataFrame:
    """Write batch records as a day/minute tree, register the table with all
    partitions, read it by path and by name, fail unless both counts are equal
    and positive, and return the rows per partition read by name."""
    folder = run_folder(spark, "load_and_verify")
    location = f"{folder}/batches"
    write_partitioned(batches.select(*BATCH_RECORD_SCHEMA.fieldNames()), location, PARTITION_KEYS)
    database = unique_name("loaded")
    catalog.create_database(spark, database, f"{folder}/{database}.db")
    name = f"{database}.batches"
    catalog.register_dataset(spark, name, location, BATCH_RECORD_SCHEMA)
    by_path = scan_partitioned(spark, location, BATCH_RECORD_SCHEMA)
    by_name = catalog.scan_table(spark, name)
    require(reconcile_report(by_path, by_name), "catalog against files")
    return partition_summary(by_name)
