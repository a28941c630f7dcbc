"""Jobs that write partitioned Parquet, keep the catalog in step with the
files, and read the data back by path and by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators import catalog
from lakeloom.operators.checks import reconcile_report, row_count
from lakeloom.operators.sinks import write_partitioned
from lakeloom.operators.summaries import partition_summary
from lakeloom.plans.common import (
    freeze,
    landed_rows,
    loads,
    rows_of_loads,
    split_by_load_start,
)
from lakeloom.sources.partitioned import scan_files, scan_partitioned
from lakeloom.sources.tables import LANDED_ROW_COLUMNS, LANDED_ROW_SCHEMA, PARTITION_KEYS
from lakeloom.workspace import run_folder, unique_name


# ------------------------------------------------- the results, stated in SQL

LANDED_ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM landed_rows"

_LANDED_AS_READ_BACK = """
SELECT load_id, object_id, nullif(yyyy_mm_dd, '') AS yyyy_mm_dd, nullif(hh_mm, '') AS hh_mm, i,
       datetime_now, random_text, random_float FROM landed_rows
"""

LANDED_ROWS_OF_ONE_DAY_SQL = """
SELECT load_id, object_id, yyyy_mm_dd, hh_mm, i, datetime_now, random_text, random_float
FROM landed_rows WHERE yyyy_mm_dd = '2025-02-14'
"""

LANDED_ROWS_READ_BACK_SQL = _LANDED_AS_READ_BACK

LANDED_ROWS_EXCEPT_LOAD_SEVEN_SQL = """
SELECT load_id, object_id, yyyy_mm_dd, hh_mm, i, datetime_now, random_text, random_float
FROM landed_rows WHERE load_id <> 7
"""

_SUMMARY = """
SELECT yyyy_mm_dd, hh_mm, count(*) AS n_rows, sum(i)::BIGINT AS sum_i,
       sum(round(random_float * 100)::BIGINT)::BIGINT AS sum_cents
FROM ({rows}) GROUP BY ALL
"""

ALL_LANDED_PARTITIONS_SQL = _SUMMARY.format(rows=_LANDED_AS_READ_BACK)

LOAD_SEVEN_PARTITIONS_SQL = _SUMMARY.format(rows=_LANDED_AS_READ_BACK + " WHERE load_id = 7")

GATEWAY_AND_NATIVE_PARTITIONS_SQL = _SUMMARY.format(
    rows=_LANDED_AS_READ_BACK
    + " WHERE load_id IN (SELECT load_id FROM loads WHERE transport IN ('s3a', 'native'))"
)

PLAIN_STORAGE_PARTITIONS_SQL = _SUMMARY.format(
    rows=_LANDED_AS_READ_BACK + " WHERE load_id IN (SELECT load_id FROM loads WHERE transport = 's3')"
)

_BEFORE_AND_AFTER_REPAIR = """
WITH r AS (SELECT nullif(yyyy_mm_dd, '') AS d, nullif(hh_mm, '') AS m,
                  load_id IN (SELECT load_id FROM loads
                              WHERE started_at < TIMESTAMPTZ '2025-02-15 00:00:00+00') AS early
           FROM landed_rows),
early_parts AS (SELECT DISTINCT d, m FROM r WHERE early),
seen_before AS (SELECT r.* FROM r SEMI JOIN early_parts e
                ON e.d IS NOT DISTINCT FROM r.d AND e.m IS NOT DISTINCT FROM r.m)
"""

ROWS_AND_PARTITIONS_BEFORE_AND_AFTER_REPAIR_SQL = _BEFORE_AND_AFTER_REPAIR + """
SELECT 'before' AS state, (SELECT count(*) FROM seen_before) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT d, m FROM seen_before)) AS n_partitions
UNION ALL
SELECT 'after', (SELECT count(*) FROM r), (SELECT count(*) FROM (SELECT DISTINCT d, m FROM r))
"""

PATH_AND_CATALOG_COUNTS_BEFORE_AND_AFTER_REPAIR_SQL = _BEFORE_AND_AFTER_REPAIR + """
SELECT 'before' AS state, (SELECT count(*) FROM r) AS path_rows,
       (SELECT count(*) FROM seen_before) AS catalog_rows,
       (SELECT count(*) FROM r) = (SELECT count(*) FROM seen_before) AS passed
UNION ALL
SELECT 'after', (SELECT count(*) FROM r), (SELECT count(*) FROM r), true
"""


def _new_database(spark: SparkSession, folder: str, prefix: str) -> str:
    database = unique_name(prefix)
    catalog.create_database(spark, database, f"{folder}/{database}.db")
    return database


def _read_tree(spark: SparkSession, path: str) -> DataFrame:
    return scan_partitioned(spark, path, LANDED_ROW_SCHEMA).select(*LANDED_ROW_COLUMNS)


def row_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all landed rows as a day/minute tree and count what reads back by path."""
    folder = run_folder(spark, "row_count")
    write_partitioned(landed_rows(spark, data_dir), f"{folder}/tree")
    return row_count(scan_files(spark, f"{folder}/tree", LANDED_ROW_SCHEMA, PARTITION_KEYS))


def scan_partitioned_day(spark: SparkSession, data_dir: str, day: str = "2025-02-14") -> DataFrame:
    """Write all landed rows as a day/minute tree, then read one day's subtree
    with the root as base path, so both keys come back as strings."""
    folder = run_folder(spark, "scan_partitioned_day")
    root = f"{folder}/tree"
    write_partitioned(landed_rows(spark, data_dir), root)
    subtree = f"{root}/yyyy_mm_dd={day}"
    if not catalog.path_has_files(spark, subtree):  # no row has that day
        return spark.createDataFrame([], LANDED_ROW_SCHEMA)
    return scan_partitioned(spark, subtree, LANDED_ROW_SCHEMA, base_path=root).select(
        *LANDED_ROW_COLUMNS
    )


def scan_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all landed rows, register them as a table with all partitions,
    and read every column by name."""
    folder = run_folder(spark, "scan_catalog_table")
    database = _new_database(spark, folder, "scan_catalog")
    name = f"{database}.landed"
    write_partitioned(landed_rows(spark, data_dir), f"{folder}/landed")
    catalog.register_dataset(spark, name, f"{folder}/landed", LANDED_ROW_SCHEMA)
    return catalog.scan_table(spark, name).select(*LANDED_ROW_COLUMNS)


def scan_temp_view_replace(spark: SparkSession, data_dir: str, view: str | None = None) -> DataFrame:
    """Register load 7's rows as a temporary view, replace the view with all
    other rows under the same name, and select ``*`` from it."""
    view = view or unique_name("v")
    landed = landed_rows(spark, data_dir)
    landed.filter(F.col("load_id") == 7).createOrReplaceTempView(view)
    landed.filter(F.col("load_id") != 7).createOrReplaceTempView(view)
    return spark.sql(f"SELECT * FROM {catalog.check_identifier(view)}")


def write_partitioned_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the early loads' rows to a new path, show that a second default
    write there is refused, append all other rows, and summarize the path."""
    folder = run_folder(spark, "write_partitioned")
    path = f"{folder}/batches"
    early, rest = split_by_load_start(landed_rows(spark, data_dir), loads(spark, data_dir))
    write_partitioned(early, path)
    try:
        write_partitioned(early, path)
    except Exception as refused:  # the expected outcome: the path exists
        if "already exists" not in str(refused).lower() and "PATH_ALREADY_EXISTS" not in str(refused):
            raise
    else:
        raise AssertionError("a default-mode write onto an existing path was not refused")
    write_partitioned(rest, path, mode="append")
    return partition_summary(_read_tree(spark, path))


def ctas_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create-and-fill a partitioned table from load 7's rows; a second call
    with every other row finds the table and changes nothing."""
    folder = run_folder(spark, "ctas_partitioned")
    database = _new_database(spark, folder, "ctas")
    name = f"{database}.t"
    landed = landed_rows(spark, data_dir)
    catalog.create_table_as(landed.filter(F.col("load_id") == 7), name, f"{folder}/t")
    catalog.create_table_as(landed.filter(F.col("load_id") != 7), name, f"{folder}/t")
    return partition_summary(catalog.scan_table(spark, name))


def append_update_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table from the gateway-transport rows, then append the
    native-transport rows with their columns in another order: columns match
    by name and the new partitions are registered by the append itself."""
    folder = run_folder(spark, "append_update_catalog")
    database = _new_database(spark, folder, "append")
    name = f"{database}.t"
    landed, load_table = landed_rows(spark, data_dir), loads(spark, data_dir)
    gateway = rows_of_loads(landed, load_table.filter(F.col("transport") == "s3a"))
    native = rows_of_loads(landed, load_table.filter(F.col("transport") == "native"))
    catalog.create_table_as(gateway, name, f"{folder}/t")
    catalog.append_table(native.select(*reversed(LANDED_ROW_COLUMNS)), name)
    return partition_summary(catalog.scan_table(spark, name))


def register_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name already-written landed rows in the catalog (schema, partitions),
    writing and deleting no data file, and summarize the table by name."""
    folder = run_folder(spark, "register_dataset")
    location = f"{folder}/landed"
    write_partitioned(landed_rows(spark, data_dir), location)
    database = _new_database(spark, folder, "registered")
    name = f"{database}.landed"
    catalog.register_dataset(spark, name, location, LANDED_ROW_SCHEMA)
    return partition_summary(catalog.scan_table(spark, name))


def _register_then_append_by_path(spark: SparkSession, data_dir: str, job: str):
    folder = run_folder(spark, job)
    location = f"{folder}/t"
    database = _new_database(spark, folder, job)
    name = f"{database}.t"
    early, rest = split_by_load_start(landed_rows(spark, data_dir), loads(spark, data_dir))
    write_partitioned(early, location)
    catalog.register_dataset(spark, name, location, LANDED_ROW_SCHEMA)
    write_partitioned(rest, location, mode="append")  # by path: the catalog is not told
    return folder, location, name


def repair_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the partitions that an append by path added, and show the
    table by name before and after: rows read and partitions read."""
    folder, _, name = _register_then_append_by_path(spark, data_dir, "repair")

    def state(label: str) -> DataFrame:
        per_partition = catalog.scan_table(spark, name).groupBy(*PARTITION_KEYS).count()
        return per_partition.agg(
            F.lit(label).alias("state"),
            F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_partitions"),
        )

    before = freeze(state("before"), f"{folder}/report/before")
    catalog.repair_partitions(spark, name)
    after = freeze(state("after"), f"{folder}/report/after")
    return before.unionByName(after)


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the count by catalog name with the count by path, before and
    after the partitions appended by path are registered."""
    folder, location, name = _register_then_append_by_path(spark, data_dir, "reconcile")

    def state(label: str) -> DataFrame:
        by_path = scan_files(spark, location, LANDED_ROW_SCHEMA, PARTITION_KEYS)
        report = reconcile_report(by_path, catalog.scan_table(spark, name), allow_empty=True)
        return report.select(F.lit(label).alias("state"), "path_rows", "catalog_rows", "passed")

    before = freeze(state("before"), f"{folder}/report/before")
    catalog.repair_partitions(spark, name)
    after = freeze(state("after"), f"{folder}/report/after")
    return before.unionByName(after)


def catalog_table_load(
    spark: SparkSession, data_dir: str, database: str | None = None, table: str = "plain_batches"
) -> DataFrame:
    """Load the plain-storage (``s3`` transport) batches into one catalog table.

    Creates the database and the table (at its own location, without writing
    data) when missing, appends the rows through the catalog, which registers
    their partitions, and summarizes the table read back by name. Every input
    row is stored once; a rerun appends again.
    """
    folder = run_folder(spark, "catalog_table_load")
    database = database or unique_name("plain")
    catalog.create_database(spark, database, f"{folder}/{database}.db")
    name = f"{database}.{table}"
    plain = rows_of_loads(
        landed_rows(spark, data_dir), loads(spark, data_dir).filter(F.col("transport") == "s3")
    )
    catalog.create_or_append(plain, name, f"{folder}/{table}")
    return partition_summary(catalog.scan_table(spark, name))
