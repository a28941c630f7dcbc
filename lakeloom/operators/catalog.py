"""Catalog maintenance: databases, external partitioned tables, appends and
partition repair, all in the session catalog.

Names are validated and locations escaped in one place, so no statement is
built from unchecked text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeloom.operators.sinks import rebalanced
from lakeloom.sources.partitioned import size_listing
from lakeloom.sources.tables import PARTITION_KEYS
from lakeloom.workspace import check_identifier, sql_string


class TableNotFound(LookupError):
    """An append or repair named a table that the catalog does not have."""


class LocationNotEmpty(FileExistsError):
    """A table was to be created onto files that no catalog table owns."""


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS``, optionally at an explicit location."""
    where = f" LOCATION {sql_string(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {check_identifier(database)}{where}")


def table_exists(spark: SparkSession, name: str) -> bool:
    check_identifier(name)
    return spark.catalog.tableExists(name)


def _column_list(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def path_has_files(spark: SparkSession, location: str) -> bool:
    """Whether ``location`` exists and holds anything (checked on the driver
    through the Hadoop file system of the session, so any scheme works)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(location)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    if fs.getFileStatus(hadoop_path).isFile():
        return True
    return len(fs.listStatus(hadoop_path)) > 0


class NameInUse(ValueError):
    """A catalog name already belongs to other files."""


def table_location(spark: SparkSession, name: str) -> str:
    """Where the files of a catalog table are."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {check_identifier(name)}")
    return described.where("col_name = 'Location'").select("data_type").first()[0]


def _qualified(spark: SparkSession, location: str) -> str:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(path).toString()


def declare_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    keys: Sequence[str] = PARTITION_KEYS,
) -> bool:
    """Declare an external Parquet table over ``location`` without writing data.

    Does nothing and returns False when the table exists. A name that belongs
    to files elsewhere is refused. The partition columns must be in ``schema``;
    they move last in the table.
    """
    if table_exists(spark, name):
        held = table_location(spark, name)
        if _qualified(spark, held) != _qualified(spark, location):
            raise NameInUse(f"{name} is the name of the files in {held}, not of {location}")
        return False
    parts = f" PARTITIONED BY ({', '.join(check_identifier(k) for k in keys)})" if keys else ""
    spark.sql(
        f"CREATE TABLE {check_identifier(name)} ({_column_list(schema)}) USING PARQUET"
        f"{parts} LOCATION {sql_string(location)}"
    )
    return True


def repair_partitions(spark: SparkSession, name: str) -> None:
    """Register the partition directories under the table that the catalog does
    not know yet (``MSCK REPAIR TABLE``). It only adds partitions."""
    if not table_exists(spark, name):
        raise TableNotFound(name)
    spark.catalog.recoverPartitions(name)


def add_partitions(
    spark: SparkSession, name: str, keys: Sequence[str], values: Iterable, chunk: int = 5000
) -> None:
    """Register partitions, given as rows (or dicts) of key values, with
    ``ALTER TABLE ... ADD IF NOT EXISTS PARTITION``; existing ones are kept.
    At most ``chunk`` of them are held at a time. Each such step makes Spark look up the
    table again, which for a streamed one means reading the whole log of its files, so
    steps are large.

    An empty or null key is the default partition (null), as a partitioned
    write stores it. Locations follow the table's ``key=value`` layout.
    """

    def literal(value) -> str:
        return "NULL" if value is None or value == "" else sql_string(str(value))

    specs = ("PARTITION (" + ", ".join(f"`{k}` = {literal(row[k])}" for k in keys) + ")" for row in values)
    while some := list(islice(specs, chunk)):
        spark.sql(f"ALTER TABLE {check_identifier(name)} ADD IF NOT EXISTS {' '.join(some)}")


def register_dataset(
    spark: SparkSession,
    name: str,
    location: str,
    schema: T.StructType,
    keys: Sequence[str] = PARTITION_KEYS,
) -> None:
    """Give already-written partitioned Parquet files a catalog name.

    Declares the table with the known schema (so keys stay strings) and
    registers every partition. No data file is written or deleted.
    """
    declare_table(spark, name, schema, location, keys)
    if keys:
        repair_partitions(spark, name)


def create_table_as(
    df: DataFrame,
    name: str,
    location: str,
    keys: Sequence[str] = PARTITION_KEYS,
) -> bool:
    """Create a partitioned external table at ``location`` and fill it from ``df``.

    Returns False, and writes nothing, when the table already exists. Raises
    ``LocationNotEmpty`` when the table is new but ``location`` already holds
    files: a create-if-absent onto such a path would otherwise replace them.
    """
    spark = df.sparkSession
    if table_exists(spark, name):
        return False
    if path_has_files(spark, location):
        raise LocationNotEmpty(location)
    (
        rebalanced(df, keys)
        .write.format("parquet")
        .mode("errorifexists")
        .partitionBy(*keys)
        .option("path", location)
        .saveAsTable(name)
    )
    return True


def append_table(df: DataFrame, name: str) -> None:
    """Append ``df`` to the catalog table ``name``.

    Columns are matched by name, not position, and the partitions the append
    creates are registered in the same step. A name that is not in the catalog
    raises ``TableNotFound`` rather than creating a new table.
    """
    spark = df.sparkSession
    if not table_exists(spark, name):
        raise TableNotFound(name)
    keys = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    writer = rebalanced(df, keys).write.format("parquet").mode("append")
    if keys:
        writer = writer.partitionBy(*keys)
    writer.saveAsTable(name)


def create_or_append(
    df: DataFrame, name: str, location: str, keys: Sequence[str] = PARTITION_KEYS
) -> None:
    """Append ``df`` to the catalog table ``name``, declaring it at ``location`` if absent."""
    if not table_exists(df.sparkSession, name):
        declare_table(df.sparkSession, name, df.schema, location, keys)
    append_table(df, name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every column of a catalog table, read by name (registered partitions only)."""
    size_listing(spark)
    return spark.table(check_identifier(name))
