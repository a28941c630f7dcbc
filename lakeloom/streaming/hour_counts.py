"""Hourly row counts of arriving batches, late rows counted apart.

Each micro-batch stores the counts of the rows that it brought, under its number; the
current counts are their sums. The checkpoint keeps which files are counted across stops
and restarts. A micro-batch that is repeated after a stop stores its counts again, and
only one set of them is read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.time_keys import epoch_micros_utc
from lakeloom.plans.common import loads
from lakeloom.sources.tables import LANDED_ROW_SCHEMA
from lakeloom.streaming.batch_append import is_directory
from lakeloom.workspace import run_folder

LATE_MICROS = 24 * 3_600_000_000
COUNTS = (
    "dataset string, hour_start timestamp_ntz, n_rows bigint, n_late bigint, last_batch_time timestamp_ntz, "
    "batch bigint, part string"
)

ROWS_PER_HOUR_SQL = """
SELECT l.dataset, date_trunc('hour', r.datetime_now) AS hour_start, count(*) AS n_rows,
       count(*) FILTER (epoch_us(l.started_at) - epoch_us(r.datetime_now) > 86400000000) AS n_late,
       max(r.datetime_now) AS last_batch_time
FROM landed_rows r LEFT JOIN loads l USING (load_id) GROUP BY ALL
"""


def count_arriving_hours(
    spark: SparkSession,
    source: str,
    known_loads: DataFrame,
    folder: str,
    path_glob: str | None = None,
    max_files_per_trigger: int = 1000,
    run_until_caught_up: bool = True,
):
    """Start, or resume, counting the landed rows under ``source``; counts and checkpoint are in ``folder``.

    ``known_loads`` has ``load_id``, ``dataset`` and ``started_at``. A row is late if its
    batch time, read as UTC, lies more than a day before its load started; no row is
    dropped. With ``run_until_caught_up``, returns once all present files are counted.
    """
    reader = spark.readStream.schema(LANDED_ROW_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    rows = reader.parquet(source).select("load_id", "datetime_now")
    past_hour = F.make_dt_interval(F.lit(0), F.lit(0), F.minute("datetime_now"), F.expr("extract(second from datetime_now)"))
    late = F.unix_micros("started_at") - epoch_micros_utc("datetime_now") > LATE_MICROS

    def store(arrived: DataFrame, batch: int) -> None:
        # Counted per load and time first, so that no task of the join gets all rows of a large load.
        times = arrived.groupBy("load_id", "datetime_now").agg(F.count("*").alias("n"))
        dated = times.join(known_loads.select("load_id", "dataset", "started_at"), "load_id", "left")
        counts = dated.groupBy("dataset", (F.col("datetime_now") - past_hour).alias("hour_start")).agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(late, F.col("n")).otherwise(0)).alias("n_late"),
            F.max("datetime_now").alias("last_batch_time"),
        )
        counts = counts.withColumn("batch", F.lit(batch).cast("long"))
        counts.repartition(1).write.parquet(f"{folder}/arrived/part=p{uuid.uuid4().hex}")

    writer = rows.writeStream.foreachBatch(store).option("checkpointLocation", f"{folder}/arrivals")
    if not run_until_caught_up:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def current_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts so far, also while the stream runs."""
    stored = spark.read.schema(COUNTS).parquet(f"{folder}/arrived")
    once = stored.groupBy("batch").agg(F.max("part").alias("part"))
    return stored.join(once, ["batch", "part"], "left_semi").groupBy("dataset", "hour_start").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_late").alias("n_late"), F.max("last_batch_time").alias("last_batch_time")
    )


def arrival_hour_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the landed-row files of ``data_dir`` per dataset and hour as they arrive."""
    folder = run_folder(spark, "arrival_hour_monitor")
    path = f"{data_dir.rstrip('/')}/landed_rows.parquet"
    source, glob = (path, None) if is_directory(spark, path) else (data_dir, "landed_rows.parquet")
    count_arriving_hours(spark, source, loads(spark, data_dir), folder, path_glob=glob)
    return current_counts(spark, folder)
