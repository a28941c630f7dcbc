"""How many workers the loads of a repository need at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.plans.common import loads

DAY, HOUR = 86_400_000_000, 3_600_000_000  # microseconds
TIME_LIMIT = 300_000_000  # of a load without an end

WORKERS_AT_THE_BUSIEST_MOMENT_SQL = """
WITH l AS (
  SELECT repo_id, worker_count AS w, started_at AS s,
         coalesce(finished_at, started_at + INTERVAL 5 MINUTE) AS e FROM loads),
d AS (
  SELECT repo_id, w, day, greatest(s, day) AS s, least(e, day + INTERVAL 1 DAY) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('day', s), e, INTERVAL 1 DAY)) AS day FROM l WHERE e > s)
  WHERE day < e),
m AS (
  SELECT a.repo_id, a.day, a.moment, sum(d.w) AS workers, count(*) AS n
  FROM (SELECT DISTINCT repo_id, day, s AS moment FROM d) a
  JOIN d ON d.repo_id = a.repo_id AND d.day = a.day AND d.s <= a.moment AND a.moment < d.e
  GROUP BY ALL),
p AS (SELECT DISTINCT ON (repo_id, day) * FROM m ORDER BY repo_id, day, workers DESC, moment)
SELECT p.repo_id, p.day::DATE AS day, p.workers::BIGINT AS peak_workers, p.moment AS peak_at, p.n AS peak_loads,
       (SELECT sum(d.w * (epoch_us(d.e) - epoch_us(d.s)) / 3.6e9) FROM d
        WHERE d.repo_id = p.repo_id AND d.day = p.day) AS worker_hours
FROM p
"""


def peak_worker_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per repository and UTC day: the most workers busy at once, when first, and all worker hours.

    A load without an end runs for the time limit of a job; one that ends as it starts
    does not count. The workers busy after each start and end are a running sum. It
    runs within hours, each of which begins with what the hours before it left, so a
    busy repository's day is spread over tasks.
    """
    start = F.unix_micros("started_at").alias("start")
    end = F.coalesce(F.unix_micros("finished_at"), F.unix_micros("started_at") + TIME_LIMIT).alias("end")
    runs = loads(spark, data_dir).select("repo_id", F.col("worker_count").cast("long").alias("workers"), start, end)
    days = F.sequence(F.floor(F.col("start") / DAY), F.floor((F.col("end") - 1) / DAY))
    parts = runs.where("end > start").withColumn("day", F.explode(days)).withColumns(
        {"start": F.greatest("start", F.col("day") * DAY), "end": F.least("end", (F.col("day") + 1) * DAY)}
    )
    change = F.array(
        F.struct(F.col("start").alias("at"), F.col("workers"), F.lit(1).alias("n")),
        F.struct(F.col("end").alias("at"), (-F.col("workers")).alias("workers"), F.lit(-1).alias("n")),
    )
    moments = (
        parts.select("repo_id", "day", F.inline(change))
        .groupBy("repo_id", "day", "at")
        .agg(F.sum("workers").alias("workers"), F.sum("n").alias("n"))
        .withColumn("hour", F.floor(F.col("at") / HOUR))
    )
    earlier = Window.partitionBy("repo_id", "day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy("repo_id", "day", "hour").agg(F.sum("workers").alias("workers"), F.sum("n").alias("n"))
    carried = hours.select(
        "repo_id",
        "day",
        "hour",
        F.coalesce(F.sum("workers").over(earlier), F.lit(0)).alias("workers_before"),
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
    )
    so_far = Window.partitionBy("repo_id", "day", "hour").orderBy("at")
    busy = moments.withColumns({"workers": F.sum("workers").over(so_far), "n": F.sum("n").over(so_far)}).join(
        carried, ["repo_id", "day", "hour"]
    )
    moment = F.struct(
        (F.col("workers") + F.col("workers_before")).alias("workers"),
        (-F.col("at")).alias("early"),
        (F.col("n") + F.col("n_before")).alias("n"),
    )
    peaks = busy.groupBy("repo_id", "day").agg(F.max(moment).alias("peak"))
    used = parts.groupBy("repo_id", "day").agg(
        F.sum(F.col("workers") * (F.col("end") - F.col("start")) / float(HOUR)).alias("worker_hours")
    )
    return peaks.join(used, ["repo_id", "day"]).select(
        "repo_id",
        F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.col("peak.workers").alias("peak_workers"),
        F.timestamp_micros(-F.col("peak.early")).alias("peak_at"),
        F.col("peak.n").alias("peak_loads"),
        "worker_hours",
    )
