"""Reports over the speed-test tiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.sources.tables import read_table
from lakeloom.workspace import run_folder

REGION_SPEEDS_PER_QUARTER_SQL = """
WITH t AS (SELECT DISTINCT ON (quadkey, kind, year, quarter) * FROM perf_tiles),
m AS (
  SELECT substr(quadkey, 1, 8) AS region, kind, year, quarter,
         count(*) AS n_tiles, sum(tests)::BIGINT AS n_tests,
         sum(avg_d_kbps::DOUBLE * tests) / sum(tests) AS d_kbps,
         sum(avg_u_kbps::DOUBLE * tests) / sum(tests) AS u_kbps,
         sum(avg_lat_ms::DOUBLE * tests) / sum(tests) FILTER (avg_lat_ms IS NOT NULL) AS lat_ms
  FROM t WHERE tests >= 1 GROUP BY ALL)
SELECT m.*, m.d_kbps / nullif(p.d_kbps, 0) AS d_ratio, m.u_kbps / nullif(p.u_kbps, 0) AS u_ratio
FROM m LEFT JOIN m p ON p.region = m.region AND p.kind = m.kind
  AND p.year = m.year - (m.quarter = 1)::INT
  AND p.quarter = CASE m.quarter WHEN 1 THEN 4 ELSE m.quarter - 1 END
"""


def tile_region_trend(spark: SparkSession, data_dir: str, zoom: int = 8) -> DataFrame:
    """Speeds per map region, kind and quarter, next to those of the quarter before.

    A region is the tile at ``zoom`` around a tile. Means are weighted by tests;
    repeated rows count once and tiles without tests do not count.
    """
    tiles = read_table(spark, data_dir, "perf_tiles").dropDuplicates(["quadkey", "kind", "year", "quarter"])

    def mean(value: str) -> Column:
        tests = F.when(F.col(value).isNotNull(), F.col("tests"))
        return F.sum(F.col(value).cast("double") * tests) / F.sum(tests)

    quarters = (
        tiles.where("tests >= 1")
        .groupBy(F.substring("quadkey", 1, zoom).alias("region"), "kind", "year", "quarter")
        .agg(
            F.count("*").alias("n_tiles"),
            F.sum("tests").cast("bigint").alias("n_tests"),
            mean("avg_d_kbps").alias("d_kbps"),
            mean("avg_u_kbps").alias("u_kbps"),
            mean("avg_lat_ms").alias("lat_ms"),
        )
    )
    first = F.col("quarter") == 1
    own = quarters.withColumns(
        {
            "year_before": F.col("year") - first.cast("int"),
            "quarter_before": F.when(first, 4).otherwise(F.col("quarter") - 1),
        }
    )
    before = quarters.select(
        "region",
        "kind",
        F.col("year").alias("year_before"),
        F.col("quarter").alias("quarter_before"),
        F.nullif("d_kbps", F.lit(0.0)).alias("d_before"),
        F.nullif("u_kbps", F.lit(0.0)).alias("u_before"),
    )
    return own.join(before, ["region", "kind", "year_before", "quarter_before"], "left").select(
        *quarters.columns,
        (F.col("d_kbps") / F.col("d_before")).alias("d_ratio"),
        (F.col("u_kbps") / F.col("u_before")).alias("u_ratio"),
    )


SKETCH_SIZE = 1000  # of the speed sketches: ranks are off by about 0.3 %
COUNTER_BITS = 14  # of the tile counters: counts are off by about 1 %


def summarize_quarters(spark: SparkSession, data_dir: str, path: str) -> None:
    """Store one small summary per kind and quarter: counts, and sketches of tiles and speeds."""
    tiles = read_table(spark, data_dir, "perf_tiles").dropDuplicates(["quadkey", "kind", "year", "quarter"])
    tiles.groupBy("kind", "year", "quarter").agg(
        F.count("*").alias("n_measures"),
        F.sum("tests").cast("bigint").alias("n_tests"),
        F.hll_sketch_agg("quadkey", COUNTER_BITS).alias("tiles"),
        F.kll_sketch_agg_bigint("avg_d_kbps", SKETCH_SIZE).alias("speeds"),
    ).write.parquet(path)


def tile_period_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tiles and typical download speeds for every span of quarters of a kind.

    Spans are answered by merging the stored summaries of their quarters; the tiles
    are read once. Distinct tiles and the ranks of speeds are estimates.
    """
    path = f"{run_folder(spark, 'tile_period_profile')}/quarters"
    summarize_quarters(spark, data_dir, path)
    quarters = spark.read.parquet(path)  # a row per kind and quarter
    at = F.struct("year", "quarter")
    first, last = (quarters.select("kind", at.alias(name)) for name in ("from", "to"))
    spans = first.join(last, "kind").where("from <= to").join(quarters.withColumn("at", at), "kind").where("at between from and to")
    merged = spans.groupBy("kind", "from", "to").agg(
        F.sum("n_measures").alias("n_measures"),
        F.sum("n_tests").alias("n_tests"),
        F.hll_sketch_estimate(F.hll_union_agg("tiles")).alias("n_tiles"),
        F.kll_merge_agg_bigint("speeds", SKETCH_SIZE).alias("speeds"),
    )
    return merged.select(
        "kind",
        *(F.col(f"{end}.{part}").alias(f"{end}_{part}") for end in ("from", "to") for part in ("year", "quarter")),
        "n_measures",
        "n_tests",
        "n_tiles",
        *(F.kll_sketch_get_quantile_bigint("speeds", F.lit(p / 100)).alias(f"p{p}_d_kbps") for p in (10, 50, 90)),
    )
