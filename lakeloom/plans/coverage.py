"""Where connections are slow over a wide stretch, and how published tiles change."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.chains import smallest_linked
from lakeloom.operators.versions import Repository
from lakeloom.plans.common import freeze
from lakeloom.sources.tables import read_table
from lakeloom.workspace import run_folder

PERIOD = ["kind", "year", "quarter"]
MEASURES = ["tile", "avg_d_kbps", "avg_u_kbps", "avg_lat_ms", "tests", "devices"]

AREAS_OF_TOUCHING_SLOW_CELLS_SQL = """
WITH RECURSIVE t AS (SELECT DISTINCT ON (quadkey, kind, year, quarter) * FROM perf_tiles),
c AS (
  SELECT kind, year, quarter, quadkey[:11] AS cell, count(*) AS n_tiles, sum(tests)::BIGINT AS n_tests,
         sum(avg_d_kbps::DOUBLE * tests) AS total,
         list_sum([(ascii(quadkey[i]) - 48) % 2 * 2 ** (11 - i) FOR i IN range(1, 12)]) AS x,
         list_sum([(ascii(quadkey[i]) - 48) // 2 * 2 ** (11 - i) FOR i IN range(1, 12)]) AS y
  FROM t WHERE tests >= 1 AND regexp_matches(quadkey, '^[0-3]{11}') GROUP BY ALL
  HAVING sum(avg_d_kbps::DOUBLE * tests) / sum(tests) < 25000),
e AS (
  SELECT kind, year, quarter, a.cell AS a, b.cell AS b
  FROM c a JOIN c b USING (kind, year, quarter) WHERE abs(a.x - b.x) <= 1 AND abs(a.y - b.y) <= 1),
r AS (
  SELECT kind, year, quarter, a, b FROM e
  UNION
  SELECT kind, year, quarter, r.a, e.b FROM r JOIN e USING (kind, year, quarter) WHERE r.b = e.a),
m AS (SELECT kind, year, quarter, a AS cell, min(b) AS area_id FROM r GROUP BY ALL)
SELECT kind, year, quarter, area_id, count(*) AS n_cells, sum(n_tiles)::BIGINT AS n_tiles,
       sum(n_tests)::BIGINT AS n_tests, sum(total) / sum(n_tests) AS d_kbps
FROM m JOIN c USING (kind, year, quarter, cell) GROUP BY ALL
"""

TILES_THAT_DIFFER_FROM_THE_VERSION_BEFORE_SQL = """
WITH t AS (SELECT DISTINCT ON (quadkey, kind, year, quarter) * FROM perf_tiles),
v AS (
  SELECT *, lag((year, quarter)) OVER (PARTITION BY kind ORDER BY year, quarter) AS before
  FROM (SELECT DISTINCT kind, year, quarter FROM t)),
n AS (SELECT v.before, t.* FROM t JOIN v USING (kind, year, quarter)),
o AS (SELECT v.year AS y, v.quarter AS q, t.* FROM t JOIN v ON v.kind = t.kind AND v.before = (t.year, t.quarter)),
d AS (
  SELECT coalesce(n.kind, o.kind) AS kind, coalesce(n.year, o.y) AS year, coalesce(n.quarter, o.q) AS quarter,
         coalesce(n.quadkey, o.quadkey) AS quadkey,
         CASE WHEN o.quadkey IS NULL THEN 'added' WHEN n.quadkey IS NULL THEN 'removed'
              WHEN (n.tile, n.avg_d_kbps, n.avg_u_kbps, n.avg_lat_ms, n.tests, n.devices) IS DISTINCT FROM
                   (o.tile, o.avg_d_kbps, o.avg_u_kbps, o.avg_lat_ms, o.tests, o.devices) THEN 'changed' END AS change,
         n.avg_d_kbps - o.avg_d_kbps AS d
  FROM n FULL JOIN o ON o.kind = n.kind AND o.y = n.year AND o.q = n.quarter AND o.quadkey = n.quadkey)
SELECT kind, year, quarter, quadkey, change, CASE change WHEN 'changed' THEN d END AS d_change
FROM d WHERE change IS NOT NULL
"""


def slow_coverage_areas(spark: SparkSession, data_dir: str, zoom: int = 11, slow_kbps: int = 25_000) -> DataFrame:
    """Areas of touching map cells whose mean download speed is below ``slow_kbps``.

    A cell is the map square at ``zoom``. Cells also touch at a corner, but not across
    the edges of the map. Tiles are summed up to cells first, so what follows grows
    with the map and not with the tests.
    """
    tiles = read_table(spark, data_dir, "perf_tiles").dropDuplicates(["quadkey", *PERIOD])
    cell = F.substring("quadkey", 1, zoom)
    cells = (
        tiles.where((F.col("tests") >= 1) & F.col("quadkey").rlike(f"^[0-3]{{{zoom}}}"))
        .groupBy(*PERIOD, cell.alias("cell"))
        .agg(
            F.count("*").alias("n_tiles"),
            F.sum("tests").cast("bigint").alias("n_tests"),
            F.sum(F.col("avg_d_kbps").cast("double") * F.col("tests")).alias("total"),
        )
        .where(F.col("total") / F.col("n_tests") < slow_kbps)
    )
    cells = freeze(cells, f"{run_folder(spark, 'slow_coverage_areas')}/cells")
    # A digit's low bit belongs to the column, its high bit to the row.
    column, row = (F.conv(F.translate("cell", "0123", bits), 2, 10).cast("int") for bits in ("0101", "0011"))
    node = F.struct(*PERIOD, "cell")
    placed = cells.select(*PERIOD, column.alias("x"), row.alias("y"), node.alias("a"))
    ways = F.array(*(F.struct((F.col("x") + x).alias("x"), (F.col("y") + y).alias("y")) for x, y in ((1, 0), (-1, 1), (0, 1), (1, 1))))
    beside = placed.select(*PERIOD, F.col("a").alias("b"), F.inline(ways))
    areas = smallest_linked(placed.join(beside, [*PERIOD, "x", "y"]).select("a", "b"))
    areas = areas.select("node.*", F.col("smallest.cell").alias("area_id"))
    return (
        cells.join(areas, [*PERIOD, "cell"], "left")
        .groupBy(*PERIOD, F.coalesce("area_id", "cell").alias("area_id"))
        .agg(
            F.count("*").alias("n_cells"),
            F.sum("n_tiles").alias("n_tiles"),
            F.sum("n_tests").alias("n_tests"),
            (F.sum("total") / F.sum("n_tests")).alias("d_kbps"),
        )
    )


def commit_tile_versions(repo: Repository, tiles: DataFrame) -> list[tuple[int, int, str]]:
    """Commit each quarter of ``tiles`` on ``main``, in order; returns ``(year, quarter, commit id)``.

    The tiles of a kind take the place of those that its last quarter had, which stay
    readable in the commits before. Kinds without tiles in a quarter stay as they are.
    """
    commits, current = [], {}
    for year, quarter in sorted(tuple(r) for r in tiles.select("year", "quarter").distinct().collect()):
        now = tiles.where((F.col("year") == year) & (F.col("quarter") == quarter))
        kinds = [r.kind for r in now.select("kind").distinct().collect()]
        parts = repo.spark.createDataFrame([(kind, "main") for kind in kinds], "write_id string, branch string")
        ids = {r.given: r.write_id for r in repo.write_many("tiles", now.withColumn("of_kind", F.col("kind")), ["kind"], "of_kind", parts).collect()}
        old = repo.spark.createDataFrame([(current[k],) for k in kinds if k in current], "write_id string")
        commits.append((year, quarter, repo.commit("main", f"tiles of {year} Q{quarter}", without=old)))
        current |= ids
    return commits


def tile_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tiles that each published quarter added, removed or changed, per kind.

    Each quarter is committed as a new version, and compared with the commit before as
    both read back.
    """
    repo = Repository.create(spark, f"{run_folder(spark, 'tile_version_changes')}/repo")
    tiles = read_table(spark, data_dir, "perf_tiles").dropDuplicates(["quadkey", *PERIOD])
    key, measures = ["kind", "quadkey"], F.struct(*MEASURES)
    changes, before = [], None
    for year, quarter, commit in commit_tile_versions(repo, tiles.select("quadkey", *PERIOD, *MEASURES)):
        held = repo.read("main", "tiles", commit=commit)
        new = held.where((F.col("year") == year) & (F.col("quarter") == quarter))
        old = repo.read("main", "tiles", commit=before) if before else held.limit(0)
        old = old.join(F.broadcast(new.select("kind").distinct()), "kind", "left_semi")  # a row per kind
        both = new.select(*key, measures.alias("new")).join(old.select(*key, measures.alias("old")), key, "full")
        change = (
            F.when(F.col("old").isNull(), "added")
            .when(F.col("new").isNull(), "removed")
            .when(~F.col("new").eqNullSafe(F.col("old")), "changed")
        )
        d_change = F.when(F.col("change") == "changed", F.col("new.avg_d_kbps") - F.col("old.avg_d_kbps"))
        when = [F.lit(year).cast("int").alias("year"), F.lit(quarter).cast("int").alias("quarter")]
        changes.append(
            both.withColumn("change", change)
            .where("change is not null")
            .select("kind", *when, "quadkey", "change", d_change.alias("d_change"))
        )
        before = commit
    if not changes:
        return spark.createDataFrame([], "kind string, year int, quarter int, quadkey string, change string, d_change long")
    return reduce(DataFrame.union, changes)
