"""Slow areas and tile versions on small maps made up for the tests."""

from __future__ import annotations

import random

from lakeloom.operators.chains import smallest_linked
from lakeloom.plans import coverage

TILES = (
    "quadkey string, kind string, year int, quarter int, tile string, avg_d_kbps long, avg_u_kbps long, "
    "avg_lat_ms long, tests long, devices long"
)


def tile(quadkey, speed, quarter=1, kind="fixed", tests=1):
    return (quadkey, kind, 2024, quarter, "POLYGON", speed, 1, None, tests, 1)


def test_smallest_linked_matches_a_search(spark):
    rnd = random.Random(5)
    links = [(rnd.randrange(400), rnd.randrange(400)) for _ in range(260)]
    links += [(n, n + 1) for n in range(500, 560)] + [(700, 700)]
    links += [(640, n) for n in range(600, 640)]
    label = {n: n for pair in links for n in pair if pair[0] != pair[1]}
    for _ in label:
        before = dict(label)
        for a, b in links:
            if a != b:
                label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    got = smallest_linked(spark.createDataFrame(links, "a int, b int"))
    assert {r.node: r.smallest for r in got.collect()} == label


def test_cells_touch_at_corners_but_not_across_map_edges(spark, scratch):
    west, east = "0" * 11, "1" * 11  # the two upper corners of the map
    rows = [
        tile(west + "00000", 1000, tests=3),
        tile(west + "00001", 5000),
        tile("0" * 10 + "3" + "00000", 1000),  # diagonal to the first cell
        tile(east + "00000", 1000),
        tile("0" * 10 + "1" + "00000", 90_000),  # fast
        tile("0" * 10 + "2" + "00000", 1000, tests=0),
        tile("0" * 10, 1000),  # too short
        tile(west + "00000", 1000, quarter=2),
    ]
    spark.createDataFrame([*rows, rows[0]], TILES).write.parquet(f"{scratch}/perf_tiles.parquet")
    got = coverage.slow_coverage_areas(spark, scratch).select("quarter", "area_id", "n_cells", "n_tiles", "n_tests", "d_kbps")
    assert sorted(map(tuple, got.collect())) == [(1, west, 2, 3, 5, 1800.0), (1, east, 1, 1, 1, 1000.0), (2, west, 1, 1, 1, 1000.0)]
