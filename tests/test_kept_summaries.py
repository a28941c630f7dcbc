"""Summaries that are kept current or merged, against full counts."""

from __future__ import annotations

import datetime as dt
import glob
import os

from lakeloom.plans.common import loads
from lakeloom.plans.day_summary import read_day_summary, update_day_summary
from lakeloom.plans.tiles import tile_period_profile
from lakeloom.streaming.hour_counts import ROWS_PER_HOUR_SQL, count_arriving_hours, current_counts
from tests.conftest import duck_for
from tests.frames import assert_same_rows


def test_a_run_without_new_commits_changes_nothing(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    times = sorted(r.committed_at for r in spark.read.parquet(f"{data_dir}/commits.parquet").collect())
    half = times[len(times) // 2].astimezone(dt.timezone.utc)
    assert update_day_summary(spark, data_dir, scratch, until=half)
    before = sorted(map(str, read_day_summary(spark, scratch).collect()))
    assert not update_day_summary(spark, data_dir, scratch, until=half)
    assert sorted(map(str, read_day_summary(spark, scratch).collect())) == before
    assert update_day_summary(spark, data_dir, scratch)
    assert not update_day_summary(spark, data_dir, scratch)


def test_hour_counts_go_on_after_a_stop(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{data_dir}/landed_rows.parquet").repartition(5)
    for part in (0, 1):
        rows.where(f"load_id % 2 = {part}").write.mode("append").parquet(f"{scratch}/arrived")
        count_arriving_hours(spark, f"{scratch}/arrived", loads(spark, data_dir), f"{scratch}/state", max_files_per_trigger=3)
    assert_same_rows(current_counts(spark, f"{scratch}/state"), duck_for(data_dir).execute(ROWS_PER_HOUR_SQL).df())


def test_a_repeated_micro_batch_counts_once_and_keeps_no_state(spark, scratch):
    at = dt.datetime(2025, 1, 1, 5, 30)
    rows = [(7, at), (7, at), (7, at + dt.timedelta(minutes=29)), (8, at)]
    spark.createDataFrame(rows, "load_id long, datetime_now timestamp_ntz").write.parquet(f"{scratch}/arrived")
    started = dt.datetime(2025, 1, 2, 5, 45, tzinfo=dt.timezone.utc)
    known = spark.createDataFrame([(7, "batches", started)], "load_id long, dataset string, started_at timestamp")

    def count():
        return count_arriving_hours(spark, f"{scratch}/arrived", known, f"{scratch}/state")

    assert not count().lastProgress["stateOperators"]
    (noted,) = glob.glob(f"{scratch}/state/*/commits")
    for name in ("0", ".0.crc"):  # as if the job had stopped just before it noted the end of the batch
        os.remove(f"{noted}/{name}")
    count()
    assert len(glob.glob(f"{scratch}/state/arrived/part=*")) == 2
    hour = dt.datetime(2025, 1, 1, 5)
    counts = {tuple(r) for r in current_counts(spark, f"{scratch}/state").collect()}
    assert counts == {("batches", hour, 3, 2, at + dt.timedelta(minutes=29)), (None, hour, 1, 0, at)}


def test_span_profiles_stay_within_their_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    tiles = {}
    for r in spark.read.parquet(f"{data_dir}/perf_tiles.parquet").collect():
        tiles[r.kind, r.year, r.quarter, r.quadkey] = r
    quarters = {(k, (y, q)) for k, y, q, _ in tiles}
    got = tile_period_profile(spark, data_dir).collect()
    assert len(got) == sum(k == j and a <= b for k, a in quarters for j, b in quarters)
    for span in got:
        inside = (span.from_year, span.from_quarter), (span.to_year, span.to_quarter)
        held = [r for (k, y, q, _), r in tiles.items() if k == span.kind and inside[0] <= (y, q) <= inside[1]]
        assert (span.n_measures, span.n_tests) == (len(held), sum(r.tests for r in held))
        n_tiles = len({r.quadkey for r in held})
        assert abs(span.n_tiles - n_tiles) <= 0.05 * n_tiles
        speeds = [r.avg_d_kbps for r in held]
        for share, speed in ((0.1, span.p10_d_kbps), (0.5, span.p50_d_kbps), (0.9, span.p90_d_kbps)):
            assert speed in speeds
            assert sum(s < speed for s in speeds) <= (share + 0.02) * len(speeds)
            assert sum(s <= speed for s in speeds) >= (share - 0.02) * len(speeds)
