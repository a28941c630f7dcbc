"""The as-of join and the chain walk against brute-force answers."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from lakeloom.operators.asof import asof_join
from lakeloom.operators.chains import walk_to_root

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _events_and_queries(seed):
    rnd = random.Random(seed)
    # Key 1 is hot: most events and queries, spread over many hour buckets.
    events = [
        (rnd.choice([1, 1, 1, 2, 3]), T0 + dt.timedelta(minutes=rnd.randrange(0, 600)), f"e{n:03d}")
        for n in range(120)
    ]
    events.append((1, events[0][1], "zzz"))  # a tie in time, broken by id
    queries = [
        (q, rnd.choice([1, 1, 2, 4, None]), T0 + dt.timedelta(minutes=rnd.randrange(-30, 660)))
        for q in range(80)
    ]
    queries.append((999, 1, events[0][1]))  # exactly at an event time
    queries.append((998, 1, None))
    return events, queries


def _brute(events, queries, direction):
    out = {}
    for q, k, t in queries:
        if k is None or t is None:
            out[q] = None
            continue
        if direction == "backward":
            cands = [(et, eid) for ek, et, eid in events if ek == k and et <= t]
            out[q] = max(cands)[1] if cands else None
        else:
            cands = [(et, eid) for ek, et, eid in events if ek == k and et >= t]
            out[q] = min(cands)[1] if cands else None
    return out


@pytest.mark.parametrize("direction", ["backward", "forward"])
@pytest.mark.parametrize("bucket_seconds", [600, 3600, 86400])
def test_asof_join_matches_brute_force(spark, direction, bucket_seconds):
    events, queries = _events_and_queries(7)
    ev = spark.createDataFrame(events, "ek bigint, et timestamp, eid string")
    qs = spark.createDataFrame(queries, "q bigint, k bigint, t timestamp")
    got = asof_join(
        qs, ev, query_key="k", query_time="t", event_key="ek", event_time="et",
        tie_break=["eid"], values=["eid"], direction=direction, bucket_seconds=bucket_seconds,
    )
    assert got.columns == ["q", "k", "t", "eid"]
    assert {r.q: r.eid for r in got.collect()} == _brute(events, queries, direction)
    assert got.count() == len(queries)


def _brute_walk(parent, ok):
    result = {}
    for start in parent:
        seen, node, steps = set(), start, 0
        while parent[node] is not None and node not in seen:
            seen.add(node)
            node, steps = parent[node], steps + 1
        if parent[node] is not None:  # came back to a visited node: a cycle
            result[start] = (None, None, False)
        elif not ok[node]:
            result[start] = (None, None, False)
        else:
            result[start] = (steps, node, True)
    return result


def test_walk_to_root_matches_brute_force(spark):
    rnd = random.Random(3)
    n = 300
    parent = {}
    for i in range(n):
        parent[i] = rnd.randrange(0, i) if i and rnd.random() < 0.9 else None
    # A long chain, a self loop, a two-cycle with a tail, and a broken root.
    for i in range(300, 420):
        parent[i] = i - 1
    parent[420], parent[421], parent[422], parent[423] = 420, 422, 421, 421
    parent[424], parent[425] = None, 424
    ok = {i: i != 424 for i in parent}
    nodes = spark.createDataFrame(
        [(i, p, ok[i]) for i, p in parent.items()], "node bigint, parent bigint, ok boolean"
    )
    got = walk_to_root(nodes, root_ok=nodes["ok"])
    assert {r.node: (r.steps, r.root, r.resolved) for r in got.collect()} == _brute_walk(parent, ok)
