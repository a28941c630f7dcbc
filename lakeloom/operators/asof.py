"""As-of join: for each query row, the latest (or earliest) event of the same
key at or before (or after) the query's time.

Spark has no as-of join, and a range condition on a key join would emit every
(query, event) pair of a key. Here both sides are unioned into one time line
per key and resolved with running windows, so no pairs are formed:

1. The time line is cut into ``(key, time bucket)`` windows; a running
   ``last(ignorenulls)`` over events and queries sorted by time finds each
   query's answer inside its own bucket. A key holding a large share of the
   rows is spread over many buckets, hence many tasks.
2. Each ``(key, bucket)`` is reduced to its boundary event, and a running
   window over these summaries (one row per key and bucket, small) carries
   the answer from earlier buckets into buckets that have none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EVENT, _QUERY = 0, 1


def _bucket(t: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(t) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def asof_join(
    queries: DataFrame,
    events: DataFrame,
    *,
    query_key: str,
    query_time: str,
    event_key: str,
    event_time: str,
    tie_break: Sequence[str],
    values: Sequence[str],
    direction: str = "backward",
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Add to every query row the ``values`` of its matching event.

    ``backward``: the event with ``event_time <= query_time`` that is greatest
    by ``(event_time, *tie_break)``. ``forward``: the event with
    ``event_time >= query_time`` that is smallest by that order. Keys are
    compared with equality; a query with a null key or time, or with no
    matching event, gets nulls. Times are ``timestamp`` columns. Query rows
    are returned once each, with all their columns.
    """
    if direction not in ("backward", "forward"):
        raise ValueError("direction must be 'backward' or 'forward'")
    backward = direction == "backward"
    order_fields = [event_time, *tie_break]
    event_struct = F.struct(*[F.col(c).alias(f"v{n}") for n, c in enumerate(values)])
    order_struct = F.struct(*[F.col(c).alias(f"o{n}") for n, c in enumerate(order_fields)])

    ev = events.filter(F.col(event_key).isNotNull() & F.col(event_time).isNotNull()).select(
        F.col(event_key).alias("_k"),
        F.col(event_time).alias("_t"),
        F.lit(_EVENT).alias("_kind"),
        order_struct.alias("_order"),
        event_struct.alias("_ev"),
        F.lit(None).cast(queries.schema).alias("_q"),
    )
    q_struct = F.struct(*[F.col(c) for c in queries.columns])
    qs = queries.select(
        F.col(query_key).alias("_k"),
        F.col(query_time).alias("_t"),
        F.lit(_QUERY).alias("_kind"),
        F.lit(None).cast(ev.schema["_order"].dataType).alias("_order"),
        F.lit(None).cast(ev.schema["_ev"].dataType).alias("_ev"),
        q_struct.alias("_q"),
    )
    matchable = qs.filter(F.col("_k").isNotNull() & F.col("_t").isNotNull())
    unmatchable = qs.filter(F.col("_k").isNull() | F.col("_t").isNull())
    line = ev.unionByName(matchable).withColumn("_b", _bucket(F.col("_t"), bucket_seconds))

    # Events sort before queries at equal times ("at or before/after").
    if backward:
        sort = [F.col("_t").asc(), F.col("_kind").asc(), F.col("_order").asc_nulls_first()]
    else:
        sort = [F.col("_t").desc(), F.col("_kind").asc(), F.col("_order").desc_nulls_first()]
    running = Window.partitionBy("_k", "_b").orderBy(*sort).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    resolved = line.withColumn("_in_bucket", F.last("_ev", ignorenulls=True).over(running))

    # Boundary event of each (key, bucket), then carried across buckets.
    boundary = F.max_by if backward else F.min_by
    per_bucket = line.groupBy("_k", "_b").agg(
        boundary(F.col("_ev"), F.when(F.col("_kind") == _EVENT, F.col("_order"))).alias("_last")
    )
    across = Window.partitionBy("_k").orderBy(F.col("_b").asc() if backward else F.col("_b").desc())
    carried = per_bucket.select(
        "_k",
        "_b",
        F.last("_last", ignorenulls=True)
        .over(across.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carry"),
    )

    answered = (
        resolved.filter(F.col("_kind") == _QUERY)
        .join(carried, ["_k", "_b"], "left")
        .select("_q", F.coalesce("_in_bucket", "_carry").alias("_match"))
    )
    answered = answered.unionByName(
        unmatchable.select("_q", F.lit(None).cast(ev.schema["_ev"].dataType).alias("_match"))
    )
    return answered.select(
        "_q.*", *[F.col(f"_match.v{n}").alias(c) for n, c in enumerate(values)]
    )
