"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Vectors are projected on many random directions. Near vectors lie far out along
the same directions, so each vector is entered only in the list of the direction,
of a group of them, along which it lies farthest. A list is sorted by the value
there, and each entry is compared with those within a window around its value: the
projections in which the two collide are counted, and pairs with enough collisions
are candidates. Windows, the least count and the number of lists per vector are
measured on simulated pairs at the least similarity, so that hardly any is missed.

Entries hold one byte per projection instead of the vector. They only join
candidates into loose groups; the vectors of a group are then compared exactly.
Pairs are never rows: a task counts the links of each vector. Lists and groups with
very many entries are cut into blocks, each pair of which is a task's work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.components import connected_components
from lakeloom.llm.storage import stored

DIRECTIONS = 64  # in a group
COUNTED = 32  # projections whose collisions are counted
STEPS = 32  # of a projected value, for each unit
MISSED = 0.001  # of pairs at the least similarity, at most
LIST = 512  # entries in a list on average, at most
BLOCK = 8192  # entries of a list or vectors of a group that a task holds, about


class Projections:
    """The random directions for vectors of one length, and what near ones have in common."""

    def __init__(self, length: int, least: float, levels: int):
        self.levels = levels
        self.random = np.random.default_rng([42, length])
        self.counted = self.random.standard_normal((length, COUNTED))
        self.groups: list[np.ndarray] = []
        apart = np.sqrt(2 - 2 * least)  # the distance of vectors at the least similarity
        self.window = 3 * apart
        self.near = int(np.ceil(1.5 * apart * STEPS))
        first, second = self._simulated_pairs(length, least)
        codes = self.codes(first), self.codes(second)
        counts = self.collisions(*codes)
        self.least_count = int(np.quantile(counts, MISSED / 2))
        found = np.zeros(len(first), bool)
        while np.mean(found) < 1 - MISSED:
            self.groups.append(self.random.standard_normal((length, levels * DIRECTIONS)))
            (lists, values), (others, near) = (self.entries(v, len(self.groups) - 1) for v in (first, second))
            found |= (lists == others) & (abs(values - near) <= self.window)

    def _simulated_pairs(self, length: int, least: float, n: int = 4000) -> tuple[np.ndarray, np.ndarray]:
        first, other = self.random.standard_normal((2, n, length))
        first /= np.linalg.norm(first, axis=1, keepdims=True)
        if length == 1:
            return first, first
        other -= (first * other).sum(axis=1, keepdims=True) * first
        other /= np.linalg.norm(other, axis=1, keepdims=True)
        return first, least * first + np.sqrt(1 - least**2) * other

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """The counted projections of unit vectors, a byte each."""
        return np.clip(np.rint(vectors @ self.counted * STEPS), -127, 127).astype(np.int8)

    def collisions(self, codes: np.ndarray, others: np.ndarray) -> np.ndarray:
        """For each pair, the number of projections in which they are near."""
        return (abs(codes.astype(np.int16) - others) <= self.near).sum(axis=1)

    def entries(self, vectors: np.ndarray, group: int) -> tuple[np.ndarray, np.ndarray]:
        """The list of each unit vector in a group of directions, and its value there."""
        values = (vectors @ self.groups[group]).reshape(len(vectors), self.levels, DIRECTIONS)
        farthest = abs(values).argmax(axis=2)
        value = np.take_along_axis(values, farthest[:, :, None], axis=2)[:, :, 0]
        lists = np.full(len(vectors), group, np.int64)
        for level in range(self.levels):
            lists = lists * 2 * DIRECTIONS + 2 * farthest[:, level] + (value[:, level] < 0)
        return lists, abs(value[:, 0])


@cache
def projections(length: int, least: float, levels: int) -> Projections:
    return Projections(length, least, levels)


def unit_vectors(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Rows and unit vectors (double precision) of a list column, by vector length."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    out = {}
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        vectors = flat[starts[rows][:, None] + np.arange(length)]
        vectors /= abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows
        out[int(length)] = rows, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return out


def _entries(vectors: DataFrame, least: float, levels: int, with_codes: bool) -> DataFrame:
    """``(group, length, list, value, id, code)``: the lists that each vector is entered in."""
    schema = vectors.select("group", "id").schema
    for name, kind in (("length", "integer"), ("list", "long"), ("value", "double"), ("code", "binary")):
        schema = schema.add(name, kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, (rows, units) in unit_vectors(batch.column(2)).items():
                chosen = batch.take(pa.array(rows))
                known = projections(length, least, levels)
                codes = known.codes(units) if with_codes else np.zeros((len(rows), 0), np.int8)
                codes = pa.array([c.tobytes() for c in codes], pa.binary())
                lengths = pa.array(np.full(len(rows), length, np.int32))
                for group in range(len(known.groups)):
                    lists, values = known.entries(units, group)
                    columns = [chosen.column(0), chosen.column(1), lengths, pa.array(lists), pa.array(values), codes]
                    yield pa.RecordBatch.from_arrays(columns, schema.names)

    return vectors.select("group", "id", "vector").mapInArrow(run, schema)


def in_blocks(frame: DataFrame, sizes: DataFrame, keys: list[str]) -> DataFrame:
    """Deal the rows of large groups to pairs of blocks (``one``, ``two``); ``block`` is their own.

    ``sizes`` has the ``n`` rows of each group with more than ``BLOCK``. Every two
    rows of a group meet in one pair of blocks, those of one block in the pair with
    itself. Other groups are one block.
    """
    n_blocks = F.coalesce(F.ceil(F.col("n") / BLOCK), F.lit(1)).cast("int")
    dealt = frame.join(sizes, keys, "left").withColumn("n_blocks", n_blocks)
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int"))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    pair = {"one": F.least("block", "with"), "two": F.greatest("block", "with")}
    return dealt.withColumns(pair).drop("n", "n_blocks", "with")


def _map_groups(
    frame: DataFrame, keys: list[str], order: list[str], schema: str, links_of: Callable[[dict, np.ndarray], tuple]
) -> DataFrame:
    """Apply ``links_of(columns, bounds)`` to groups of rows with equal ``keys``.

    It gets the columns of several whole groups and the places where groups start
    (and the last one ends), and returns arrays for the columns of ``schema``. A
    group must fit a task's memory.
    """
    out = frame.sparkSession.createDataFrame([], schema).schema
    ordered = frame.withColumn("key", F.xxhash64(*keys)).repartition("key").sortWithinPartitions("key", *keys, *order)
    names = [c for c in ordered.columns if c != "key"]

    def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            ends = _group_ends(batch, keys)
            if held and _same_group(held[-1], batch, keys) and len(ends) == 1:
                held.append(batch)
                continue
            cut = 0
            if held:
                cut = int(ends[0]) if _same_group(held[-1], batch, keys) else 0
                yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            last = int(ends[-2]) if len(ends) > 1 else 0
            if last > cut:
                yield pa.Table.from_batches([batch.slice(cut, last - cut)])
            held = [batch.slice(max(last, cut))] if max(last, cut) < batch.num_rows else []
        if held:
            yield pa.Table.from_batches(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            batch = table.combine_chunks().to_batches()[0]
            columns = {name: batch.column(i) for i, name in enumerate(names)}
            for name, column in columns.items():
                if not pa.types.is_nested(column.type) and not pa.types.is_binary(column.type):
                    columns[name] = column.to_numpy(zero_copy_only=False)
            links = links_of(columns, np.append(0, _group_ends(batch, keys)))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in links], out.names)

    return ordered.select(names).mapInArrow(run, out)


def _group_ends(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    changes = np.zeros(batch.num_rows - 1, bool)
    for key in keys:
        values = batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False)
        changes |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(changes) + 1, batch.num_rows)


def _same_group(before: pa.RecordBatch, after: pa.RecordBatch, keys: list[str]) -> bool:
    at = [after.schema.get_field_index(key) for key in keys]
    return all(before.column(i)[-1] == after.column(i)[0] for i in at)


def _loose_links(least: float, levels: int) -> Callable:
    """Links that join the entries of a list whose projections collide often enough."""

    def links_of(columns: dict, bounds: np.ndarray) -> tuple:
        value, block, ids, lengths = (columns[c] for c in ("value", "block", "id", "length"))
        codes = np.frombuffer(b"".join(columns["code"].to_pylist()), np.int8).reshape(-1, COUNTED)
        one_block = columns["one"] == columns["two"]
        start, end = (np.repeat(b, np.diff(bounds)) for b in (bounds[:-1], bounds[1:]))
        joined = np.arange(len(ids))  # the first entry of the list that each one is joined with
        for length in np.unique(lengths):
            known = projections(int(length), least, levels)
            active, step = np.flatnonzero(lengths == length), 1
            while len(active := active[active + step < end[active]]):
                active = active[value[active + step] - value[active] <= known.window]  # sorted: stays outside
                new = active[joined[active] != joined[active + step]]
                new = new[one_block[new] | (block[new] != block[new + step])]
                new = new[known.collisions(codes[new], codes[new + step]) >= known.least_count]
                for i in new:
                    low, high = sorted((joined[i], joined[i + step]))
                    if low != high:
                        own = joined[start[i] : end[i]]
                        own[own == high] = low
                step += 1
        moved = np.flatnonzero(joined != np.arange(len(ids)))
        return ids[moved], ids[joined[moved]]

    return links_of


def _exact_links(least: float) -> Callable:
    """How many vectors each one of a loose group is linked with, and a link that joins it to them."""

    def links_of(columns: dict, bounds: np.ndarray) -> tuple:
        ids, copies, block = (columns[c] for c in ("id", "copies", "block"))
        joined, n_links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for start, end in zip(bounds, bounds[1:]):
            ((_, units),) = unit_vectors(columns["vector"].slice(start, end - start)).values()
            one_block = columns["one"][start] == columns["two"][start]
            group = slice(start, end)
            lowest, before = np.arange(end - start), None
            while before is None or (lowest != before).any():
                before = lowest.copy()
                for at in range(0, end - start, 256):
                    linked = units[at : at + 256] @ units.T >= least
                    if not one_block:
                        linked &= block[group][at : at + 256, None] != block[group]
                    np.fill_diagonal(linked[:, at:], one_block)
                    n_links[group][at : at + 256] = linked @ copies[group] - one_block
                    reached = np.where(linked, lowest, end - start).min(axis=1)
                    lowest[at : at + 256] = np.minimum(lowest[at : at + 256], reached)
                lowest = lowest[lowest]
            joined[group] = start + lowest
        return ids, ids[joined], n_links

    return links_of


def near_vectors(
    vectors: DataFrame,
    least: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str = "label",
) -> DataFrame:
    """``(id_col, n_links, component_id)`` for every row.

    Vectors of equal ``group_col`` and length are linked when their cosine is at
    least ``least``. ``n_links`` counts the other rows that a vector is linked with;
    ``component_id`` is the smallest id that links lead to, its own included. Equal
    vectors are compared once. A vector that is null, empty, zero or has a null or
    non-finite component, and one without an id or group, is linked with nothing.
    The id is an integer; rows that share one get the same result.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = finite & F.exists(vector_col, lambda x: x != 0) & F.col(group_col).isNotNull() & F.col(id_col).isNotNull()
    usable = F.coalesce(usable, F.lit(False))
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(group_col).alias("group"), F.col(vector_col).alias("vector"), usable.alias("usable")
    )
    distinct = stored(
        rows.where("usable").groupBy("group", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    largest = distinct.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    levels = 1
    while largest / (2 * DIRECTIONS) ** levels > LIST:
        levels += 1

    keys = ["group", "length", "list"]
    sizes = _entries(distinct, least, levels, with_codes=False).groupBy(*keys).agg(F.count("*").alias("n"))
    entries = in_blocks(_entries(distinct, least, levels, with_codes=True), sizes.where(F.col("n") > BLOCK), keys)
    loose = _map_groups(entries, [*keys, "one", "two"], ["value"], "a bigint, b bigint", _loose_links(least, levels))
    groups = stored(connected_components(loose).withColumnRenamed("node", "id"), "loose-groups")

    sizes = groups.groupBy("component").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    members = in_blocks(distinct.drop("group").join(groups, "id"), sizes, ["component"])
    exact = stored(
        _map_groups(members, ["component", "one", "two"], [], "a bigint, b bigint, n bigint", _exact_links(least)),
        "vector-links",
    )
    counts = exact.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    found = counts.join(connected_components(exact).withColumnRenamed("node", "id"), "id")

    # Equal vectors share the result of the one with the smallest id.
    copied = distinct.where("copies > 1").select("group", "vector", F.col("id").alias("same_as"), "copies")
    copied = rows.where("usable").join(copied, ["group", "vector"]).groupBy("id").agg(
        F.min("same_as").alias("same_as"), F.max("copies").alias("copies")
    )
    own = rows.select("id").join(copied, "id", "left").withColumn("of", F.coalesce("same_as", "id"))
    found = found.select(F.col("id").alias("of"), "n", "component")
    return own.join(found, "of", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n", F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "of").alias("component_id"),
    )
