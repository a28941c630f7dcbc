"""The trie of conversations that begin alike.

A node is a sequence of turns with which at least one conversation begins; the
conversations that begin with it are its members. Conversations are dealt to
shards of successive ids. In a shard, an index leads from a turn at a position to
the set of conversations that have it there, kept as a bitmap. A walk from the
root intersects the bitmap of a node with those of the next position: each result
that is not empty is a child, its ones are the members.

Shards know nodes by a digest of their turns, so that equal nodes of different
shards are added up. Sums over a node's subtree are sums over its members: every
node and leaf belongs to the smallest conversation that has it, and a member
counts those that belong to it from the node's depth on. Nothing is compared pair
by pair, and no step grows with the depth of the trie.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import blake2b, sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.storage import stored

SHARD = 2048  # conversations in one set of bitmaps
SHARD_TURNS = 65_536  # a shard ends early once it has so many turns
SALTS = 32

ROOT = b"\0" * 16


def turn_digests(turns: str) -> Column:
    """For an array of ``(role, text)``, their digests and numbers of words.

    Null roles and texts count as empty. ASCII white space separates words.
    """

    def digest(turn: Column) -> Column:
        role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
        return F.struct(
            F.unhex(F.md5(F.concat(F.char_length(role), F.lit(":"), role, text).cast("binary"))).alias("digest"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
        )

    return F.transform(F.coalesce(turns, F.array()), digest)


def members_of(bitmap: int) -> Iterator[int]:
    """The places of the ones in ``bitmap``, in ascending order."""
    while bitmap:
        lowest = bitmap & -bitmap
        yield lowest.bit_length() - 1
        bitmap ^= lowest


def shard_nodes(turns: list[list[bytes]]) -> Iterator[tuple[bytes, bytes, int, int, int]]:
    """``(node, parent, depth, members, ends)`` of one shard's trie, the root first.

    ``turns`` has each conversation's turn digests. ``members`` and ``ends`` are
    bitmaps of the conversations that begin with the node and that are over there.
    """
    index: list[dict[bytes, int]] = []
    ends: dict[int, int] = defaultdict(int)
    for i, conversation in enumerate(turns):
        ends[len(conversation)] |= 1 << i
        while len(index) < len(conversation):
            index.append(defaultdict(int))
        for position, turn in enumerate(conversation):
            index[position][turn] |= 1 << i
    open_nodes = [(ROOT, b"", 0, (1 << len(turns)) - 1)]
    while open_nodes:
        node, parent, depth, members = open_nodes.pop()
        over = members & ends.get(depth, 0)
        yield node, parent, depth, members, over
        going_on = members ^ over
        while going_on:
            turn = turns[(going_on & -going_on).bit_length() - 1][depth]
            child = going_on & index[depth][turn]
            going_on ^= child
            open_nodes.append((blake2b(node + turn, digest_size=16).digest(), node, depth + 1, child))


def _in_shards(frame: DataFrame, schema: str, rows_of: Callable[[list[dict]], Iterator[tuple]]) -> DataFrame:
    """Apply ``rows_of`` to shards of successive conversations, as rows of ``schema``."""
    out = frame.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        fields = to_arrow_schema(out)

        def results(shard: list[dict]) -> Iterator[pa.RecordBatch]:
            rows = list(rows_of(shard))
            for start in range(0, len(rows), 8192):
                columns = zip(*rows[start : start + 8192])
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

        shard, n_turns = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                for row in batch.slice(start, 256).to_pylist():
                    shard.append(row)
                    n_turns += len(row["turns"])
                    if len(shard) == SHARD or n_turns >= SHARD_TURNS:
                        yield from results(shard)
                        shard, n_turns = [], 0
        if shard:
            yield from results(shard)

    ordered = frame.repartitionByRange("conv_id").sortWithinPartitions("conv_id")
    return ordered.mapInArrow(run, out)


def _partial_nodes(shard: list[dict]) -> Iterator[tuple]:
    ids = [row["conv_id"] for row in shard]
    turns = [[t["digest"] for t in row["turns"]] for row in shard]
    words = [[t["words"] for t in row["turns"]] for row in shard]
    to_end = [list(accumulate(reversed(w)))[::-1] + [0] for w in words]  # words from each turn on
    for node, parent, depth, members, over in shard_nodes(turns):
        places = list(members_of(members))
        own = words[places[0]][depth - 1] if depth else 0
        said = sum(to_end[i][depth - 1] if depth else to_end[i][0] for i in places)
        yield node, parent, depth, own, ids[places[0]], len(places), said, [ids[i] for i in members_of(over)]


def _partial_sums(shard: list[dict]) -> Iterator[tuple]:
    turns = [[t["digest"] for t in row["turns"]] for row in shard]
    own = []
    for row in shard:
        first = row["owned_from"]  # null: all nodes belong to smaller conversations
        words = [t["words"] if first is not None and d >= first else 0 for d, t in enumerate(row["turns"], 1)]
        own.append(list(accumulate(reversed(words)))[::-1] + [0])
    leaves = [int(row["owns_leaf"] or 0) for row in shard]
    for node, _, depth, members, _ in shard_nodes(turns):
        places = list(members_of(members))
        yield node, sum(own[i][max(depth - 1, 0)] for i in places), sum(leaves[i] for i in places)


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``conversations``, and where each conversation ends.

    ``conversations`` has ``conv_id`` (bigint) and ``turns``, an array of structs
    with ``role`` and ``text``, in order; other columns are ignored. Two turns are
    equal when role and text are; null ones count as empty. A conversation without
    turns (or null) ends at the root. Rows without an id are left out, and of rows
    that share an id only one counts. A conversation is one row, so its digests
    (16 bytes a turn) must fit a task's memory. Without conversations there is no
    root either.

    Nodes: ``node`` (a digest of its turns), ``conv_id`` (its smallest member) and
    ``depth``, which together lead to its text; ``parent_conv_id`` (null for the
    root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without
    children in its subtree, itself included) and ``saved_tokens``: the words that
    need no second pass in its subtree when a shared beginning is worked on once.

    Ends: ``(node, first_id, ids)`` with the conversations that end at a node, in
    ascending runs: those of a later ``first_id`` are all greater.
    """
    digests = conversations.where("conv_id is not null").select("conv_id", turn_digests("turns").alias("turns"))
    digests = stored(digests.groupBy("conv_id").agg(F.min("turns").alias("turns")), "turn-digests")
    parts = stored(
        _in_shards(
            digests,
            "node binary, parent binary, depth int, words bigint, first_id bigint, n bigint, said bigint, ids array<bigint>",
            _partial_nodes,
        ),
        "shard-nodes",
    )
    nodes = stored(
        parts.groupBy("node", "parent", "depth", "words").agg(
            F.min("first_id").alias("conv_id"),
            F.sum("n").alias("n_convs"),
            F.sum("said").alias("said"),
            (F.sum(F.size("ids")) == F.sum("n")).alias("leaf"),
        ),
        "nodes",
    )
    # A conversation's own nodes are the last ones on its path: where it is the
    # smallest member once, it stays so further down.
    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned_from"), F.max("leaf").alias("owns_leaf"))
    sums = _in_shards(digests.join(owners, "conv_id", "left"), "node binary, unsaid bigint, leaves bigint", _partial_sums)
    sums = sums.select("node", "unsaid", "leaves", F.lit(0).alias("children"))
    none = F.lit(0).cast("long")
    children = nodes.where("depth > 0").select(F.col("parent").alias("node"), none, none, F.lit(1))
    totals = sums.union(children).groupBy("node").agg(
        F.sum("unsaid").alias("unsaid"), F.sum("leaves").alias("n_leaves"), F.sum("children").alias("n_children")
    )
    found = nodes.join(totals, "node").join(_parent_ids(nodes), "node", "left")
    return (
        found.select(
            "node",
            "conv_id",
            F.col("depth").cast("long").alias("depth"),
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            (F.col("said") - F.col("unsaid")).alias("saved_tokens"),
        ),
        parts.where(F.size("ids") > 0).select("node", F.col("ids")[0].alias("first_id"), "ids"),
    )


def _parent_ids(nodes: DataFrame) -> DataFrame:
    """``(node, parent_conv_id)`` for all nodes below the root.

    The children of a node are dealt to salts, each of which looks the parent up
    once, so that a node with very many children is not one task's work.
    """
    salt = F.pmod(F.xxhash64("node"), F.lit(SALTS)).alias("salt")
    below = nodes.where("depth > 0").select("node", "parent", salt)
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    asked = below.select("parent", "salt").distinct().join(above, "parent")
    return below.join(asked, ["parent", "salt"]).select("node", "parent_conv_id")


def list_digests(ends: DataFrame) -> DataFrame:
    """``(node, digest)``: the SHA-256 of the comma-joined ids that end at each node.

    The ids are hashed as they come, run after run, and never held together.
    """
    schema = ends.sparkSession.createDataFrame([], "node binary, digest string").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        node, state, done = None, None, []

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields
            )

        fields = to_arrow_schema(schema)
        for batch in batches:
            for i in range(batch.num_rows):
                current, run_ids = batch.column(0)[i].as_py(), ",".join(map(str, batch.column(1)[i].as_py()))
                if current == node:
                    state.update(b"," + run_ids.encode())
                    continue
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = current, sha256(run_ids.encode())
            if len(done) >= 4096:
                yield batch_of(done)
                done = []
        if node is not None:
            done.append((node, state.hexdigest()))
            yield batch_of(done)

    ordered = ends.repartition("node").sortWithinPartitions("node", "first_id")
    return ordered.select("node", "ids").mapInArrow(run, schema)
