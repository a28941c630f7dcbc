"""Walk parent links to the root of each chain, for every node at once.

Pointer jumping: each round replaces every unfinished node's pointer by its
pointer's pointer, so a chain of depth d is resolved in about log2(d) rounds
of one join each, instead of d rounds. Nodes whose pointer reaches a finished
node finish too. A walk that grows longer than the number of nodes can only
be going round a cycle, and is marked as such. Each round's state is
checkpointed to the shared checkpoint folder, so lineage stays short and a
lost executor costs one round, not the whole walk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.workspace import shared_root


def with_ancestors(nodes: DataFrame, marked: DataFrame) -> DataFrame:
    """The nodes (``node``) of ``marked`` and all that their parent links lead to.

    ``nodes(node, parent)`` has one row per node. Each round doubles the distance
    that the links span, so a chain of depth d takes about log2(d) rounds.
    """
    shared_root(nodes.sparkSession)
    links = nodes.where("parent is not null").select("node", "parent").checkpoint()
    found = marked.select("node").distinct().checkpoint()
    while not links.isEmpty():
        size = found.count()
        above = found.join(links, "node").select(F.col("parent").alias("node"))
        found = found.union(above).distinct().checkpoint()
        if found.count() == size:  # nothing above at this distance, hence none further up
            break
        further = links.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        links = links.join(further, "parent").select("node", F.col("next").alias("parent")).checkpoint()
    return found


def cut_cycles(nodes: DataFrame) -> DataFrame:
    """``(node, parent, ring)``: the same links, with every cycle made a tree.

    The nodes of a cycle get its smallest node as ``ring`` and parent; that node
    gets no parent. All other nodes keep their parent and have no ``ring``.
    """
    shared_root(nodes.sparkSession)
    span, n_nodes = 1, nodes.count()
    links = nodes.where("parent is not null")
    links = links.select("node", F.col("parent").alias("far"), F.least("node", "parent").alias("low")).checkpoint()
    while span < n_nodes and not links.isEmpty():
        further = links.select(F.col("node").alias("far"), F.col("far").alias("next"), F.col("low").alias("next_low"))
        links = links.join(further, "far").select(
            "node", F.col("next").alias("far"), F.least("low", "next_low").alias("low")
        ).checkpoint()
        span *= 2
    # A walk of more steps than there are nodes ends on a cycle and has been round it.
    on_cycle = links.select(F.col("far").alias("node")).distinct()
    rings = links.join(on_cycle, "node").select("node", F.col("low").alias("ring"))
    parent = F.when(F.col("ring").isNull(), F.col("parent")).when(F.col("ring") != F.col("node"), F.col("ring"))
    return nodes.join(rings, "node", "left").select("node", parent.alias("parent"), "ring")


def totals_to_root(
    nodes: DataFrame, own: DataFrame, by: str, totals: dict[str, Callable[[str], Column]]
) -> DataFrame:
    """For every node and value of ``by``: the totals over the node and all above it.

    ``nodes(node, parent)`` has one row per node; ``own`` has ``node``, ``by`` and
    the columns of ``totals``, which maps each to its aggregate function. Every
    node above counts once, also where the links go round in a cycle. Each round
    doubles the distance covered, so a chain of depth d takes about log2(d) rounds.
    """
    tree = cut_cycles(nodes).checkpoint()

    def added(rows: DataFrame) -> DataFrame:
        return rows.groupBy("node", by).agg(*(f(c).alias(c) for c, f in totals.items())).checkpoint()

    columns = [by, *totals]
    held = own.join(tree.where("ring is not null").select("node", "ring"), "node", "left")
    sums = added(held.select(F.coalesce("ring", "node").alias("node"), *columns))
    links = tree.where("parent is not null").select("node", "parent").checkpoint()
    while not links.isEmpty():
        above = links.join(sums.withColumnRenamed("node", "parent"), "parent").select("node", *columns)
        sums = added(sums.select("node", *columns).union(above))
        further = links.select(F.col("node").alias("parent"), F.col("parent").alias("next"))
        links = links.join(further, "parent").select("node", F.col("next").alias("parent")).checkpoint()
    return sums


ACTIVE, DONE, CYCLE = "active", "done", "cycle"


def walk_to_root(
    nodes: DataFrame,
    node: str = "node",
    parent: str = "parent",
    root_ok: Column | None = None,
    max_rounds: int = 80,
) -> DataFrame:
    """One row per node: ``node``, ``steps`` to the root, ``root``, ``resolved``.

    ``nodes`` has one row per node. ``parent`` is the next node up, or null
    at the end of a chain; it must name a node of the table when not null.
    ``root_ok`` (a boolean column of ``nodes``, default true) says whether a
    chain that ends at this node is resolved. Nodes whose walk enters a cycle
    get null ``steps`` and ``root`` and ``resolved`` false; nodes whose chain
    ends at a node with ``root_ok`` false keep null ``steps`` and ``root`` too.
    """
    shared_root(nodes.sparkSession)  # checkpoints go to the shared folder
    ok = root_ok if root_ok is not None else F.lit(True)
    n_nodes = nodes.count()
    start = nodes.select(
        F.col(node).alias("node"),
        F.col(parent).alias("ptr"),
        F.when(F.col(parent).isNull(), 0).otherwise(1).cast("bigint").alias("dist"),
        F.when(F.col(parent).isNull(), F.col(node)).alias("root"),
        F.when(F.col(parent).isNull(), F.lit(0)).cast("bigint").alias("steps"),
        F.when(F.col(parent).isNull(), F.coalesce(ok, F.lit(True))).alias("resolved"),
        F.when(F.col(parent).isNull(), F.lit(DONE)).otherwise(F.lit(ACTIVE)).alias("status"),
    )
    state = start.checkpoint(eager=True)
    for _ in range(max_rounds):
        active = state.filter(F.col("status") == ACTIVE)
        if active.isEmpty():
            break
        target = state.select(
            F.col("node").alias("t_node"),
            F.col("ptr").alias("t_ptr"),
            F.col("dist").alias("t_dist"),
            F.col("root").alias("t_root"),
            F.col("steps").alias("t_steps"),
            F.col("resolved").alias("t_resolved"),
            F.col("status").alias("t_status"),
        )
        step = active.join(target, active["ptr"] == target["t_node"], "inner")
        t_done, t_cycle = F.col("t_status") == DONE, F.col("t_status") == CYCLE
        jumped = F.col("dist") + F.col("t_dist")
        status = (
            F.when(t_done, F.lit(DONE))
            .when(t_cycle | (jumped > F.lit(n_nodes)), F.lit(CYCLE))
            .otherwise(F.lit(ACTIVE))
        )
        advanced = step.select(
            "node",
            F.when(~t_done & ~t_cycle, F.col("t_ptr")).alias("ptr"),
            F.when(~t_done & ~t_cycle, jumped).alias("dist"),
            F.when(t_done, F.col("t_root")).alias("root"),
            F.when(t_done, F.col("dist") + F.col("t_steps")).alias("steps"),
            F.when(t_done, F.col("t_resolved")).otherwise(F.lit(False)).alias("resolved"),
            status.alias("status"),
        )
        state = state.filter(F.col("status") != ACTIVE).unionByName(advanced).checkpoint(eager=True)
    else:
        raise RuntimeError("chain walk did not finish; raise max_rounds")
    settled = F.col("resolved") & (F.col("status") == DONE)
    return state.select(
        "node",
        F.when(settled, F.col("steps")).alias("steps"),
        F.when(settled, F.col("root")).alias("root"),
        F.coalesce(settled, F.lit(False)).alias("resolved"),
    )


def smallest_linked(links: DataFrame) -> DataFrame:
    """``(node, smallest)`` for every node of ``links(a, b)``: the smallest node that links lead to.

    Links go both ways. Each round, every group joins its smallest neighbouring group
    if that is smaller, and only the links between different groups are kept, so the
    links dwindle with every round.
    """
    shared_root(links.sparkSession)
    pairs = links.select("a", "b").where("a <> b")
    edges = pairs.union(pairs.select("b", "a")).distinct().checkpoint()
    found = edges.select(F.col("a").alias("node"), F.col("a").alias("smallest")).distinct().checkpoint()
    while not edges.isEmpty():
        nearest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        roots = walk_to_root(nearest.select("node", F.when(F.col("low") < F.col("node"), F.col("low")).alias("parent")))
        group_of = {end: roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in ("a", "b")}
        moved = roots.select(F.col("node").alias("smallest"), "root")
        found = found.join(moved, "smallest", "left").select("node", F.coalesce("root", "smallest").alias("smallest")).checkpoint()
        edges = (
            edges.join(group_of["a"], "a")
            .join(group_of["b"], "b")
            .select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
    return found
