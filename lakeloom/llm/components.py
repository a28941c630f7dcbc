"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``, both bigint.

    ``component`` is the smallest node that can be reached. Self-links, repeated
    links and links with a null end are allowed; a null end links nothing. An
    empty table gives an empty result.

    Alternates two steps until nothing changes: each node's larger neighbours
    are linked to its smallest neighbour, then its smaller ones. Both keep the
    components and flatten them into stars in a logarithmic number of rounds,
    however long the chains of links are.
    """
    both = links.where("a is not null and b is not null").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    nodes = both.select("a").union(both.select("b")).distinct()
    edges = stored(both.where("a > b").distinct(), "links")
    before = None
    while True:
        edges = stored(_to_smallest(_to_smallest(edges, larger=True), larger=False), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return nodes.join(edges, "a", "left").select(
        F.col("a").alias("node"), F.coalesce("b", "a").alias("component")
    )


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest one.

    ``edges(a, b)`` has a > b. The smallest neighbour comes from a partial
    aggregate and is joined back under a renamed key with its own exchange, so
    that a node with very many neighbours can be split over tasks.
    """
    if larger:
        seen = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        seen = edges
    least = seen.groupBy("a").agg(F.min("b").alias("m")).select(
        F.bitwise_not("a").alias("key"), F.least("a", "m").alias("m")
    )
    joined = seen.join(least, F.bitwise_not(seen["a"]) == least["key"])
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return moved.where("a > b").distinct()
    moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return moved.where("a > b").distinct()
