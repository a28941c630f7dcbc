"""What each of several document filters removes, in every order of applying them.

A filter removes the documents that fail it and that no filter before it removed,
so what a set of filters removes together does not depend on their order. This
makes the removals a cooperative game: the worth of a coalition of filters is the
number of documents that fail at least one of them. Its Hart-Mas-Colell potential,
worked out from smaller coalitions to larger ones, gives each filter's fair share
of all removals: the potential of all filters less the potential without it. What
a filter removes at a certain step of an order is the difference in worth of two
coalitions.

The documents are only counted, by part and by which filters they fail; the games
are played on these counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
MIN_WORDS = 200
SYMBOLS = b"#$%&*|"
UPPER = bytes(range(ord("A"), ord("Z") + 1))

REPORT = """part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint,
    unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"""


def failed_text_filters(text: str) -> int:
    """Which of the filters A to D a text fails, as bits from A (1) to D (8).

    A: fewer than 200 words. B: under half of its words are distinct. C: over 3 %
    of its characters are A-Z. D: it has one of ``#$%&*|``. ASCII white space
    separates words. An empty text fails A alone.
    """
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    upper = len(raw) - len(raw.translate(None, UPPER))
    failed = (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < 50 * len(words),
        100 * upper > 3 * len(text),
        len(raw.translate(None, SYMBOLS)) < len(raw),
    )
    return sum(bit << i for i, bit in enumerate(failed))


def failure_counts(docs: DataFrame, repeated: int = 1 << 4) -> DataFrame:
    """``(part, failed, good, toxic, n)``: how many documents fail which filters.

    ``docs`` has ``doc_id``, ``part``, ``failed`` (bits of the filters failed),
    ``digest`` (of the text), ``good`` and ``toxic``. A document whose text also
    belongs to a smaller id fails the filter with the bit ``repeated`` too. Only one
    row per text and kind of document is shuffled, however many copies there are.
    Documents without an id come after all others; of rows that share an id and a
    text, one counts as the original.
    """
    kind = ["part", "failed", "good", "toxic"]
    copies = docs.groupBy("digest", *kind).agg(
        F.min(F.coalesce("doc_id", F.lit(2**63 - 1))).alias("first_id"), F.count("*").alias("n")
    )
    as_repeated = F.col("failed").bitwiseOR(F.lit(repeated)).alias("failed")
    of_text = copies.groupBy("digest").agg(F.min(F.struct("first_id", *kind)).alias("original")).select("original.*")
    moves = [
        copies.select("part", as_repeated, "good", "toxic", "n"),
        of_text.select("part", as_repeated, "good", "toxic", F.lit(-1).cast("long").alias("n")),
        of_text.select(*kind, F.lit(1).cast("long").alias("n")),
    ]
    return moves[0].union(moves[1]).union(moves[2]).groupBy(*kind).agg(F.sum("n").alias("n"))


def worths(counts: np.ndarray) -> np.ndarray:
    """For every coalition of filters, the documents that fail at least one of them.

    ``counts[p]`` is the number of documents that fail exactly the filters in ``p``.
    """
    coalitions = np.arange(len(counts))
    return np.array([counts[coalitions & s != 0].sum() for s in coalitions])


def potentials(worth: np.ndarray) -> list[int]:
    """Every coalition's potential times the number of orders of all filters, exactly.

    That of no filters is zero; any other is the mean, over its filters, of the
    worth's share and the potential without the filter.
    """
    n = len(worth).bit_length() - 1
    orders = math.factorial(n)
    potential = [0] * len(worth)
    for s in range(1, len(worth)):  # its subsets have smaller numbers
        without = sum(potential[s ^ 1 << i] for i in range(n) if s >> i & 1)
        potential[s] = (orders * int(worth[s]) + without) // s.bit_count()
    return potential


def order_report(part: str, counts: np.ndarray, good: np.ndarray, toxic: np.ndarray, filters: str) -> list[tuple]:
    """A row for every order of the filters and every step of it (see ``audit_filters``)."""
    total, everything = int(counts.sum()), len(counts) - 1
    worth, good_worth, toxic_worth = worths(counts), worths(good), worths(toxic)
    potential = potentials(worth)
    rows = []
    for order in permutations(range(len(filters))):
        name, before = "".join(filters[i] for i in order), 0
        for step, i in enumerate(order, 1):
            bit = 1 << i
            after = before | bit
            removed = int(worth[after] - worth[before])
            rows.append(
                (
                    part,
                    name,
                    step,
                    total - int(worth[after]),
                    removed,
                    int(worth[bit]) - removed,
                    int(worth[everything] - worth[everything ^ bit]),
                    int(good_worth[after] - good_worth[before]),
                    int(toxic_worth[after] - toxic_worth[before]),
                    potential[everything] - potential[everything ^ bit],
                )
            )
            before = after
    return rows


def audit_filters(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """Report every order and step of applying ``filters`` to each part of a corpus.

    ``counts`` are those of ``failure_counts``; the filter named by the letter at
    place i of ``filters`` has bit i. For each step: documents kept so far and
    removed here, those that fail the filter but were gone already (``redundant``)
    or fail no other (``unique_fails``), the good and toxic ones removed here, and
    ``shapley``, the filter's removals added up over all orders. A corpus without
    documents has no parts and so no rows.
    """
    entry = F.struct("failed", "good", "toxic", "n")
    parts = counts.groupBy("part").agg(F.collect_list(entry).alias("counts"))  # 4 x 2**filters at most
    schema = counts.sparkSession.createDataFrame([], REPORT).schema

    def play(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        fields = to_arrow_schema(schema)
        for batch in batches:
            for part, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                every, good, toxic = np.zeros((3, 1 << len(filters)), np.int64)
                for c in found:
                    every[c["failed"]] += c["n"]
                    good[c["failed"]] += c["n"] * c["good"]
                    toxic[c["failed"]] += c["n"] * c["toxic"]
                columns = zip(*order_report(part, every, good, toxic, filters))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

    return parts.mapInArrow(play, schema)
