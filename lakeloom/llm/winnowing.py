"""Document fingerprints by winnowing, with built-in expressions only.

A text is cut into pieces: runs of up to ``PIECE`` characters other than white
space. Every run of ``gram`` pieces is hashed, and from each window of
``window`` successive hashes the smallest is chosen, the rightmost of equal
ones. Two texts that share ``window + gram - 1`` successive pieces therefore
share a chosen hash, wherever the passage stands in either. Chosen hashes are
kept with the position of their run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 3
WINDOW = 5
PIECE = 16

# The lower 31 bits of a chosen value hold the reversed position, so that the
# smallest value has the smallest hash and, of equal ones, the last position.
LAST_POSITION = 2**31 - 1


def chosen_values(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The fingerprint of ``text`` as an array of bigint, one for each chosen hash.

    A value is a 32-bit hash followed by 31 bits for the position (see above). A text
    with fewer than ``gram`` pieces has one hash over all of them; null and empty
    texts hash the empty run.
    """
    pieces = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"[^\x20\x09-\x0D]{{1,{PIECE}}}"), F.lit(0))
    hashed = F.transform(pieces, lambda piece: F.xxhash64(piece))
    return _let(
        hashed, lambda h: _let(_gram_values(h, gram), lambda v: _window_minima(v, window))
    )


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once for each row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _gram_values(hashes: Column, gram: int) -> Column:
    runs = F.sequence(F.lit(0), F.greatest(F.size(hashes) - gram, F.lit(0)))

    def value(i: Column) -> Column:
        run = F.xxhash64(*(F.get(hashes, i + k) for k in range(gram)))
        return F.shiftleft(F.shiftright(run, 32), 31).bitwiseOR(F.lit(LAST_POSITION) - i)

    return F.transform(runs, value)


def _window_minima(values: Column, window: int) -> Column:
    if window == 1:
        return values
    starts = F.sequence(F.lit(0), F.greatest(F.size(values) - window, F.lit(0)))

    def smallest(i: Column) -> Column:
        return F.least(*(F.get(values, i + k) for k in range(window)))  # skips nulls past the end

    return F.array_distinct(F.transform(starts, smallest))


def chosen_hashes(values: Column) -> Column:
    """The distinct hashes of a fingerprint, without positions."""
    return F.array_distinct(F.transform(values, lambda v: F.shiftright(v, 31)))


def chosen_positions(values: Column) -> Column:
    """For each value, the number of the piece at which its run starts."""
    return F.transform(values, lambda v: F.lit(LAST_POSITION) - v.bitwiseAND(F.lit(LAST_POSITION)))


def likeness(hashes: Column, others: Column) -> Column:
    """Shared hashes among all hashes of two texts, from 0 to 1."""
    shared = F.size(F.array_intersect(hashes, others))
    return shared / (F.size(hashes) + F.size(others) - shared)


def fingerprints(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    gram: int = GRAM,
    window: int = WINDOW,
) -> DataFrame:
    """``(id_col, fingerprint)`` for every row: an array of ``(position, hash)``."""
    values = docs.select(id_col, chosen_values(F.col(text_col), gram, window).alias("values"))
    pairs = F.arrays_zip(
        chosen_positions(F.col("values")).alias("position"),
        F.transform("values", lambda v: F.shiftright(v, 31)).alias("hash"),
    )
    return values.select(id_col, pairs.alias("fingerprint"))


def in_descending_order(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple:
    """Rows ``(id_col, text, key, range, extra)`` and the window that orders each range.

    ``lead`` over the window then gives the next document by descending id, and
    after the last document the first. Ids are cut into ranges that are worked
    on apart; the rows at the top of a range are also put, marked ``extra``, at
    the end of the range above. Null texts become empty, rows without an id come
    last, and rows that share an id follow each other by text.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    rows = docs.select(F.col(id_col), text, key.alias("key"))
    n = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / n for i in range(1, n)] or [0.5]
    cuts = rows.agg(F.percentile_approx("key", shares, 100 * n)).first()[0] or []
    own = F.size(F.filter(F.lit(sorted(set(cuts)) or [0]), lambda c: c < F.col("key")))
    rows = rows.withColumn("range", own)
    tops = sorted(rows.groupBy("range").agg(F.max("key")).collect())  # one row per range
    above = [r for r, _ in tops[1:] + tops[:1]]
    places = F.array_compact(
        F.array(
            F.struct("range", F.lit(0).alias("extra")),
            F.when(
                F.col("key").isin([k for _, k in tops]),
                F.struct(
                    F.element_at(F.map_from_arrays(F.lit([k for _, k in tops]), F.lit(above)), F.col("key")).alias("range"),
                    F.lit(1).alias("extra"),
                ),
            ),
        )
    )
    placed = rows.select(id_col, "text", "key", F.explode(places if tops else F.array(F.struct("range", F.lit(0).alias("extra")))).alias("at"))
    order = Window.partitionBy("range").orderBy("extra", F.desc("key"), "text")
    return placed.select(id_col, "text", "key", "at.range", "at.extra"), order
