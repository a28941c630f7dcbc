"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; similar texts differ in few of them. Documents are
linked when their fingerprints differ in at most ``max_bits`` bits, and linked
documents form groups.

Finding the links: a fingerprint is mapped to the number of one bits in each of
its 32 two-bit segments. The Manhattan distance of two such vectors is never
more than the number of differing bits, so only fingerprints whose vectors are
close can be linked. Two vectors within distance 2 have a common neighbour
within distance 1 of both; each fingerprint is therefore entered in the grid
cells within distance 1 of its own, and only those that share a cell with
another go on. These are checked exactly: two fingerprints differ in at most
two bits if and only if one code is within one bit of both. A code has at most
65 such fingerprints, so no group is ever compared pair by pair, and equal
fingerprints count once, however many documents have them.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.arrow import map_texts
from lakeloom.llm.components import connected_components
from lakeloom.llm.storage import stored

SEED = 42
HASHES_AT_ONCE = 65_536

# The number of ones (00, 01 or 10) in each two-bit segment, in the segment's place.
# 6148914691236517205 has the lower bit of every segment set.
ONES_PER_SEGMENT = """
    shiftleft(fingerprint & shiftrightunsigned(fingerprint, 1) & 6148914691236517205L, 1)
    | ((fingerprint ^ shiftrightunsigned(fingerprint, 1)) & 6148914691236517205L)
"""


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII rules only
    if not words:
        return 0
    if len(words) <= shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    n = max(1, len(words) - shingle + 1)
    hashes = (xxhash.xxh64_intdigest(s, SEED) for s in shingles)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        block = np.fromiter(hashes, ">u8", min(HASHES_AT_ONCE, n - start))
        ones += np.unpackbits(block.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n).view(">i8")[0])


def simhash_fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3
) -> DataFrame:
    """``(id_col, fingerprint)`` for every row; a null text counts as empty.

    A-Z are lower-cased, words are what ASCII white space separates, and each of
    a text's runs of ``shingle`` words is hashed, repeats included. A text with
    fewer words is hashed whole; one without words has fingerprint 0.
    """
    return map_texts(
        docs, id_col, text_col, "fingerprint bigint", lambda: lambda t: (fingerprint(t, shingle),)
    )


def fingerprint_links(codes: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect distinct ``fingerprint`` values within two bits."""
    cells = codes.select("fingerprint", F.expr(ONES_PER_SEGMENT).alias("own")).select(
        "fingerprint",
        F.explode(
            F.expr(
                """concat(array(own), flatten(transform(sequence(0, 62, 2), s ->
                     case shiftrightunsigned(own, s) & 3L
                       when 0L then array(own ^ shiftleft(1L, s))
                       when 1L then array(own ^ shiftleft(1L, s), own ^ shiftleft(3L, s))
                       else array(own ^ shiftleft(3L, s)) end)))"""
            )
        ).alias("cell"),
    )
    cell = Window.partitionBy("cell")
    near = stored(
        cells.select("fingerprint", F.count("*").over(cell).alias("n"))
        .where("n > 1")
        .select("fingerprint")
        .distinct(),
        "near-fingerprints",
    )
    flipped = near.select(
        "fingerprint",
        F.explode(
            F.expr(
                "concat(array(fingerprint), transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i)))"
            )
        ).alias("code"),
    )
    first = F.min("fingerprint").over(Window.partitionBy("code"))
    return flipped.select(F.col("fingerprint").alias("a"), first.alias("b")).where("a <> b").distinct()


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """``(id_col, fingerprint, component_id, group_code)``: one row per input row.

    ``component_id`` is the smallest id in the document's group of linked
    documents, itself included (null only if no document of the group has an
    id), and ``group_code`` is the group's smallest fingerprint. ``max_bits`` is
    0 or 2. Repeated rows and equal texts are in one group; texts without words
    all have fingerprint 0 and are linked like any other.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 (equal fingerprints) or 2")
    prints = stored(simhash_fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    codes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    if max_bits == 0:
        groups = codes.withColumn("group_code", F.col("fingerprint"))
    else:
        found = connected_components(fingerprint_links(codes))
        groups = codes.join(found, codes["fingerprint"] == found["node"], "left").select(
            "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group_code")
        )
    smallest = groups.groupBy("group_code").agg(F.min("first_id").alias("component_id"))
    labels = stored(
        groups.join(smallest, "group_code").select("fingerprint", "component_id", "group_code"),
        "fingerprint-groups",
    )
    return prints.join(labels, "fingerprint").select(id_col, "fingerprint", "component_id", "group_code")
