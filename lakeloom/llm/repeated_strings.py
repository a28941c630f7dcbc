"""Removing long byte strings that occur more than once in a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere
else, in the same document or another; overlaps count.

Texts are parsed into phrases by their content: a phrase ends wherever the
rolling hash of eight bytes has a given form, so equal passages are cut alike
wherever they stand. The corpus then is a dictionary of phrases and a parse that
names them. Strings that start in the same phrase of the dictionary and go on
alike are equal, so whole phrases are settled at once, by one row for each
occurrence. Only where passages begin to differ are single start positions
compared, once for each different phrase and not for each of its occurrences.
Suffixes would be ordered to bring equal beginnings together; as only their first
``length`` bytes matter, 64-bit hashes of these do so without an order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.arrow import map_texts
from lakeloom.llm.hash_filter import HashFilter
from lakeloom.llm.storage import stored

TRIGGER = 8  # bytes whose hash ends a phrase
MEAN_PHRASE_BITS = 5  # phrases have 2**5 bytes on average
AT_ONCE = 64  # texts whose phrases a task holds
BASE = 0x9E3779B97F4A7C15
NUMBER_OF_BYTE = np.random.default_rng(7).integers(0, 2**64, 256, np.uint64)


class ByteHashes:
    """Hashes of any slices of a byte string, from sums over its beginnings."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        self.size = len(data)
        if len(self.powers) <= self.size:
            steps = np.full(2 * self.size + 1, BASE, np.uint64)
            steps[0] = 1
            back = np.full(2 * self.size + 1, pow(BASE, -1, 2**64), np.uint64)
            back[0] = 1
            ByteHashes.powers, ByteHashes.inverses = np.cumprod(steps), np.cumprod(back)
        terms = NUMBER_OF_BYTE[np.frombuffer(data, np.uint8)] * self.powers[: self.size]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])

    def of(self, starts, ends) -> np.ndarray:
        """The hash of each slice from ``starts`` to ``ends``."""
        mixed = (self.sums[ends] - self.sums[starts]) * self.inverses[starts]
        mixed ^= mixed >> np.uint64(32)
        return mixed * np.uint64(0xD6E8FEB86659FD93)

    def phrase_ends(self) -> np.ndarray:
        """Where the eight bytes from a place on end a phrase, ascending."""
        places = np.arange(max(0, self.size - TRIGGER + 1))
        return np.flatnonzero(self.of(places, places + TRIGGER) >> np.uint64(64 - MEAN_PHRASE_BITS) == 0)


def _pieces(hashes: ByteHashes, length: int) -> tuple[np.ndarray, ...]:
    """Groups of start positions by phrase: first, last, and the phrase's end.

    The end is -1 for starts more than ``length - reach`` bytes before it, as their
    strings hold too little of what follows it; such groups are kept short.
    """
    ends = hashes.phrase_ends()
    last_start, far = hashes.size - length, length - _reach(length)
    before = np.concatenate([[-1], ends])[: len(ends)]
    near = np.stack([np.maximum(before + 1, ends - far), np.minimum(ends, last_start), ends])
    near = near[:, near[0] <= near[1]]
    gaps = np.stack([before + 1, np.minimum(ends - far - 1, last_start)])
    tail = [[(ends[-1] if len(ends) else -1) + 1], [last_start]]
    gaps = np.hstack([gaps, tail])
    rest = [(s, min(s + far, b), -1) for a, b in gaps.T[gaps[0] <= gaps[1]] for s in range(a, b + 1, far + 1)]
    return tuple(np.hstack([near, np.array(rest, np.int64).reshape(-1, 3).T]))


def _reach(length: int) -> int:
    """Bytes after a phrase's end that tell whether it may be repeated."""
    return length // 2


def removable_spans(docs: DataFrame, text_col: str = "text", length: int = 400) -> DataFrame:
    """``(row, spans)`` for texts with repeated strings; ``row`` is ``text_key`` of the text.

    ``spans`` is an array of ``(start, end)`` in bytes, which may overlap. Equal
    texts have one row here. Null texts are empty.
    """
    keyed = docs.select(text_key(text_col).alias("row"), F.col(text_col).alias("text"))

    def phrase_keys(text: str) -> tuple:
        hashes = ByteHashes(text.encode("utf-8", "replace"))
        if hashes.size < length:
            return ([],)
        ends = _pieces(hashes, length)[2]
        ends = ends[ends >= 0]
        return (hashes.of(ends, np.minimum(ends + _reach(length), hashes.size)).astype(np.int64),)

    keys = map_texts(keyed, "row", "text", "keys array<bigint>", lambda: lambda t: phrase_keys(t), AT_ONCE)
    counts = keys.select(F.explode("keys").alias("key")).groupBy("key").count()
    repeated = stored(counts.where("count > 1").select("key"), "repeated-phrases")
    shared = docs.sparkSession.sparkContext.broadcast(HashFilter.of(repeated, "key"))

    def phrases(text: str) -> tuple:
        hashes = ByteHashes(text.encode("utf-8", "replace"))
        if hashes.size < length:
            return ([],)
        first, last, end = _pieces(hashes, length)
        key = hashes.of(np.maximum(end, 0), np.minimum(end + _reach(length), hashes.size).clip(0))
        found = np.flatnonzero((end < 0) | shared.value.may_have(key))
        whole = hashes.of(first, last + length).astype(np.int64)
        key = np.where(end < 0, 0, key.astype(np.int64))
        fields = (key, whole, first, last - first, end < 0)
        names = ("key", "phrase", "start", "more", "far")
        return ([dict(zip(names, row)) for row in zip(*(f[found].tolist() for f in fields))],)

    form = "found array<struct<key: bigint, phrase: bigint, start: int, more: int, far: boolean>>"
    parse = map_texts(keyed, "row", "text", form, lambda: lambda t: phrases(t), AT_ONCE)
    parse = stored(parse.select("row", F.inline("found")), "parse")

    # The dictionary: each different phrase with one place where it stands.
    at = F.min(F.struct("row", "start")).alias("at")
    entries = parse.groupBy("phrase").agg(
        F.min("key").alias("key"), F.min("more").alias("more"), F.max("far").alias("far"), F.count("*").alias("n"), at
    )
    entries = stored(entries, "dictionary")
    unlike = entries.where("not far").groupBy("key").count().where("count > 1").select("key")
    open_entries = entries.where("not far").join(unlike, "key", "left_semi").unionByName(entries.where("far"))
    asked = open_entries.groupBy("at.row").agg(
        F.collect_list(F.struct("phrase", F.col("at.start").alias("start"), "more", (F.col("n") > 1).alias("settled"))).alias("asked")
    )
    asked = stored(asked, "open-phrases")
    texts = keyed.where(_may_be_in(asked)).dropDuplicates(["row"]).join(asked, "row")

    def starts(hashes: ByteHashes, phrase) -> np.ndarray:
        places = np.arange(phrase["start"], phrase["start"] + phrase["more"] + 1)
        return hashes.of(places, places + length).astype(np.int64)

    def compared(row: dict) -> tuple:
        hashes = ByteHashes(row["text"].encode("utf-8", "replace"))
        return ([{"phrase": p["phrase"], "settled": p["settled"], "strings": starts(hashes, p)} for p in row["asked"]],)

    form = "found array<struct<phrase: bigint, settled: boolean, strings: array<bigint>>>"
    strings = map_texts(
        texts.select("row", F.struct("text", "asked").alias("work")), "row", "work", form, lambda: lambda r: compared(r), AT_ONCE
    )
    strings = strings.select(F.inline("found")).select(
        "phrase", F.when(F.col("settled"), 2).otherwise(1).alias("n"), F.posexplode("strings").alias("offset", "string")
    )
    partly = (
        strings.withColumn("places", F.sum("n").over(Window.partitionBy("string")))
        .where("n = 1 and places > 1")
        .groupBy("phrase")
        .agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    )
    wholly = entries.where("n > 1").select("phrase", F.lit(0).alias("low"), F.col("more").alias("high"))
    spans = parse.join(wholly.unionByName(partly), "phrase").select(
        "row",
        F.struct((F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + length).alias("end")).alias("span"),
    )
    return stored(spans.groupBy("row").agg(F.collect_set("span").alias("spans")), "repeated-spans")


def text_key(text_col: str):
    """A 64-bit key of the whole text."""
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))


def _may_be_in(wanted: DataFrame):
    """A condition on ``row`` that holds for all rows of ``wanted`` and few others.

    Texts that a join would drop are thus left out before they are shuffled.
    """
    hashes = HashFilter.of(wanted.select("row").distinct(), "row")
    known = wanted.sparkSession.sparkContext.broadcast(hashes)

    @F.pandas_udf("boolean")
    def may_have(rows: pd.Series) -> pd.Series:
        return pd.Series(known.value.may_have(rows.to_numpy().astype(np.uint64)))

    return may_have("row")


def remove_repeated_strings(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400
) -> DataFrame:
    """``(id_col, n_bytes, spans, kept)`` for every row of ``docs``.

    ``spans`` are the maximal removed runs as ``(start, end)`` in bytes of the
    UTF-8 text, ``kept`` the remaining bytes. Null texts are empty; repeated rows
    remove each other's strings.
    """
    spans = removable_spans(docs, text_col, length)
    keyed = docs.select(F.col(id_col), text_key(text_col).alias("row"), F.col(text_col).alias("text"))
    touched = _may_be_in(spans)
    whole = keyed.where(~touched).withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    joined = keyed.where(touched).join(spans, "row", "left").unionByName(whole)
    joined = joined.select(id_col, F.struct("text", "spans").alias("work"))

    def cut(row: dict) -> tuple:
        data, runs = (row["text"] or "").encode("utf-8", "replace"), []
        for span in sorted(row["spans"] or [], key=lambda s: s["start"]):
            if runs and span["start"] <= runs[-1]["end"]:
                runs[-1]["end"] = max(runs[-1]["end"], span["end"])
            else:
                runs.append(dict(span))
        edges = [0, *(e for r in runs for e in (r["start"], r["end"])), len(data)]
        return len(data), runs, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))

    form = "n_bytes bigint, spans array<struct<start: int, end: int>>, kept binary"
    return map_texts(joined, id_col, "work", form, lambda: lambda r: cut(r), AT_ONCE)
