"""Documents that contain passages of a benchmark, word substitutions allowed.

Runs of words are hashed under masks. A mask picks some places of a run and
ignores the others, so a replaced word breaks only the hashes that pick it.
Document runs are joined to benchmark runs by hash, and around each hit the two
texts are compared place by place: a leak is a window of ``window`` words of the
item (or the whole item, if shorter) of which the document repeats at least
``least`` in place.

The masks are chosen so that however a fifth of a window's words are replaced, one
of them picks only words that are left, wherever the window starts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.arrow import map_texts
from lakeloom.llm.hash_filter import HashFilter
from lakeloom.llm.storage import stored
from lakeloom.llm.words import run_hashes, word_numbers

# Places that the masks pick, by the least number of words compared.
MASKS = {
    14: ((0, 1, 2, 4, 5, 7), (0, 1, 3, 9, 10, 11), (0, 1, 2, 8, 12, 13)),
    9: ((0, 1, 3, 4, 5), (0, 1, 2, 6, 8), (0, 1, 2, 3, 4)),
    5: ((0, 1, 3), (0, 3, 4)),
    4: ((0, 1, 2, 3),),
    3: ((0, 1, 2),),
    2: ((0, 1),),
    1: ((0,),),
}
LONGEST_WINDOW = 20
LEAST = 0.8


def masks_for(words: int) -> tuple[tuple[int, ...], ...]:
    """The masks that find an item of which ``words`` words are compared."""
    return next((masks for least, masks in MASKS.items() if words >= least), ())


def _hits(numbers: np.ndarray, window: int, masks: Iterable[tuple[int, ...]], passes=None) -> list[dict]:
    """Hashed runs of a text with the words around each, as raw 32-bit numbers.

    Places before and after the text hold 0. Only runs that ``passes`` lets
    through are returned.
    """
    beside = np.zeros(window, np.uint32)
    padded = np.concatenate([beside[1:], numbers, beside])
    found = []
    for mask in masks:
        hashes = run_hashes(numbers, mask)
        starts = np.flatnonzero(passes(hashes)) if passes else range(len(hashes))
        for at in starts:
            around = padded[at : at + 2 * window - 1].tobytes()
            found.append({"hash": int(hashes[at].astype(np.int64)), "place": int(at), "around": around})
    return found


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    item_col: str = "item_id",
    text_col: str = "text",
    window: int = 20,
    least: float = 0.8,
) -> DataFrame:
    """``(id_col, item_col, matched, words, place)`` for each document and item it leaks.

    ``matched`` of ``words`` compared words are the same, from word ``place`` of
    the document on. Documents without a leak have no row; repeated rows and ids
    give one. Null texts are empty, and items without words leak nowhere. Very short
    items are found wherever their words stand; leave them out of ``benchmark`` if
    that says too little. ``window`` is 1 to 20 words and ``least`` 0.8 or more.
    """
    if not 1 <= window <= LONGEST_WINDOW or least < LEAST:
        raise ValueError(f"window must be 1 to {LONGEST_WINDOW} words, least {LEAST} or more")
    hit = "hits array<struct<hash: bigint, place: int, around: binary>>"

    def item_runs(text: str) -> tuple:
        numbers = word_numbers(text)
        size = min(window, len(numbers))
        return _hits(numbers, window, masks_for(size)), size

    items = map_texts(benchmark, item_col, text_col, f"{hit}, size int", lambda: item_runs)
    sizes = [r.size for r in items.select("size").distinct().collect()]  # at most the window's length
    masks = sorted({mask for size in sizes for mask in masks_for(size)})
    items = stored(
        items.select(F.col(item_col).alias("item"), F.inline("hits"))
        .select("item", "hash", F.col("around").alias("item_around"))
        .distinct(),
        "benchmark-runs",
    )
    known = HashFilter.of(items.select("hash").distinct(), "hash")
    shared = docs.sparkSession.sparkContext.broadcast(known)
    runs = map_texts(
        docs, id_col, text_col, hit, lambda: lambda t: (_hits(word_numbers(t), window, masks, shared.value.may_have),)
    )
    hits = runs.select(F.col(id_col).alias("doc"), F.inline("hits"))
    pairs = hits.join(items, "hash").select("doc", "item", "place", "around", "item_around")
    schema = pairs.select("doc", "item").schema
    for name in ("matched", "words", "place"):
        schema = schema.add(name, "integer")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows == 0:
                continue
            ours, theirs = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(batch.num_rows, -1)
                for c in ("around", "item_around")
            )
            matched, words, start = _best_window(ours, theirs, window)
            keep = matched >= least * words
            place = batch.column("place").to_numpy() - (window - 1) + start
            kept = batch.select(["doc", "item"]).filter(pa.array(keep))
            more = [pa.array(x[keep].astype(np.int32)) for x in (matched, words, place)]
            yield pa.RecordBatch.from_arrays([*kept.columns, *more], schema.names)

    leaks = pairs.mapInArrow(compare, schema)
    best = F.max(F.struct(F.col("matched") / F.col("words"), "matched", "words", (-F.col("place")).alias("early"))).alias("best")
    return leaks.groupBy("doc", "item").agg(best).select(
        F.col("doc").alias(id_col),
        F.col("item").alias(item_col),
        "best.matched",
        "best.words",
        (-F.col("best.early")).alias("place"),
    )


def _best_window(ours: np.ndarray, theirs: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Of each pair of rows: matching words, compared words and start of the best window.

    Windows lie wholly inside the item, whose words are not 0.
    """
    before = [np.zeros((len(ours), 1), np.int64)]
    inside = np.hstack([*before, np.cumsum(theirs != 0, axis=1)])
    equal = np.hstack([*before, np.cumsum((theirs != 0) & (ours == theirs), axis=1)])
    words = np.minimum(window, inside[:, -1])
    row, best, start = np.arange(len(ours)), np.full(len(ours), -1), np.zeros(len(ours), np.int64)
    for s in range(theirs.shape[1]):
        end = np.minimum(s + words, theirs.shape[1])
        whole = inside[row, end] - inside[:, s] == words
        here = np.where(whole, equal[row, end] - equal[:, s], -1)
        start, best = np.where(here > best, s, start), np.maximum(here, best)
    return best, words, start
