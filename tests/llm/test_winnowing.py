"""Winnowed fingerprints against a plain implementation, and the edited texts of the job."""

import hashlib
import random
import re

from lakeloom.llm.jobs import edit_fingerprints
from lakeloom.llm.winnowing import fingerprints


def slow_positions(hashes, window):
    """Positions of each window's smallest hash, the rightmost of equal ones."""
    found = []
    for s in range(max(1, len(hashes) - window + 1)):
        part = range(s, min(s + window, len(hashes)))
        best = min(part, key=lambda i: (hashes[i], -i))
        if best not in found:
            found.append(best)
    return found


def test_windows_and_rightmost_ties(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("abc") for _ in range(n)) for n in (0, 1, 2, 3, 5, 30, 200)] + ["a " * 40, "é" * 90, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # Every run's hash shows with a window of one.
    runs = {r.doc_id: {p: h for p, h in r.fingerprint} for r in fingerprints(docs, window=1).collect()}
    for r in fingerprints(docs, window=5).collect():
        hashes = [runs[r.doc_id][i] for i in sorted(runs[r.doc_id])]
        pieces = re.findall(r"[^\x20\x09-\x0d]{1,16}", texts[r.doc_id] or "")
        assert len(hashes) == max(1, len(pieces) - 2)
        assert [p for p, _ in r.fingerprint] == slow_positions(hashes, 5)
        assert all(runs[r.doc_id][p] == h for p, h in r.fingerprint)


def test_edited_texts(spark, scratch):
    rng = random.Random(2)
    texts = {i * 7 % 101 * 2**40: "".join(rng.choice("ab é\n") for _ in range(rng.randrange(90))) for i in range(80)}
    texts[5] = None
    rows = [(k, t, "x") for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, key string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in edit_fingerprints(spark, scratch).collect()}
    ids = sorted(texts, reverse=True)
    assert sorted(got, reverse=True) == ids
    for i, k in enumerate(ids):
        text, after = texts[k] or "", texts[ids[(i + 1) % len(ids)]] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + after[:third]
        assert got[k].n_chars == len(text)
        assert got[k].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[k].near_next <= 1
        assert (got[k].near_edited == 1) or edited != text


def test_empty_and_single_tables(spark, scratch):
    schema = "doc_id long, text string"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/none/documents.parquet")
    assert edit_fingerprints(spark, f"{scratch}/none").collect() == []
    spark.createDataFrame([(None, "a b c d e f"), (None, "a b c d e f")], schema).write.parquet(f"{scratch}/two/documents.parquet")
    got = edit_fingerprints(spark, f"{scratch}/two").collect()
    assert [r.near_next for r in got] == [1.0, 1.0] and [r.n_chars for r in got] == [11, 11]
