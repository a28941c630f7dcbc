"""Removed bytes against a search of every string of the length in all texts."""

import random
from collections import Counter

import pytest

from lakeloom.llm.repeated_strings import remove_repeated_strings


def slow(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone.update(range(i, i + length))
        runs = sum(i - 1 not in gone for i in gone)
        yield len(d), len(gone), runs, bytes(b for i, b in enumerate(d) if i not in gone)


@pytest.mark.parametrize("length", [50, 400])
def test_matches_brute_force(spark, length):
    rng = random.Random(length)

    def prose(n):
        return "".join(rng.choice("abcdefghij é") for _ in range(n))

    shared = [prose(length * k // 8) for k in (7, 8, 9, 12, 30)]
    texts = []
    for i in range(70):
        parts = [prose(rng.randrange(0, length)), rng.choice(shared), prose(rng.randrange(0, 3)), rng.choice(shared)]
        text = "".join(parts)
        cut = rng.randrange(1, length // 2)
        texts.append(text[cut:] if i % 3 else text)
    base = prose(6 * length)
    for i in range(12):
        at = rng.randrange(len(base))
        texts.append(base[:at] + "#" * (i % 3) + base[at + 1 :])
    texts += [texts[0], "a" * 3 * length, "ab" * length, "x" * length, "a" * (length + 1), "", None, prose(5)]
    rows = [(i if i % 9 else None, t, str(i)) for i, t in enumerate(texts)]
    got = remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string, row string"), length=length)
    found = [
        (r.doc_id or 0, r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), bytes(r.kept)) for r in got.collect()
    ]
    want = [(r[0] or 0, *w) for r, w in zip(rows, slow(texts, length))]
    assert sorted(found) == sorted(want)


def test_empty_table(spark):
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).collect() == []
