"""Leaks with substituted words against a comparison of every document with every item."""

import random
from itertools import combinations

import numpy as np

from lakeloom.llm.decontamination import find_leaks, masks_for
from lakeloom.llm.hash_filter import HashFilter
from lakeloom.llm.words import word_numbers


def slow_leaks(doc, item, window=20, least=0.8):
    doc, item = word_numbers(doc).tolist(), word_numbers(item).tolist()
    size = min(window, len(item))
    return size > 0 and any(
        sum(0 <= s + k < len(doc) and doc[s + k] == item[q + k] for k in range(size)) >= least * size
        for s in range(-size, len(doc))
        for q in range(len(item) - size + 1)
    )


def test_no_allowed_replacement_hides_an_item():
    for words in range(1, 21):
        runs = [sum(1 << s + p for p in mask) for mask in masks_for(words) for s in range(words - mask[-1])]
        for replaced in combinations(range(words), words // 5):
            gone = sum(1 << place for place in replaced)
            assert any(run & gone == 0 for run in runs), (words, replaced)


def test_leaks_match_brute_force(spark):
    rng = random.Random(7)
    def word():
        return f"w{rng.randrange(400)}"

    items = [[word() for _ in range(n)] for n in (13, 25, 40, 60, 5, 20)] + [["a", "b"]]
    docs = []
    for i in range(60):
        text = [word() for _ in range(rng.randrange(30, 200))]
        item = list(items[i % 6])
        if i % 3:
            for _ in range(i % 4 * len(item) // 12):
                item[rng.randrange(len(item))] = "new"
            text[10:10] = item[: len(item) - (i % 5 == 0) * 10]
        docs.append((i, "  ".join(text).upper() + ".", i))
    docs += [(3, docs[3][1], 0), (100, None, 0), (101, "", 0)]
    bench = [(i, " ".join(t), 1) for i, t in enumerate(items)] + [(9, None, 1), (1, " ".join(items[1]), 1)]
    got = find_leaks(
        spark.createDataFrame(docs, "doc_id long, text string, item_id int"),
        spark.createDataFrame(bench, "item_id long, text string, doc_id int"),
    ).collect()
    want = {(d, i) for d, t, _ in docs for i, x, _ in bench if slow_leaks(t or "", x or "")}
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want) > 20
    assert all(r.matched >= 0.8 * r.words for r in got)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k l m")], "doc_id long, text string")
    bench = docs.withColumnRenamed("doc_id", "item_id")
    assert find_leaks(docs, bench.limit(0)).collect() == []
    assert find_leaks(docs.limit(0), bench).collect() == []
    assert [tuple(r) for r in find_leaks(docs, bench).collect()] == [(1, 1, 13, 13, 0)]


def test_filter_never_misses(spark):
    hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 5000)
    frame = spark.createDataFrame([(int(h),) for h in hashes[:2500]], "hash long")
    found = HashFilter.of(frame, "hash").may_have(hashes.astype(np.uint64))
    assert found[:2500].all() and found[2500:].sum() < 25
