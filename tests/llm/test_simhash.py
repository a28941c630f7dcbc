"""SimHash groups against a brute-force comparison of all pairs."""

import random

import xxhash

from lakeloom.llm.components import connected_components
from lakeloom.llm.simhash import fingerprint, near_duplicates


def slow_fingerprint(text, size=3):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    words = [w for w in text.translate({i: " " for i in range(9, 14)}).split(" ") if w]
    if not words:
        return 0
    runs = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[a] > label[b]:
                    label[a] = label[b]
                    changed = True
    return label


def test_fingerprint_matches_definition():
    for text in ["", " \n", "One", "one TWO", "É é\tÈ a\x0bb", "a b c d e f " * 30, "x\xa0y z w"]:
        assert fingerprint(text, 3) % 2**64 == slow_fingerprint(text)


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    texts = {}
    for i in range(12):
        words = [rng.choice("abcdefgh") + str(rng.randrange(900)) for _ in range(400)]
        for j in range(8):
            texts[i * 8 + j] = " ".join(words)
            words[rng.randrange(400)] = "new"
    texts |= {200: None, 201: "", 202: "  ", 203: "one", 204: "One"}
    rows = [(k, t, "x", 1) for k, t in texts.items()] + [(3, texts[3], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int")
    got = near_duplicates(docs).collect()
    assert len(got) == len(rows)
    codes = {k: slow_fingerprint(t or "") for k, t in texts.items()}
    want = components(codes, lambda a, b: (codes[a] ^ codes[b]).bit_count() <= 2)
    assert {r.doc_id: r.component_id for r in got} == want
    assert len(set(want.values())) < len(want) - 20
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == codes


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = near_duplicates(spark.createDataFrame([(None, "a b"), (5, "a b"), (None, "c")], schema)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in rows) == [(0, 0), (0, 5), (5, 5)]


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (200, 200), (None, 3), (101, 100)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = {i: 0 for i in range(61)} | {100: 100, 101: 100, 200: 200}
    assert {r.node: r.component for r in found} == want
