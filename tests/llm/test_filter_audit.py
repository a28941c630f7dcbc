"""The filter audit against applying the filters one after the other."""

import random
from collections import Counter
from itertools import permutations

from lakeloom.llm import jobs
from lakeloom.llm.filter_audit import failed_text_filters


def words_of(text):
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


FAILS = {
    "A": lambda t: len(words_of(t)) < 200,
    "B": lambda t: 100 * len(set(words_of(t))) < 50 * len(words_of(t)),
    "C": lambda t: 100 * sum("A" <= c <= "Z" for c in t) > 3 * len(t),
    "D": lambda t: any(c in "#$%&*|" for c in t),
}


def applied_one_by_one(docs, labels):
    """docs: (doc_id, text, lang); labels: doc_id -> (quality, toxic)."""
    first = {}
    for doc_id, text, _ in sorted(docs, key=lambda d: d[0]):
        first.setdefault(text or "", doc_id)
    fails = {d: {k for k, f in FAILS.items() if f(t or "")} | ({"E"} if first[t or ""] < d else set()) for d, t, _ in docs}
    want, shares = {}, Counter()
    for part in {lang or "" for _, _, lang in docs}:
        mine = [d for d, _, lang in docs if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = list(mine)
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in fails[d]]
                redundant = sum(f in fails[d] for d in mine) - len(gone)
                left = [d for d in left if f not in fails[d]]
                shares[part, f] += len(gone)
                lost = [sum(labels.get(d, (0, 0))[i] == 1 for d in gone) for i in (0, 1)]
                unique = sum(fails[d] == {f} for d in mine)
                want[part, "".join(order), step] = [len(left), len(gone), redundant, unique, *lost]
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in want.items()}


def test_text_filters_match_their_definition():
    texts = ["", "a", "A", " \x0b", "é " * 200, "a\xa0b " * 99, "x|y", "ABC" + "d" * 97, "ABC" + "d" * 96, "É" * 9]
    texts += [" ".join(str(i % m) for i in range(n)) for m in (99, 100, 101) for n in (199, 200, 201)]
    for text in texts:
        assert failed_text_filters(text) == sum(1 << i for i, f in enumerate(FAILS.values()) if f(text)), text


def test_audit_matches_applying_the_filters(spark, tmp_path):
    rng = random.Random(3)
    texts = [None, "", "short", "A B C", "price: 5 $"]
    for i in range(12):
        words = [rng.choice("abcdefgh") + str(rng.randrange(rng.choice([30, 500]))) for _ in range(rng.choice([150, 260]))]
        texts.append(" ".join(words) + rng.choice(["", " LOUD WORDS HERE AND THERE", " 10 %"]))
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", "", None])) for i in range(-5, 120)]
    docs.append((500, "long " * 60_000, "long"))
    labels = {d: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for d, _, _ in docs if d % 3}
    rows = [(*d, "x", 1) for d in docs]
    schema = "doc_id long, text string, lang string, part string, failed int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    got = jobs.filter_interactions(spark, str(tmp_path)).collect()
    assert len(got) == 4 * 600
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == applied_one_by_one(docs, labels)


def test_no_documents_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert jobs.filter_interactions(spark, str(tmp_path)).collect() == []
