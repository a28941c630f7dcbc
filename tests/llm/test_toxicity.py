"""Held-out accuracy of the classifier on invented texts, and odd rows."""

import random

from lakeloom.llm.toxicity import fit_toxicity, score_toxicity

BAD = ["grumbus", "snarfed", "blorgish"]  # stand-ins for insults, made up for the test


def invented(rng, toxic):
    words = [rng.choice("bcdfg") + rng.choice("aeiou") + rng.choice("lmnrst") * 2 + rng.choice("aeiou") for _ in range(60)]
    if toxic:
        for _ in range(4):
            words[rng.randrange(60)] = rng.choice(BAD) + rng.choice(["", ",", "ly"])
    return " ".join(words)


def test_learns_from_toxic_and_unlabelled_texts(spark):
    rng = random.Random(3)
    toxic = [(i, invented(rng, True)) for i in range(150)]
    mixed = [(1000 + i, invented(rng, i % 10 == 0)) for i in range(600)]
    fresh = [(5000 + i, invented(rng, i % 5 == 0)) for i in range(200)]
    schema = "doc_id long, text string"
    docs = spark.createDataFrame(toxic + mixed, schema)
    model = fit_toxicity(docs, docs.where("doc_id < 1000"), docs.where("doc_id >= 1000"), 0.1)
    odd = [(None, None), (1, ""), (1, "x" * 300_000)]
    got = score_toxicity(spark.createDataFrame(fresh + odd, schema), model).collect()
    assert len(got) == 203 and all(0 <= r.score <= 1 for r in got)
    right = sum((r.score >= 0.3) == (r.doc_id % 5 == 0) for r in got if r.doc_id and r.doc_id >= 5000)
    assert right >= 196


def test_without_examples_nothing_is_toxic(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert [r.score for r in score_toxicity(some, fit_toxicity(some, empty, some, 0.1)).collect()] == [0.0, 0.0]
    assert fit_toxicity(some, some, empty, 0.1).score("a") > 0
    assert score_toxicity(empty, fit_toxicity(empty, empty, empty, 0.0)).collect() == []
