"""The pipeline's stages on invented documents with one fault each."""

import random

import corpus_pipeline
from lakeloom.llm.pieces import load_codec

BAD = ["grumbus", "snarfed", "blorgish"]  # stand-ins for insults, made up for the test


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(11)

    def prose(n=80):
        return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(n))

    texts = {i: prose() for i in range(200)}
    toxic = set(range(0, 60))
    for i in toxic:
        texts[i] += " " + " ".join(rng.choices(BAD, k=5))
    texts[101] = texts[100]
    texts[103] = prose(20) + " " + prose(20)
    item = " ".join(texts[103].split()[5:30])
    texts[104] += " password=abcdefgh12345"  # invented
    texts |= {300: None, 301: ""}
    rows = [(i, t, "en", "s", len(t or ""), "kept") for i, t in texts.items()]
    rows += [rows[150], (None, prose(), None, None, None, None)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(0, 200, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).cache()
        assert docs.schema.names == schema.replace(",", "").split()[::2]
        kept[name] = {r.doc_id: r for r in docs.collect()}
    everything = set(texts) | {None}
    assert everything - set(kept["toxicity"]) == toxic
    assert set(kept["toxicity"]) - set(kept["near_duplicates"]) == {101, 301}
    assert set(kept["near_duplicates"]) - set(kept["benchmark_leaks"]) == {103}
    assert set(kept["secrets"]) == set(kept["benchmark_leaks"])
    assert kept["secrets"][104].text == texts[104][: texts[104].index("password")] + "[secret]"
    assert kept["secrets"][104].n_chars == len(kept["secrets"][104].text) and kept["secrets"][300].text is None

    done = corpus_pipeline.run(spark, scratch).collect()
    assert len(done) == len(kept["secrets"])
    codec = load_codec()
    assert {r.doc_id: codec.decode(r.pieces) for r in done} == {k: r.text or "" for k, r in kept["secrets"].items()}


def test_empty_documents(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
