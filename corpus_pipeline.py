"""From raw documents to training input, stage by stage.

Each stage is a function ``(spark, docs, data_dir) -> DataFrame`` over what the
stage before it kept; its result is written as Parquet and read again. All but
the last return the columns of their input, extra ones included. A document
without an id or text is kept as it is unless a stage says otherwise; an empty
table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import decontamination, jobs, pieces, secret_scan, simhash, toxicity
from lakeloom.llm.storage import stored
from lakeloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents whose toxicity score reaches the usual threshold."""
    model = jobs.toxicity_model(docs, read_table(spark, data_dir, "labels"))
    whole = docs.select(F.struct("*").alias("doc"), "text")
    return toxicity.score_toxicity(whole, model, "doc").where(F.col("score") < jobs.TOXIC_FROM).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows that share an id are one document: the one with the smallest text stays.
    """
    groups = simhash.near_duplicates(docs, shingle=3, max_bits=2).where("doc_id is not null")
    ids = groups.groupBy("doc_id").agg(
        F.max(F.col("component_id") == F.col("doc_id")).alias("stays"), F.count("*").alias("n")
    )
    ids = stored(ids.where("not stays or n > 1"), "dropped-or-repeated")
    once = docs.join(ids.select("doc_id"), "doc_id", "left_anti")
    repeated = docs.join(ids.where("stays").select("doc_id"), "doc_id", "left_semi")
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    first = repeated.groupBy("doc_id").agg(F.min(F.struct("text", *others)).alias("row"))
    return once.select(docs.columns).unionByName(first.select("doc_id", "row.*").select(docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that repeat passages of the benchmark."""
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays, with its new length."""
    whole = docs.select(F.struct("*").alias("doc"), "text")
    clean = F.when(F.col("doc.text").isNotNull(), F.col("text"))
    new = {"text": clean.alias("text"), "n_chars": F.char_length(clean).cast("long").alias("n_chars")}
    return secret_scan.redact_secrets(whole, "doc").select(
        *(new.get(c, F.col(f"doc.`{c}`")) for c in docs.columns)
    )


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the vocabulary pieces of each text."""
    whole = docs.select(F.struct("doc_id", "lang", "source").alias("doc"), "text")
    return pieces.encode_texts(whole, pieces.load_codec(), "doc").select("doc.*", "pieces")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_leaks),
    ("secrets", redact_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
