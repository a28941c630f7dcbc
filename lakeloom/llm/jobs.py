"""The text jobs: each reads whole stored tables and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import (
    decontamination,
    filter_audit,
    near_vectors,
    pieces,
    repeated_strings,
    secret_scan,
    shared_passages,
    simhash,
    toxicity,
    url_filter,
    winnowing,
)
from lakeloom.llm.arrow import map_texts
from lakeloom.llm.storage import stored
from lakeloom.sources.tables import read_table


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose fingerprints differ in at most two bits.

    Fingerprints are over runs of three words; ``component_id`` is the smallest
    document id of the group.
    """
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, max_bits=2)
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model from the labelled documents that are not held out for evaluation.

    One document in four, by the checksum of its id, is held out.
    """
    usable = labels.where(~held_out("doc_id"))
    prior = usable.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    return toxicity.fit_toxicity(docs, usable.where("toxic = 1"), docs.where(~held_out("doc_id")), prior)


def held_out(id_col: str) -> Column:
    """Whether a document is kept out of training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


TOXIC_FROM = 0.3


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and predict the label at 0.3."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_filter.judge_urls(
        read_table(spark, data_dir, "pages"),
        allow=["org/", "com/fr/"],
        block=["example.org/es/", "example.org/en/1", "com/de/"],
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in every document.

    ``spans`` lists all of them as ``kind:start:end``; ``base_sha256`` is the hash
    of the list without those that only their novelty gave away.
    """
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))

    def of_kind(kind: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"] == kind)

    def count(kind: str) -> Column:
        return F.size(of_kind(kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    known = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count("novel"),
    )


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and compare them.

    The edited text's last third comes from the start of the next document by
    descending id. ``near_edited`` and ``near_next`` are the likeness of the
    document to its edited text and to the next document.
    """
    docs, order = winnowing.in_descending_order(read_table(spark, data_dir, "documents"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), (F.col("n_chars") - third).cast("int")),
        F.substring(F.coalesce("next_text", "text"), F.lit(1), third),
    )
    values = winnowing.chosen_values
    rows = (
        docs.withColumn("next_text", F.lead("text").over(order))
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .withColumn("edited", edited)
        .select("doc_id", "key", "range", "extra", "text", "n_chars", "edited", values(F.col("text")).alias("own"))
        .withColumn("next", F.lead("own").over(order))
        .where("extra = 0")
        .withColumn("changed", values(F.col("edited")))
    )

    def digest(fingerprint: str) -> Column:
        return F.lpad(F.lower(F.hex(F.xxhash64(fingerprint))), 16, "0")

    own = winnowing.chosen_hashes(F.col("own"))
    return rows.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        digest("own").alias("fingerprint"),
        digest("changed").alias("edited_fingerprint"),
        winnowing.likeness(own, winnowing.chosen_hashes(F.col("changed"))).alias("near_edited"),
        winnowing.likeness(own, winnowing.chosen_hashes(F.coalesce("next", "own"))).alias("near_next"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that repeat benchmark items, and which ones."""
    return decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark")
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into vocabulary pieces and decode them again.

    ``decoded_sha256`` is the hash of the decoded text, which equals the document's.
    """
    codec = pieces.load_codec()
    # Stored in between, so that a task holds one vocabulary at a time.
    encoded = stored(pieces.encode_texts(read_table(spark, data_dir, "documents"), codec), "pieces")
    encoded = encoded.select(F.struct("doc_id", "pieces").alias("encoded"), "pieces")
    decoded = pieces.decode_pieces(encoded, codec, "encoded")
    return decoded.select(
        "encoded.doc_id",
        F.size("encoded.pieces").alias("n_pieces"),
        "encoded.pieces",
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from every document the bytes of 400-byte strings that occur elsewhere too."""
    done = repeated_strings.remove_repeated_strings(read_table(spark, data_dir, "documents"), length=400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return done.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the passages that documents share with others, small edits included."""
    return shared_passages.shared_passages(read_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit five text filters over all documents, per language and order of applying them.

    Four look at the text alone; the fifth removes all but the first copy of a text.
    A document without a language belongs to the part with the empty name, and one
    without labels is neither good nor toxic.
    """
    docs = read_table(spark, data_dir, "documents")
    whole = docs.select(
        F.struct(
            "doc_id",
            F.coalesce("lang", F.lit("")).alias("part"),
            F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest"),
        ).alias("doc"),
        "text",
    )
    failed = map_texts(whole, "doc", "text", "failed int", lambda: lambda t: (filter_audit.failed_text_filters(t),))
    labels = read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("quality"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    judged = failed.join(labels, F.col("doc.doc_id") == F.col("labelled"), "left").select(
        "doc.*",
        "failed",
        F.coalesce("quality", F.lit(0)).alias("good"),
        F.coalesce("toxic", F.lit(0)).alias("toxic"),
    )
    return filter_audit.audit_filters(filter_audit.failure_counts(judged))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with the same label whose cosine is 0.93 or more.

    ``kept`` marks the vector with the smallest id of each group.
    """
    found = near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"), least=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
