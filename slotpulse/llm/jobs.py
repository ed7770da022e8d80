"""The operators applied to the stored tables of a data folder.

Each function takes ``(spark, folder)`` and covers its whole table. Digest
columns stand for texts, ids and files that the operators return in full.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpulse.llm import byte_bpe, chat, discriminant, lexical_search, licence_lookup, minhash, quality_rules, simhash, source_divergence, suffix_dedup, template_leaks, toxicity
from slotpulse.llm.common import read_table, staged

VOCABULARY = "byte_bpe_50k.tiktoken"
QUALITY_POLICY = "full-1"


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What 50-byte suffix deduplication removes from each document, and a digest of the rest."""
    cut = suffix_dedup.remove_repeated_strings(read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict under the current policy."""
    rows = quality_rules.ledger(read_table(spark, folder, "documents"))
    rows = rows.withColumn("base_failed", ~quality_rules.passes("base-1"))
    return rows.withColumn("kept", ~F.col("base_failed") & quality_rules.passes(QUALITY_POLICY)).withColumn("policy", F.lit(QUALITY_POLICY))


def token_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to.

    ``vocabulary`` is a rank file, by default the 50k one in the folder ``TOKENIZER_DIR``.
    """
    ranks = byte_bpe.read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    decoded = byte_bpe.encode_and_decode(read_table(spark, folder, "documents"), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("packed_ids", 256).alias("ids_sha256"), F.sha2("text_bytes", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that leak into each contaminated document."""
    return template_leaks.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate class."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of each toxicity category, in the order of the chain.

    The labels know one kind of toxicity. The chain first tells toxic texts of
    the main language, then those of others, and last any toxic text. Without
    labels, no document counts as toxic.
    """
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("labelled"), "toxic")
    english = F.coalesce(F.col("lang") == "en", F.lit(False))
    labelled = docs.join(labels, docs.doc_id == labels.labelled).select(
        "text", (F.col("toxic") * english.cast("int")).alias("toxic_english"), (F.col("toxic") * (~english).cast("int")).alias("toxic_other"), F.col("toxic").alias("toxic_any")
    )
    categories = ["toxic_english", "toxic_other", "toxic_any"]
    chain = toxicity.train(labelled, categories)
    return toxicity.predict(docs, chain, categories).withColumn("toxic", F.col("toxic_any") > 0.5)


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """One chat text for each conversation that is no snapshot of a longer one."""
    return chat.render(chat.maximal_conversations(read_table(spark, folder, "conversations")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from labels outside the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out")
    measured = staged(discriminant.statistics(docs).select("row.doc_id", *discriminant.STATISTICS), "statistics").select("*", held_out)
    labelled = measured.join(read_table(spark, folder, "labels").select("doc_id", "quality"), "doc_id").where("NOT held_out")
    scored = measured.withColumn("score", discriminant.score(discriminant.fit(labelled, "quality")))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document is, and those that its lines name."""
    return licence_lookup.scan(read_table(spark, folder, "documents"), licence_lookup.known_licences(spark))


def shingle_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates, by the four-word shingles that documents share."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, percent=80)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), top=10)


def source_vocabulary_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the vocabulary of each source differs from the other sources of its language, and in which terms."""
    return source_divergence.divergence(read_table(spark, folder, "documents"), min_docs=3, top_terms=200)
