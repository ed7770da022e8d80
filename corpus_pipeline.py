"""From raw documents to tokens, in five stages.

``STAGES`` lists name and function of each stage. A function takes
``(spark, docs, folder)``, works on all of ``docs`` and returns what it keeps,
with the columns of ``docs``; the last one returns tokens. ``run`` writes each
stage's result as Parquet, and the next stage reads it from there, so a failed
stage can be repeated alone. A document without an id is judged on its quality
only, since the later stages compare documents by id.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotpulse.llm import byte_bpe, quality_rules, simhash, suffix_dedup, template_leaks
from slotpulse.llm.common import read_table, staged
from slotpulse.llm.jobs import QUALITY_POLICY, VOCABULARY


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.with_ledger(docs).where(quality_rules.passes(QUALITY_POLICY)).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate class."""
    classes = simhash.near_duplicates(docs, shingle_words=3, max_bits=3)
    others = classes.where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without strings of 50 bytes that an earlier one holds; those left empty by it go.

    Characters that a cut splits go as a whole. Null text becomes empty text.
    """
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cut = suffix_dedup.remove_repeated_strings(docs, whole_characters=True, carried=others)
    left = cut.where("n_bytes = 0 OR octet_length(kept) > 0").withColumn("text", F.col("kept").cast("string"))
    n_chars = F.length("text").cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return left.select("doc_id", "text", n_chars, *(f"row.{c}" for c in others)).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = template_leaks.find_leaks(docs, read_table(spark, folder, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids as little-endian 32-bit integers, with a digest of what they decode to."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    decoded = byte_bpe.encode_and_decode(docs, ranks)
    return decoded.select("doc_id", "n_tokens", "packed_ids", F.sha2("text_bytes", 256).alias("text_sha256"))


STAGES = [
    ("quality_rules", keep_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_strings", cut_repeated_strings),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
