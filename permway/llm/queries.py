"""The text jobs: each applies one operator to the whole documents table.

Every function takes the session and the folder of the source tables. The
vocabulary file for tokens lies in the folder named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permway.llm import (
    bpe, language_model, licenses, line_quality, packing, pii, quality, secrets, similarity, target_sampling, toxicity,
)
from permway.llm.text import read_table

VOCABULARY = "byte_bpe_50k.json"


def vocabulary_file() -> str:
    """The byte-level vocabulary that tokenises documents."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _fold(doc_id, folds: int):
    """The part of a fixed split of documents that a document belongs to."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def rate_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is worth keeping."""
    docs = read_table(spark, source_dir, "documents")
    return quality.score_quality(docs, quality.train_line_field(docs, read_table(spark, source_dir, "labels")))


def tokenize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = read_table(spark, source_dir, "documents")
    return bpe.encode_documents(docs, vocabulary_file()).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's tokens packed into training sequences of at most 2,048 tokens."""
    return packing.pack_documents(read_table(spark, source_dir, "documents"), vocabulary_file())


def rate_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the documents is held out from training."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").where(_fold(F.col("doc_id"), 5) != 0)
    model = toxicity.train_toxicity(docs, labels)
    held_out = F.coalesce(_fold(F.col("doc_id"), 5) == 0, F.lit(False))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    return pii.find_personal_data(read_table(spark, source_dir, "documents")).select(
        "doc_id", *(f"n_{kind}" for kind in pii.KINDS), F.sha2(F.col("rule_spans").cast("binary"), 256).alias("base_sha256"), "spans"
    )


def find_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document, told from widely copied examples."""
    return secrets.find_secrets(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2(F.col("rule_spans").cast("binary"), 256).alias("base_sha256"),
        "spans", "n_copied",
    )


def find_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in all documents, with their family."""
    return licenses.find_licenses(read_table(spark, source_dir, "documents"), licenses.train_classifier(spark))


def link_similar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word sequences overlap by at least nine tenths."""
    return similarity.similar_documents(read_table(spark, source_dir, "documents"), width=3, similarity=(90, 100))


def score_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every document; a tenth of the documents is held out from training."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(F.col("doc_id"), 10) == 0, F.lit(False))
    model = language_model.train_language_model(docs.where(~held_out))
    return language_model.score_documents(docs, model).withColumn("held_out", held_out)


def rate_line_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document from its lines; a fifth of the documents is held out from training."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").where(_fold(F.col("doc_id"), 5) != 0)
    held_out = F.coalesce(_fold(F.col("doc_id"), 5) == 0, F.lit(False))
    return line_quality.score_documents(docs, line_quality.train_quality(docs, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "content_share"
    )


def draw_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words look like those of the benchmark."""
    docs = read_table(spark, source_dir, "documents")
    return target_sampling.resample(docs, target_sampling.learn_target(docs, read_table(spark, source_dir, "benchmark")))
