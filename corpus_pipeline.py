"""The corpus pipeline: raw documents to packed training sequences in five stages.

Documents pass the quality rules, the toxicity filter and the removal of near
copies; personal data is then replaced and the rest packed. Each stage gets what
the one before it kept, and its result is written before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permway.llm import packing, pii, quality, similarity, toxicity
from permway.llm.queries import vocabulary_file
from permway.llm.text import read_table
from permway.session import new_work_root

#: Documents with this toxicity score or a higher one go.
MOST_TOXIC = 0.5


def drop_poor(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good_documents(docs, quality.train_line_field(docs, read_table(spark, source_dir, "labels")))


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents whose toxicity score is low."""
    return toxicity.drop_toxic_documents(docs, toxicity.train_toxicity(docs, read_table(spark, source_dir, "labels")), MOST_TOXIC)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies: word sequences of five, similarity 0.8."""
    return similarity.keep_one_of_each(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with personal data replaced in their texts."""
    clean = pii.redact_personal_data(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return packing.pack_documents(docs, vocabulary_file())


STAGES = [
    ("quality rules", drop_poor),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written to the shared work folder."""
    folder = new_work_root(spark, "corpus")
    docs = read_table(spark, source_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
