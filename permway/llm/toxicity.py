"""Toxicity scores: gradient-boosted trees over dense features, with isotonic calibration.

The features are rates, not words: how densely words of a toxic lexicon stand in
the text, how near they are to a second-person pronoun, and the rates of
capitals, punctuation and obfuscated spelling. The lexicon is learned too: the
words and word beginnings that occur far more often in documents labelled toxic
than in others. One part of the labelled documents gives the lexicon, a second
one grows the trees, and a third one calibrates them, so that none of them is
judged on what it has seen.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from permway.llm.text import map_batches, texts

#: Most labelled documents that the lexicon, trees and calibration are fitted on.
TRAINING_DOCS = 12_000
#: A lexicon entry occurs in so many toxic documents at least, and so many times as often there.
MIN_TOXIC_DOCS = 5
MIN_RATIO = 12.0
PREFIXES = (5, 6, 7, 8)
NEAR = 5
#: Most words whose strength a worker remembers.
REMEMBERED = 500_000

#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself du dich dir dein deine ihr euch tu toi te ton ta vous votre tú ti usted vosotros".split())

FEATURES = (
    "lexicon_hits", "lexicon_density", "lexicon_distinct", "lexicon_strength", "near_second_person",
    "capitals", "punctuation", "obfuscated", "log_words",
)
_OBFUSCATED = re.compile(r"(?<=[^\W\d_])[*@$!0-9]+[^\W\d_]")
_CAPITALS = bytes(range(65, 91))
_EDGES = ".,;:!?\"'()[]{}<>|*#$%&-_+=~`"


def terms(word: str) -> list[str]:
    """A word and its beginnings, as lexicon entries; a beginning ends in ``-``."""
    return [word, *(word[:k] + "-" for k in PREFIXES if len(word) > k)]


def _words(text: str) -> list[str]:
    return [w.strip(_EDGES) for w in text.lower().split()]


class Strengths(dict):
    """Lexicon strength of each word as it stands in a text, remembered once found."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED:
            self.clear()
        found = self[word] = max(self.lexicon.get(t, 0.0) for t in terms(word.strip(_EDGES)))
        return found


def features(text: str, strengths: Strengths) -> tuple[float, ...]:
    """The values of ``FEATURES`` for a whole text."""
    words = text.lower().split()
    found = list(map(strengths.__getitem__, words))
    hits = [k for k, strength in enumerate(found) if strength] if any(found) else []
    near = sum(
        1 for k in hits if not SECOND_PERSON.isdisjoint(w.strip(_EDGES) for w in words[max(0, k - NEAR) : k + NEAR + 1])
    )
    n, size = len(words) or 1, len(text) or 1
    plain = text.encode()
    return (
        float(len(hits)),
        len(hits) / n,
        float(len({words[k] for k in hits})),
        sum(found) / n,
        near / n,
        (len(plain) - len(plain.translate(None, _CAPITALS))) / size,
        (len(plain) - len(plain.translate(None, b"!?*#$%&"))) / size,
        len(_OBFUSCATED.findall(text)) / n,
        math.log1p(len(words)),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, trees over the features, and their calibration; no trees: one constant score."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    constant: float


def learn_lexicon(rows: DataFrame) -> dict[str, float]:
    """Terms far more frequent in toxic documents, each with the logarithm of its ratio."""

    def step(batch):
        docs, hits = Counter(), Counter()
        for text, toxic in zip(texts(batch), batch.column("toxic").to_pylist()):
            counts = Counter()
            for word, times in Counter(_words(text.decode())).items():
                for term in terms(word):
                    counts[term] += times
            docs.update((term, toxic) for term in counts)
            for term, times in counts.items():
                hits[term, toxic] += times
        keys = list(docs)
        return {
            "term": [k[0] for k in keys], "toxic": [k[1] for k in keys],
            "docs": list(docs.values()), "hits": [hits[k] for k in keys],
        }

    n = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(n) < 2:
        return {}
    of = lambda column, toxic: F.sum(F.when(F.col("toxic") == toxic, F.col(column)).otherwise(0))
    ratio = (F.col("bad") + 0.1) / n[1] / ((F.col("good") + 1) / n[0])
    found = (
        map_batches(rows.select("text", "toxic"), step, "term string, toxic int, docs long, hits long", size=10_000)
        .groupBy("term")
        .agg(of("docs", 1).alias("bad_docs"), of("hits", 1).alias("bad"), of("hits", 0).alias("good"))
        .where((F.col("bad_docs") >= MIN_TOXIC_DOCS) & (ratio >= MIN_RATIO) & (F.length("term") > 2))
        .select("term", F.log(ratio).alias("strength"))
    )
    return {r.term: r.strength for r in found.collect()}


def with_features(docs: DataFrame, lexicon: dict[str, float], row: Column) -> DataFrame:
    """``row``, whatever it holds of each document, and the features of its text."""
    strengths = Strengths(lexicon)
    rows = docs.select(row.alias("row"), "text")
    kept = rows.schema["row"].dataType
    inside = isinstance(kept, StructType) and "text" in kept.names  # then it isn't sent twice

    def step(batch):
        column = batch.column("row").field("text") if inside else batch.column("text")
        values = [features(t or "", strengths) for t in column.to_pylist()]
        return {"row": batch.column("row")} | dict(zip(FEATURES, zip(*values)))

    return map_batches(
        rows.select("row") if inside else rows, step, f"row {kept.simpleString()}, " + ", ".join(f"{f} double" for f in FEATURES)
    )


def _assemble(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)


def train_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> ToxicityModel:
    """Fit on at most ``max_docs`` documents with a ``toxic`` label.

    With fewer than two kinds of labels in any part, every text gets the share
    of toxic labels as its score (0 without labels).
    """
    spark = docs.sparkSession
    chosen = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(max_docs)
        .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4)))
    )
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    lexicon = learn_lexicon(sample.where("part < 2"))
    # At most max_docs rows of a few numbers: the trees are grown on a small local table.
    rows = with_features(sample.where("part >= 2"), lexicon, F.struct("doc_id", "toxic", "part")).select("row.*", *FEATURES).toPandas()
    rows = rows.sort_values(["part", "doc_id", *FEATURES], ignore_index=True)
    if any(rows[rows.part == part].toxic.nunique() < 2 for part in (2, 3)):
        return ToxicityModel(lexicon, None, None, float(rows.toxic.mean()) if len(rows) else 0.0)
    table = _assemble(spark.createDataFrame(rows.astype({"toxic": "float64"}))).coalesce(2)
    trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(table.where("part = 2"))
    held = trees.transform(table.where("part = 3"))
    calibration = IsotonicRegression(labelCol="toxic", featuresCol="chance", predictionCol="calibrated").fit(_chance(held).select("chance", "toxic"))
    return ToxicityModel(lexicon, trees, calibration, 0.0)


def _chance(rows: DataFrame) -> DataFrame:
    return rows.withColumn("chance", vector_to_array("probability")[1])


def _scored(docs: DataFrame, model: ToxicityModel, row: Column) -> DataFrame:
    """``row`` and ``score`` of each document."""
    rows = with_features(docs, model.lexicon, row)
    if model.trees is None:
        return rows.select("row", F.lit(model.constant).alias("score"))
    scored = model.calibration.transform(_chance(model.trees.transform(_assemble(rows))))
    # The trees' own chance breaks ties between texts on one step of the calibration.
    score = 0.98 * F.col("calibrated") + 0.02 * F.col("chance")
    return scored.select("row", F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)).alias("score"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1, one row per input row.

    A null text counts as empty and is scored like any other.
    """
    return _scored(docs, model, F.col("doc_id")).select(F.col("row").alias("doc_id"), "score")


def drop_toxic_documents(docs: DataFrame, model: ToxicityModel, most: float) -> DataFrame:
    """The rows of ``docs`` that score below ``most``, with all their columns, whatever these are called."""
    return _scored(docs, model, F.struct("*")).where(F.col("score") < most).select("row.*")
