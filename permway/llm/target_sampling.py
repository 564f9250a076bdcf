"""Importance resampling: draw the documents that look most like a target collection.

Words, or runs of up to ``longest`` words, are hashed into a fixed number of
buckets. A bucket's gain is the logarithm of how much more often the target
collection fills it than the documents do, and a document weighs the sum of the
gains of its features. Gumbel noise, fixed for each id, turns the highest
weights into a draw without replacement in proportion to the exponential of the
weight.

The draw needs no sort of all documents. Scores are written once; the lowest
score drawn is found by halving the range of scores, with exact counts over the
written table, and ties at that score by halving the range of ids the same way.
Only the rows drawn are then sorted, in ranges, to rank them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permway.llm.text import map_batches, texts
from permway.operators.numbering import number_rows
from permway.session import new_work_root, ship_package

BUCKETS = 10_000
LONGEST = 1
MIN_WORDS = 20
SEED = 2024
#: Steps of halving that one pass over the scores takes: it counts at 2 ** HALVINGS - 1 limits.
HALVINGS = 4
#: Most features whose bucket a worker remembers.
REMEMBERED = 500_000

_FEATURE_BYTES = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(128, 256))
_PLAIN = bytes(c if c in _FEATURE_BYTES else 32 for c in bytes(range(256)).lower())


def feature_words(text: bytes) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return text.translate(_PLAIN).split()


class Buckets(dict):
    """The bucket of each feature, remembered once found."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        found = self[feature] = zlib.crc32(feature) % self.buckets
        return found

    def of(self, words: list[bytes], longest: int) -> np.ndarray:
        """The buckets of all runs of 1 to ``longest`` words."""
        found = list(map(self.__getitem__, words))
        for width in range(2, longest + 1):
            found += [self[b" ".join(words[k : k + width])] for k in range(len(words) - width + 1)]
        return np.array(found, np.int64)


def count_buckets(rows: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> np.ndarray:
    """How many features of all texts fall into each bucket. A null text has none."""
    ship_package(rows.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, total = Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in texts(batch):
                total += np.bincount(places.of(feature_words(text), longest), minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counts = rows.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for row in counts.collect():  # one number per bucket
        out[row.bucket] = row.n
    return out


@dataclass(frozen=True)
class TargetModel:
    """The gain of each bucket, in thousandths of a natural logarithm."""

    gains: np.ndarray
    longest: int = LONGEST


def learn_target(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> TargetModel:
    """Compare the words of all ``target`` texts with those of all ``docs``; unseen buckets count one feature each."""
    own, wanted = (count_buckets(rows, buckets, longest).tolist() for rows in (docs, target))
    all_own, all_wanted = float(sum(own) + buckets), float(sum(wanted) + buckets)
    gains = [math.floor(1000 * math.log((t + 1) * all_own / ((s + 1) * all_wanted))) for s, t in zip(own, wanted)]
    return TargetModel(np.array(gains, np.int64), longest)


def weigh_documents(docs: DataFrame, model: TargetModel) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, one row per input row."""
    gains, longest = model.gains, model.longest
    places = Buckets(len(gains))

    def step(batch):
        words, features, weights = [], [], []
        for text in texts(batch):
            found = feature_words(text)
            at = places.of(found, longest)
            words.append(len(found))
            features.append(len(at))
            weights.append(int(gains[at].sum()))
        return {"doc_id": batch.column("doc_id"), "n_words": words, "n_features": features, "weight": weights}

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), step, "doc_id long, n_words long, n_features long, weight long"
    )


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256), 1, 8)
    even = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(even)))


def _lowest_enough(rows: DataFrame, value: str, wanted: int) -> tuple[int, int]:
    """The smallest limit up to which ``rows`` hold ``wanted`` values or more, and how many lie below it.

    ``rows`` must hold that many.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()  # the limit is in low..high
    below = 0
    while low < high:
        step = max(1, -(-(high - low) >> HALVINGS))
        limits = list(range(low + step - 1, high, step))
        counts = rows.agg(*(F.count(F.when(F.col(value) <= limit, 1)) for limit in limits)).first()
        for limit, n in zip(limits, counts):
            if n >= wanted:
                high = limit
                break
            low, below = limit + 1, n
    return low, below


def highest_rows(rows: DataFrame, wanted: int) -> Column:
    """A condition that exactly ``wanted`` of ``rows`` meet: highest ``score``, ties to the smaller ``doc_id``, then ``row``.

    ``rows`` has to be a written table, as it is read again for each step.
    """
    found, left = F.lit(False), wanted
    tied = F.lit(True)
    for key in (-F.col("score"), F.col("doc_id"), F.col("row")):
        among = rows.where(tied).select(key.alias("key"))
        if left <= 0:
            break
        limit, below = _lowest_enough(among, "key", left)
        found = found | (tied & (key < limit))
        tied, left = tied & (key == limit), left - below
        if among.where(F.col("key") == limit).count() == left:
            return found | tied
    return found


def resample(
    docs: DataFrame, model: TargetModel, percent: int = 10, min_words: int = MIN_WORDS, seed: int = SEED
) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more, rounded down.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, one
    row per input row. ``rank`` counts from 1 down the scores, and is null for
    rows not drawn. Rows that repeat an id are drawn each for themselves. A row
    without an id has no score and is never drawn; a null text has no features
    and weighs 0.
    """
    spark = docs.sparkSession
    folder = new_work_root(spark, "resampling")

    def written(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    scored = written("scores", weigh_documents(docs, model).select(
        "*", (F.col("weight") + noise(F.col("doc_id"), seed)).alias("score"), F.monotonically_increasing_id().alias("row")
    ))
    able = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    candidates = scored.where(able)
    drawn = F.coalesce(able & highest_rows(candidates, candidates.count() * percent // 100), F.lit(False))
    ranked = number_rows(scored.where(drawn), [F.desc("score"), "doc_id", "row"], "rank", written)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, "rank").unionAll(scored.where(~drawn).select(*columns, F.lit(None).cast("long")))
