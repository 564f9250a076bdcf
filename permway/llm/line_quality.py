"""Quality scores from labelled lines: a conditional random field over the lines of a text.

Every line is good or bad. What speaks for it are its own features (rates of
symbols, capitals, repeated words and so on) and those of the line before and
after it, and good lines tend to stand together. The forward-backward algorithm
gives each line's chance of being good. A document's quality is the average
chance, weighted by line length, and a logistic curve fitted on other documents
turns it into the chance that the document is labelled good.

The field learns from labelled documents, whose lines all count as what the
document is labelled. With two labels, the messages of the algorithm are odds:
one number for each line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permway.llm.chains import expected_moves, messages
from permway.llm.text import map_batches, texts

#: Most labelled documents that the field and the curve are fitted on. All their lines are used.
TRAINING_DOCS = 6000
#: One in so many of them is kept from the field, for the curve.
CURVE_SHARE = 4

#: Rates of a line, each told apart at these limits.
RATES = ("symbols", "separators", "exclamations", "capitals", "digits", "repeated pairs", "repeated neighbours")
LIMITS = (0.0, 0.03, 0.12, 0.4)
FLAGS = ("always", "no word", "one or two words", "three to seven words", "over sixty words", "short words", "long words",
         "ends a sentence", "equal to an earlier line")
N_FEATURES = len(RATES) * len(LIMITS) + len(FLAGS)
#: Greatest evidence for or against one line, which keeps odds finite.
MOST = 30.0

_CAPITALS = bytes(range(65, 91))
_SENTENCE_ENDS = (b".", b"!", b"?", b":", b";")


def line_features(text: bytes) -> tuple[list[int], list[int]]:
    """The features of each line as a bit set, and its length in bytes with the line's end."""
    codes, sizes, seen = [], [], set()
    for line in text.split(b"\n"):
        words = line.split()
        n, size = len(words), len(line) or 1
        without = lambda marks: size - len(line.translate(None, marks)) if line else 0
        pairs = n - 1 - len(set(zip(words, words[1:]))) if n > 1 else 0
        twins = sum(map(bytes.__eq__, words, words[1:]))
        rates = (
            without(b"#*$%&<>@^~=\\") / size, without(b"|/_{}[]") / size, without(b"!") / size, without(_CAPITALS) / size,
            without(b"0123456789") / size, pairs / (n or 1), twins / (n or 1),
        )
        code = 0
        for rate in rates:
            code <<= len(LIMITS)
            if rate > 0:
                code |= 1 << sum(rate > limit for limit in LIMITS[1:])
        flags = (
            True, not n, 0 < n < 3, 2 < n < 8, n > 60, size < 4 * n, size > 9 * n > 0,
            line.rstrip().endswith(_SENTENCE_ENDS), n > 0 and line in seen,
        )
        for flag in flags:
            code = code << 1 | flag
        codes.append(code)
        sizes.append(len(line) + 1)
        seen.add(line)
    return codes, sizes


def _bits(codes: np.ndarray) -> np.ndarray:
    return (codes[:, None] >> np.arange(N_FEATURES) & 1).astype(np.float32)


@dataclass(frozen=True)
class Lines:
    """The lines of several texts, one after the other; every text has one at least."""

    codes: np.ndarray
    sizes: np.ndarray
    firsts: np.ndarray  # the first line of each text
    counts: np.ndarray

    @classmethod
    def of(cls, texts_lines: list[tuple[list[int], list[int]]]) -> Lines:
        counts = np.array([len(codes) for codes, _ in texts_lines], np.int64)
        join = lambda k: np.array([v for part in texts_lines for v in part[k]], np.int64)
        return cls(join(0), join(1), np.cumsum(counts) - counts, counts)

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        """What speaks for each line being good; ``weights`` are those of the line itself, the one before and after."""
        kinds, kind = np.unique(self.codes, return_inverse=True)
        own, before, after = (_bits(kinds) @ weights.T.astype(np.float32)).T[:, kind].astype(np.float64)
        inner = np.ones(len(own), bool)
        inner[self.firsts] = False
        own[1:] += np.where(inner[1:], before[:-1], 0)
        own[:-1] += np.where(inner[1:], after[1:], 0)
        return np.clip(own, -MOST, MOST)


@dataclass(frozen=True)
class QualityField:
    """Weights of line features for three places, label after label, and slope and offset of the curve."""

    weights: np.ndarray
    move: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def line_chances(self, lines: Lines) -> np.ndarray:
        """Each line's chance of being good."""
        ahead, behind = messages(lines.evidence(self.weights), np.exp(self.move), lines.firsts, lines.counts)
        return 1 - 1 / (1 + ahead * behind)

    def content(self, lines: Lines) -> np.ndarray:
        """The average chance of each text's lines, weighted by their length."""
        if not len(lines.firsts):
            return np.empty(0)
        total = np.add.reduceat(self.line_chances(lines) * lines.sizes, lines.firsts)
        return total / np.add.reduceat(lines.sizes, lines.firsts)

    def score(self, lines: Lines) -> np.ndarray:
        """The chance that each text is labelled good."""
        return 1 / (1 + np.exp(-np.clip(self.slope * _log_odds(self.content(lines)) + self.offset, -MOST, MOST)))


def _log_odds(chance: np.ndarray) -> np.ndarray:
    chance = np.clip(chance, 1e-4, 1 - 1e-4)
    return np.log(chance / (1 - chance))


def fit_field(lines: Lines, good: np.ndarray, steps: int = 120, penalty: float = 1e-3) -> QualityField:
    """Weights of greatest likelihood; each text weighs the same, whatever its number of lines."""
    weights, move = np.zeros((3, N_FEATURES)), np.zeros((2, 2))
    kinds, kind = np.unique(lines.codes, return_inverse=True)
    bits = _bits(kinds).astype(np.float64)
    text = np.repeat(np.arange(len(lines.counts)), lines.counts)
    label, share = good[text].astype(np.float64), (1 / lines.counts / len(lines.counts))[text]
    inner = np.ones(len(text), bool)
    inner[lines.firsts] = False
    second = np.flatnonzero(inner)  # lines with one before them
    seen = np.bincount((3 * label[second]).astype(int), share[second], 4).reshape(2, 2)
    speed_w, speed_m = np.full(weights.shape, 1e-8), np.full(move.shape, 1e-8)
    for _ in range(steps):
        evidence, stay = lines.evidence(weights), np.exp(move)
        ahead, behind = messages(evidence, stay, lines.firsts, lines.counts)
        missing = share * (label - (1 - 1 / (1 + ahead * behind)))
        count = lambda at, values: np.bincount(kind[at], values, len(kinds)) @ bits
        g_w = np.stack([count(slice(None), missing), count(second - 1, missing[second]), count(second, missing[second - 1])])
        moved = expected_moves(evidence, stay, ahead, behind, second, share[second])
        g_w -= penalty * weights
        g_m = seen - moved - penalty * move
        speed_w += g_w**2
        speed_m += g_m**2
        weights, move = weights + 0.5 * g_w / np.sqrt(speed_w), move + 0.1 * g_m / np.sqrt(speed_m)
    return QualityField(weights, move)


def fit_curve(field: QualityField, lines: Lines, good: np.ndarray, steps: int = 50, penalty: float = 1e-3) -> QualityField:
    """Fit slope and offset of the logistic curve by Newton's method, with a small ``penalty`` on steep ones."""
    x = _log_odds(field.content(lines))
    x = np.stack([x, np.ones_like(x)])

    def loss(curve: np.ndarray) -> float:
        return float((np.logaddexp(0, curve @ x) - good * (curve @ x)).sum() + penalty / 2 * curve @ curve)

    curve = np.zeros(2)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(curve @ x, -MOST, MOST)))
        slope = (x * (chance * (1 - chance))) @ x.T + penalty * np.eye(2)
        change = np.linalg.solve(slope, x @ (good - chance) - penalty * curve)
        while loss(curve + change) > loss(curve) and np.abs(change).max() > 1e-9:
            change = change / 2
        curve = curve + change
    return QualityField(field.weights, field.move, float(curve[0]), float(curve[1]))


def train_quality(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> QualityField:
    """Fit on at most ``max_docs`` documents with a ``quality`` label, with all their lines.

    Without any labelled document every text scores one half.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long").alias("id"), F.col("quality").cast("int").alias("good"))
        .orderBy(F.xxhash64("id"), "id", "good").limit(max_docs)
    )
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(F.broadcast(chosen), "id")

    def step(batch):
        codes, sizes = zip(*map(line_features, texts(batch)))
        return {"id": batch.column("id"), "good": batch.column("good"), "codes": codes, "sizes": sizes}

    sample = map_batches(rows, step, "id long, good int, codes array<long>, sizes array<long>").collect()
    sample.sort(key=lambda r: (r.id, r.good, r.codes))
    parts = [[r for k, r in enumerate(sample) if (k % CURVE_SHARE == 0) == curve] for curve in (False, True)]
    if not all(parts):
        return QualityField(np.zeros((3, N_FEATURES)), np.zeros((2, 2)))
    (lines, good), (other_lines, other_good) = (
        (Lines.of([(r.codes, r.sizes) for r in part]), np.array([r.good for r in part])) for part in parts
    )
    return fit_curve(fit_field(lines, good), other_lines, other_good)


def score_documents(docs: DataFrame, field: QualityField) -> DataFrame:
    """``doc_id``, ``content_share`` and ``score`` (0 to 1), one row per input row.

    ``content_share`` is the length-weighted chance of good lines and ``score``
    the chance that the document is labelled good. A null text counts as empty:
    one line without words, scored like any other.
    """

    def step(batch):
        lines = Lines.of(list(map(line_features, texts(batch))))
        return {"doc_id": batch.column("doc_id"), "content_share": field.content(lines), "score": field.score(lines)}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), step, "doc_id long, content_share double, score double")
