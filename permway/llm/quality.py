"""Quality rules: line labelling with a linear-chain conditional random field.

Each line of a text becomes a set of yes-or-no features. A conditional random
field over the sequence of lines, decoded by the Viterbi algorithm, marks each
line as content or boilerplate. A document stays if enough of its words stand in
content lines and the plain rules on length and repetition hold.

The field is trained from document labels: lines of a good document count as
content, lines of a bad one as boilerplate. Ordinary lines inside bad documents
are outnumbered by those in good ones, so they still come out as content.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permway.llm.chains import expected_moves, messages
from permway.llm.text import filter_batches, hash_windows, hash_words, map_batches, texts

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
MIN_CONTENT_SHARE = 0.5

#: Most labelled documents that the field is trained on, each with all its lines.
TRAINING_DOCS = 2000

FEATURES = (
    "always", "no word", "one or two words", "over seven words", "mostly capitals", "some symbols",
    "many symbols", "equal to an earlier line", "ends a sentence", "exclamations", "many digits",
    "few different words",
)
_LETTERS = bytes(range(97, 123)) + bytes(range(128, 256))
_CAPITALS = bytes(range(65, 91))
_CONTINUATION = bytes(range(0x80, 0xC0))
_SPACE = b" \t\n\r\x0b\f"


@dataclass(frozen=True)
class LineField:
    """Weights of a two-label field: features by label, and label by next label."""

    emit: np.ndarray
    move: np.ndarray

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The likeliest labels of one text's lines; 1 is content."""
        scores = _bits(codes) @ self.emit
        if (self.move.max() - self.move.min()) * 2 <= np.abs(scores[:, 1] - scores[:, 0]).min(initial=np.inf):
            return scores.argmax(1)  # no transition can outweigh any line
        best, back = scores[0], np.zeros(scores.shape, np.int8)
        for k in range(1, len(scores)):
            paths = best[:, None] + self.move
            back[k] = paths.argmax(0)
            best = paths.max(0) + scores[k]
        labels = np.empty(len(scores), np.int8)
        labels[-1] = best.argmax()
        for k in range(len(scores) - 1, 0, -1):
            labels[k - 1] = back[k, labels[k]]
        return labels


def _bits(codes: np.ndarray) -> np.ndarray:
    return (codes[..., None] >> np.arange(len(FEATURES)) & 1).astype(np.float64)


def line_codes(lines: list[bytes]) -> tuple[np.ndarray, list[int]]:
    """Features of each line as a bit set, and its number of words."""
    codes, counts, seen = [], [], set()
    for line in lines:
        words = line.split()
        n = len(words)
        size = len(line) or 1
        capitals = size - len(line.translate(None, _CAPITALS))
        small = size - len(line.translate(None, _LETTERS))
        symbols = size - len(line.translate(None, SYMBOLS))
        digits = size - len(line.translate(None, b"0123456789"))
        last = words[-1][-1:] if n else b""
        flags = (
            True, not n, 0 < n < 3, n > 7, capitals > small, 20 * symbols > size, 8 * symbols > size,
            n > 0 and line in seen, last in b".?;:" and n > 0, 10 * line.count(b"!") > size, 3 * digits > size,
            n > 7 and 3 * len(set(words)) < n,
        )
        codes.append(sum(1 << k for k, flag in enumerate(flags) if flag))
        counts.append(n)
        if n:
            seen.add(line)
    return np.array(codes, np.int32), counts


def repeated_words(words: list[bytes], width: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of ``width`` words which occurs at least twice."""
    windows = hash_windows(hash_words(words), width)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    starts = np.concatenate([order[1:][same], order[:-1][same]])
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(starts)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int((np.cumsum(edges) > 0).sum())


def train_line_field(docs: DataFrame, labels: DataFrame, max_docs: int = TRAINING_DOCS) -> LineField:
    """Fit the field on at most ``max_docs`` documents with a ``quality`` label.

    Without any labelled document every line counts as content.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_docs)
    )
    rows = docs.select(F.col("doc_id"), "text").join(F.broadcast(chosen), "doc_id")

    def step(batch):
        codes = [line_codes(t.split(b"\n"))[0].tobytes() for t in texts(batch)]
        return {"doc_id": batch.column("doc_id"), "quality": batch.column("quality"), "codes": codes}

    sample = map_batches(
        rows.select(F.col("doc_id").cast("long"), "text", "quality"), step, "doc_id long, quality int, codes binary"
    ).collect()
    sample.sort(key=lambda r: (r.doc_id, r.codes))
    return fit([np.frombuffer(r.codes, np.int32) for r in sample], [r.quality for r in sample])


def fit(sequences: list[np.ndarray], labels: list[int], steps: int = 60, penalty: float = 1e-3) -> LineField:
    """Maximum-likelihood weights by gradient ascent; ``labels`` has one label per sequence."""
    weights, move = np.zeros(len(FEATURES)), np.zeros((2, 2))
    if sequences:
        counts = np.array([len(s) for s in sequences])
        firsts = np.cumsum(counts) - counts
        kinds, kind = np.unique(np.concatenate(sequences), return_inverse=True)
        bits, label = _bits(kinds), np.repeat(np.array(labels), counts)
        second = np.setdiff1d(np.arange(len(kind)), firsts)
        seen = np.bincount(3 * label[second], minlength=4).reshape(2, 2)
        speed_w, speed_m = np.full(weights.shape, 1e-8), np.full(move.shape, 1e-8)
        for _ in range(steps):
            evidence, stay = (bits @ weights)[kind], np.exp(move)
            ahead, behind = messages(evidence, stay, firsts, counts)
            missing = label - (1 - 1 / (1 + ahead * behind))
            g_w = np.bincount(kind, missing, len(kinds)) @ bits / len(kind) - penalty * weights
            g_m = (seen - expected_moves(evidence, stay, ahead, behind, second)) / max(1, len(second)) - penalty * move
            speed_w += g_w**2
            speed_m += g_m**2
            weights, move = weights + g_w / np.sqrt(speed_w), move + 0.1 * g_m / np.sqrt(speed_m)
    else:
        weights[0] = 1
    return LineField(np.stack([np.zeros_like(weights), weights], 1), move)


STATISTICS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, content_share double, kept boolean"
)


def judge(text: bytes, field: LineField, min_content_share: float) -> tuple:
    """The columns of ``STATISTICS`` for one text."""
    words = text.split()
    n = len(words)
    lines = text.split(b"\n")
    codes, counts = line_codes(lines)
    filled = [line for line, count in zip(lines, counts) if count]
    repeated = repeated_words(words)
    failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n
    share = float(field.decode(codes) @ np.array(counts)) / n if n else 0.0
    return (
        n,
        len(text.translate(None, _CONTINUATION + _SPACE)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(filled) - len(set(filled)),
        repeated,
        failed,
        share,
        not failed and share >= min_content_share,
    )


def score_quality(docs: DataFrame, field: LineField, min_content_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """Text statistics, content share and verdict, one row per input row.

    A null text counts as empty; it has no words, so it fails the length rule.
    ``content_share`` is the share of words in content lines, 0 without words.
    """
    names = [column.split()[0] for column in STATISTICS.split(", ")]

    def step(batch):
        rows = [judge(text, field, min_content_share) for text in texts(batch)]
        return {"doc_id": batch.column("doc_id"), **dict(zip(names, zip(*rows)))}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), step, f"doc_id long, {STATISTICS}")


def keep_good_documents(docs: DataFrame, field: LineField, min_content_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns."""
    return filter_batches(docs, lambda batch: [judge(t, field, min_content_share)[-1] for t in texts(batch)])
