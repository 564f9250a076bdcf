"""Language-model scores from a hashed maximum-entropy model with a class-factored softmax.

A word's probability is that of its class after the words before it, times that
of the word within its class, again after the words before it. Both are
log-linear models over n-gram and skip features:

* the **class**, taken from the word's ending, is predicted from the last word,
  the classes of the last two words, and those of the two before them;
* the **word within its class** is one of the class's most frequent words or
  ``another``, predicted from the last word and the classes of the last two.
  Words that are too rare to have a weight of their own share the chance of
  ``another`` by their smoothed counts over all training documents.

Last words are hashed into a table whose size grows with the number of different
words. Weights are trained by distributed gradient updates: in each round every
task improves them on its share of the round's documents, and each row becomes
the average of all tasks, weighted by what they learned about it. Each document
is used once.

Counts of frequent words go to every task, as a table of bounded size; those of
all others are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permway.llm.text import map_batches, mix, texts
from permway.session import new_work_root, ship_package

#: Classes, and choices within a class, of which the first is ``another``. One power of two for both.
CLASSES = CHOICES = 32
#: What a task learns about a row: the weighted change for each choice, and the weight.
LEARNED = [*(f"c{k}" for k in range(CHOICES)), "weight"]
#: Rows for hashed last words: one for so many different words, within these limits (128 bytes each).
WORDS_PER_ROW = 16
MIN_ROWS, MAX_ROWS = 1 << 12, 1 << 15
#: Words whose counts every task gets: 16 bytes each.
FREQUENT = 1 << 17
#: Most words whose code a worker remembers.
REMEMBERED = 200_000
ROUNDS = 2
#: A task learns from so many tokens at least, as what it learns takes up to 12 MB.
TASK_TOKENS = 1_000_000
BATCH = 8192
RATE = 0.4
SMOOTHING = 0.1
#: Scores are kept below this, so that their exponentials are finite.
MOST = np.float32(60)
END = b"\n"  # can't be a word


class Codes(dict):
    """A number for each word: a hash, with the word's class in its lowest bits."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        kind = 0 if word == END else 1 + xxhash.xxh3_64_intdigest(word[-2:]) % (CLASSES - 1)
        found = self[word] = int.from_bytes(xxhash.xxh3_64_digest(word), "big", signed=True) & -CLASSES | kind
        return found

    def of(self, words: Iterable[bytes]) -> np.ndarray:
        return np.array(list(map(self.__getitem__, words)), np.int64)


def tokens(text: bytes) -> list[bytes]:
    """Lower-cased words, and one end."""
    return [*text.lower().split(), END]


def feature_rows(words: np.ndarray, counts: np.ndarray, rows: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For the codes of several texts, the rows of each place's features: for its class, and for its word.

    Each text is taken to follow four places of a class of their own.
    """
    place = np.arange(len(words)) + np.repeat(4 * np.arange(1, len(counts) + 1), counts)
    padded = np.full(len(words) + 4 * len(counts), CLASSES, np.int64)
    kinds = padded.copy()
    padded[place], kinds[place] = words, words & (CLASSES - 1)
    one, two, three, four = (kinds[place - k] for k in (1, 2, 3, 4))
    own, last, n = kinds[place], padded[place - 1].view(np.uint64), CLASSES + 1
    hashed = lambda values: (mix(values) % np.uint64(rows)).astype(np.int64)
    return (
        [n * one + two, n * three + four, hashed(last)],
        [n * own + one, n * own + two, hashed(mix(last) + own.astype(np.uint64))],
    )


@dataclass
class Softmax:
    """A log-linear choice: one table of weights for each feature, with a row for each of its values."""

    tables: list[np.ndarray]

    @classmethod
    def new(cls, prior: np.ndarray, rows: int) -> Softmax:
        """Weights that give the chances ``prior``: the first feature's rows, before anything is learned."""
        choices = prior.shape[1]
        return cls([np.log(prior).astype(np.float32), np.zeros((len(prior), choices), np.float32), np.zeros((rows, choices), np.float32)])

    def exponentials(self, rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Chances of the choices at each place, not yet divided by their sum, and that sum."""
        score = np.take(self.tables[0], rows[0], axis=0)
        for table, at in zip(self.tables[1:], rows[1:]):
            score += np.take(table, at, axis=0)
        np.exp(np.minimum(score, MOST, out=score), out=score)
        return score, score @ np.ones(score.shape[1], np.float32)

    def log_chances(self, rows: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
        """Natural logarithm of the chance of each place's choice."""
        found, total = self.exponentials(rows)
        return np.log(found[np.arange(len(chosen)), chosen] / total + np.float32(1e-30)).astype(np.float64)

    def improve(self, speeds: list[np.ndarray], rows: list[np.ndarray], chosen: np.ndarray) -> None:
        """One gradient update in place; a row's steps shrink with the gradients it has seen."""
        error, total = self.exponentials(rows)
        error *= (-1 / total)[:, None]
        error[np.arange(len(chosen)), chosen] += 1
        for table, speed, at in zip(self.tables, speeds, rows):
            order = np.argsort(at.astype(np.uint16), kind="stable")  # 16 bits sort in linear time
            at = at[order]
            first = np.flatnonzero(np.diff(at, prepend=-1))
            gradient = np.add.reduceat(np.take(error, order, axis=0), first, axis=0)
            at = at[first]
            speed[at] += np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
            table[at] += (RATE / np.sqrt(speed[at] + 1))[:, None] * gradient


@dataclass
class LanguageModel:
    """The two softmaxes, the counts of all words, and the words that are choices of their own."""

    kinds: Softmax
    words: Softmax
    counts: DataFrame  # word (code), n
    n_tokens: int
    n_words: int
    others: np.ndarray  # smoothed counts of each class's rare words, one unseen word included
    frequent: tuple[np.ndarray, np.ndarray, np.ndarray] = field(repr=False)  # sorted codes, their counts and choices


def _find(known: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word stands in the sorted ``known`` ones, and whether it does."""
    if not len(known):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return at, known[at] == words


def _count(docs: DataFrame) -> DataFrame:
    codes = Codes()

    def step(batch):
        counts = Counter()
        for text in texts(batch):
            counts.update(tokens(text))
        return {"word": codes.of(counts), "n": list(counts.values())}

    return map_batches(docs.select("text"), step, "word long, n long", size=10_000).groupBy("word").agg(F.sum("n").alias("n"))


def _blocks(documents: list[bytes], codes: Codes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes of the texts' tokens, some thousands at a time, and the number of tokens of each text."""
    words, counts = [], []
    for k, text in enumerate(documents):
        found = tokens(text)
        words += map(codes.__getitem__, found)
        counts.append(len(found))
        if len(words) >= BATCH or k + 1 == len(documents):
            yield np.array(words, np.int64), np.array(counts)
            words, counts = [], []


def _improved(
    batches: Iterable[pa.RecordBatch], softmaxes: tuple[Softmax, Softmax], choices: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """What one task learns: rows, numbered through all tables, and the change of each one times its weight, and that weight."""
    own = [Softmax([t.copy() for t in s.tables]) for s in softmaxes]
    speeds = [[np.zeros(len(t), np.float32) for t in s.tables] for s in own]
    codes, n_rows = Codes(), len(own[0].tables[2])
    for batch in batches:
        for words, counts in _blocks(texts(batch), codes):
            at, found = _find(choices[0], words)
            chosen = (words & (CLASSES - 1), np.where(found, choices[1][at] if len(choices[1]) else 0, 0))
            features = feature_rows(words, counts, n_rows)
            for k in range(0, len(words), 2 * BATCH):
                part = slice(k, k + 2 * BATCH)
                for softmax, speed, rows, choice in zip(own, speeds, features, chosen):
                    softmax.improve(speed, [r[part] for r in rows], choice[part])
    change = np.concatenate([
        np.column_stack([(new - old) * speed[:, None], speed])
        for given, mine, tables in zip(softmaxes, own, speeds) for old, new, speed in zip(given.tables, mine.tables, tables)
    ])
    met = np.flatnonzero(change[:, -1])
    return met, change[met]


def _averaged(softmaxes: tuple[Softmax, Softmax], changes: DataFrame) -> tuple[Softmax, Softmax]:
    """The weights after a round: each row moves by the average change of all tasks that met it."""
    sums = changes.groupBy("row").agg(*(F.sum(c).alias(c) for c in LEARNED)).toArrow()  # one row per row of the tables
    total = np.column_stack([sums.column(c).to_numpy() for c in LEARNED])
    move = np.zeros((sum(len(t) for s in softmaxes for t in s.tables), CHOICES), np.float32)
    move[sums.column("row").to_numpy()] = total[:, :-1] / total[:, -1:]
    out = []
    for softmax in softmaxes:
        tables = []
        for old in softmax.tables:
            tables.append(old + move[: len(old)])
            move = move[len(old) :]
        out.append(Softmax(tables))
    return tuple(out)


def train_language_model(docs: DataFrame, rounds: int = ROUNDS) -> LanguageModel:
    """Count the words of all ``docs`` and fit the model on them; a null text counts as empty."""
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_root(spark, "words")
    _count(docs).write.parquet(folder)
    counts = spark.read.parquet(folder)
    by_class = counts.groupBy(F.col("word").bitwiseAND(CLASSES - 1).alias("kind")).agg(F.sum("n").alias("n"), F.count("*").alias("words"))
    mass, n_tokens, n_words = np.full(CLASSES, SMOOTHING), 0, 0
    for row in by_class.collect():
        mass[row.kind] += row.n + SMOOTHING * row.words
        n_tokens, n_words = n_tokens + row.n, n_words + row.words
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    place = top.groupby(top.word & (CLASSES - 1)).cumcount() + 1
    top["choice"] = place.where(place < CHOICES, 0)
    top = top.sort_values("word")
    word, n, choice = (top[c].to_numpy(np.int64) for c in ("word", "n", "choice"))

    own = np.full((CLASSES, CHOICES), SMOOTHING)
    own[word & (CLASSES - 1), choice] += np.where(choice > 0, n, 0)
    others = mass - np.bincount(word & (CLASSES - 1), np.where(choice > 0, n + SMOOTHING, 0), CLASSES)
    own[:, 0] += others
    rows = int(min(MAX_ROWS, max(MIN_ROWS, 2 ** math.ceil(math.log2(n_words / WORDS_PER_ROW + 1)))))
    softmaxes = (
        Softmax.new(np.tile(mass / mass.sum(), ((CLASSES + 1) ** 2, 1)), rows),
        Softmax.new(np.repeat(own / own.sum(1, keepdims=True), CLASSES + 1, axis=0), rows),
    )
    choices = word[choice > 0], choice[choice > 0]
    share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds))
    for turn in range(rounds):
        given = spark.sparkContext.broadcast(softmaxes)

        def run(batches: Iterable[pa.RecordBatch], given=given) -> Iterator[pa.RecordBatch]:
            rows, change = _improved(batches, given.value, choices)
            yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, np.ascontiguousarray(change.T))], ["row", *LEARNED])

        tasks = max(1, n_tokens // rounds // TASK_TOKENS)
        changes = docs.where(share == turn).select("text").coalesce(tasks).mapInArrow(run, "row long, " + ", ".join(f"{c} float" for c in LEARNED))
        softmaxes = _averaged(softmaxes, changes)
        given.unpersist()
    return LanguageModel(*softmaxes, counts, n_tokens, n_words, others, (word, n, choice))


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Log10 probabilities of each text, one row per input row.

    ``base_score`` is that of smoothed word counts alone and ``score`` the
    model's; ``n_tokens`` counts words and the end, ``n_known`` those that occur
    in the training documents. A null text counts as empty: it has the end only.
    """
    spark = docs.sparkSession
    given = spark.sparkContext.broadcast((model.kinds, model.words, *model.frequent, np.log10(model.others)))
    codes = Codes()

    def step(batch):
        kinds, choices, known, times, choice_of, others = given.value
        logs = np.append(np.log10(times + SMOOTHING), 0.0)
        out: dict[str, list] = {"n_tokens": [], "n_known": [], "counted": [], "modelled": [], "rare": []}
        for words, counts in _blocks(texts(batch), codes):
            at, frequent = _find(known, words)
            kind, choice = words & (CLASSES - 1), np.where(frequent, np.append(choice_of, 0)[at], 0)
            features = feature_rows(words, counts, len(kinds.tables[2]))
            chances = np.concatenate([
                kinds.log_chances([r[k : k + BATCH] for r in features[0]], kind[k : k + BATCH])
                + choices.log_chances([r[k : k + BATCH] for r in features[1]], choice[k : k + BATCH])
                for k in range(0, len(words), BATCH)
            ])
            counted = np.where(frequent, logs[at], 0)
            # Words without a choice of their own share what their class leaves to them by their counts.
            modelled = chances / np.log(10) - np.where(choice > 0, counted, others[kind])
            firsts = np.cumsum(counts) - counts
            out["n_tokens"] += counts.tolist()
            out["n_known"] += np.add.reduceat(frequent.astype(np.int64), firsts).tolist()
            out["counted"] += np.add.reduceat(counted, firsts).tolist()
            out["modelled"] += np.add.reduceat(modelled, firsts).tolist()
            rare = ~frequent
            out["rare"] += np.split(words[rare], np.cumsum(np.add.reduceat(rare.astype(np.int64), firsts))[:-1])
        return {"doc_id": batch.column("doc_id"), **out}

    folder = new_work_root(spark, "scores")
    map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), step,
        "doc_id long, n_tokens long, n_known long, counted double, modelled double, rare array<long>",
    ).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    rare = (
        rows.select("row", F.explode("rare").alias("word")).join(model.counts, "word")
        .groupBy("row").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + SMOOTHING)).alias("found_counted"))
    )
    found = F.coalesce("found", F.lit(0))
    counted = F.col("counted") + F.coalesce("found_counted", F.lit(0.0)) + (F.size("rare") - found) * float(np.log10(SMOOTHING))
    whole = float(np.log10(model.n_tokens + SMOOTHING * (model.n_words + 1)))
    return rows.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + found).alias("n_known"), F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * whole).alias("base_score"), (counted + F.col("modelled")).alias("score"),
    )
