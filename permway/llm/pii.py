"""Personal data: plain rules and a linear-chain conditional random field over word shapes.

The rules find e-mail addresses, IP addresses, card numbers and phone numbers
in their usual spelling. The field adds what the rules miss, such as a card
number with a wrong check digit or a phone number without its country code. It
is trained from a small table of labelled phrases and decoded by the Viterbi
algorithm in batches.

A word without a digit or ``@`` is never part of a span, so such words cut the
text into short runs that can be decoded side by side with the same result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permway.llm.text import map_batches, slices, texts
from permway.session import ship_package

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)

#: Labelled phrases: kind, then words of that kind. All values are made up.
TRAINING = (
    ("email", "ann@example.com"), ("email", "j.doe@mail.example.org"), ("email", "x_9@host"),
    ("email", "77@mail3.example.net"), ("email", "info@example.com"),
    ("ip", "10.20.30.40"), ("ip", "192.168.1.17"), ("ip", "8.8.4.4"), ("ip", "172.16.254.1"),
    ("card", "4111111111111112"), ("card", "5500000000000005"), ("card", "4111 1111 1111 1112"),
    ("card", "5500-0000-0000-0005"), ("card", "340000000000009"), ("card", "3400 000000 00009"),
    ("phone", "+1 (555) 555-0100"), ("phone", "(555) 555-0101"), ("phone", "555-555-0102"),
    ("phone", "+49 30 5550103"), ("phone", "+15555550104"), ("phone", "(030) 555-0105"), ("phone", "+33 1 55 50 01 06"),
    ("other", "2024"), ("other", "12"), ("other", "3.14"), ("other", "2.0"), ("other", "1,000"), ("other", "2024-01-31"),
    ("other", "12:30"), ("other", "v1.2.3"), ("other", "50%"), ("other", "1990s"), ("other", "3 000"), ("other", "10 20 30"),
    ("other", "$15.00"), ("other", "a1b2c3d4e5f60718"), ("other", "0123456789abcdef0123456789abcdef"), ("other", "100 000 000"),
    ("other", "16/9"), ("other", "(12)"), ("other", "@"), ("other", "@home"), ("other", "31.12.1999"), ("other", "1234567"),
    ("other", "7 8"), ("other", "1."), ("other", "2001 2002 2003 2004"), ("other", "978-3-16-148410-0"), ("other", "3"),
)

#: A word with a digit or @. Other words are left at once, however long they are.
_CANDIDATE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_EDGES = ".,;:!?\"'<>[]{}|*#$%&"
_JOINTS = _EDGES + "/=-"
_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of card numbers."""
    total = 0
    for k, c in enumerate(reversed(digits)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from their ``@`` so that long words cost no more than their length."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        host = _HOST.match(text, at) if start < at else None
        done = host.end() if host else at + 1
        if host:
            yield start, done
        at = text.find("@", done)


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans by the rules: start, number of the kind, end."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_digits(m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def word_features(word: str) -> list[str]:
    """The shape of a word: which characters it has, how many digits, how it is grouped."""
    core = word.strip(_EDGES)
    digits = sum("0" <= c <= "9" for c in core)
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", core))
    size = next(f"{low}+" for low in (20, 14, 10, 7, 5, 4, 3, 2, 1, 0) if digits >= low)
    return ["always", f"digits {size}", f"shape {shape}", f"digits {size}, shape {shape}"] + [
        name for name, flag in (
            ("only digits", core.isdigit()), ("has a letter", "a" in shape), ("has @ inside", "@" in core[1:-1]),
            ("begins with +", core.startswith("+")), ("begins with (", core.startswith("(")), ("three points", core.count(".") == 3),
        ) if flag
    ]


class ShapeField:
    """A linear-chain field over word shapes; weights by feature and label, and by label and next label."""

    def __init__(self, examples: tuple[tuple[str, str], ...] = TRAINING, steps: int = 300, penalty: float = 0.002):
        runs = [phrase.split() for _, phrase in examples]
        labels = [LABELS.index(kind) for kind, _ in examples]
        names = sorted({f for run in runs for word in run for f in word_features(word)})
        self.index = {name: k for k, name in enumerate(names)}
        self.emit, self.move = np.zeros((len(names), len(LABELS))), np.zeros((len(LABELS),) * 2)
        self._scores: dict[str, np.ndarray] = {}
        hot = [[[self.index[f] for f in word_features(word)] for word in run] for run in runs]
        for step in range(steps):
            emit, move = -penalty * len(runs) * self.emit, -penalty * len(runs) * self.move
            for run, label in zip(hot, labels):
                score = np.array([self.emit[f].sum(0) for f in run])
                single, joint = self._chances(score)
                for k, f in enumerate(run):
                    change = -single[k]
                    change[label] += 1
                    np.add.at(emit, f, change)
                move -= joint
                move[label, label] += len(run) - 1
            rate = 0.3 / (1 + step / 100)
            self.emit += rate * emit
            self.move += rate * move / 3

    def _chances(self, score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of each label at each word, and the expected number of each transition."""
        score, move = np.exp(score - score.max(1, keepdims=True)), np.exp(self.move)
        ahead, behind = [score[0] / score[0].sum()], [np.ones(len(LABELS))]
        for s in score[1:]:
            ahead.append((a := ahead[-1] @ move * s) / a.sum())
        for s in score[:0:-1]:
            behind.append((b := move @ (behind[-1] * s)) / b.sum())
        ahead, behind = np.array(ahead), np.array(behind[::-1])
        single, joint = ahead * behind, np.zeros_like(move)
        for k in range(1, len(score)):
            both = ahead[k - 1][:, None] * move * (score[k] * behind[k])
            joint += both / both.sum()
        return single / single.sum(1, keepdims=True), joint

    def score(self, word: str) -> np.ndarray:
        """Scores of a word's labels."""
        known = [self.index[f] for f in word_features(word) if f in self.index]
        return self.emit[known].sum(0)

    def decode(self, runs: list[list[str]]) -> list[np.ndarray]:
        """The likeliest labels of each run's words, all runs of one length at a time."""
        out: list = [None] * len(runs)
        by_length: dict[int, list[int]] = {}
        for k, run in enumerate(runs):
            by_length.setdefault(len(run), []).append(k)
        for length, rows in by_length.items():
            scores = np.array([[self.score(w) for w in runs[k]] for k in rows])
            best, back = scores[:, 0], []
            for k in range(1, length):
                paths = best[:, :, None] + self.move
                back.append(paths.argmax(1))
                best = paths.max(1) + scores[:, k]
            labels = [best.argmax(1)]
            for step in reversed(back):
                labels.append(np.take_along_axis(step, labels[-1][:, None], 1)[:, 0])
            for row, path in zip(rows, np.array(labels[::-1]).T):
                out[row] = path
        return out


@lru_cache(maxsize=1)
def default_field() -> ShapeField:
    """The field trained from ``TRAINING``, once per worker; training has no random part."""
    return ShapeField()


def _parts(text: str, start: int, end: int, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """What the rule spans ``taken`` leave of a word: parts with a digit or ``@``, without the signs that joined them."""
    for low, _, high in [*taken, (end, 0, end)]:
        part = text[start:low].rstrip(_JOINTS)
        if _CANDIDATE.search(part):
            yield start + len(part) - len(part.lstrip(_JOINTS)), start + len(part)
        start = max(start, high)


def find_spans(documents: list[str], field: ShapeField) -> list[tuple[list, list]]:
    """For each text its rule spans, and all spans with those the field adds.

    The field reads what the rules leave. A rule span ends a run of words, so
    that a plain number beside a phone number isn't taken for a part of one.
    """
    base, runs, places = [], [], []
    for k, text in enumerate(documents):
        base.append(rules := rule_spans(text))
        run, where, last, at = [], [], -2, 0
        for m in _CANDIDATE.finditer(text):
            while at < len(rules) and rules[at][2] <= m.start():
                at += 1
            stop = at
            while stop < len(rules) and rules[stop][0] < m.end():
                stop += 1
            for start, end in _parts(text, *m.span(), rules[at:stop]) if stop > at else [m.span()]:
                if start != last + 1 and run:
                    runs.append(run), places.append((k, where))
                    run, where = [], []
                run.append(text[start:end]), where.append(start)
                last = end
        if run:
            runs.append(run), places.append((k, where))
    spans = [list(s) for s in base]
    for run, (k, where), labels in zip(runs, places, field.decode(runs)):
        first = 0
        for j in range(1, len(run) + 1):
            if j < len(run) and labels[j] == labels[first]:
                continue
            if labels[first]:
                start = where[first] + len(run[first]) - len(run[first].lstrip(_EDGES))
                end = where[j - 1] + len(run[j - 1].rstrip(_EDGES))
                spans[k].append((start, int(labels[first]) - 1, end))
            first = j
    return [(b, sorted(s)) for b, s in zip(base, spans)]


def written(spans: list[tuple[int, int, int]]) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each text, one row per input row.

    ``rule_spans`` and ``spans`` list ``kind:start:end`` in code points, the end
    exclusive, by start. The field's spans cover only what the rules leave. A
    null or empty text has none.
    """

    def step(batch):
        found = find_spans([t.decode() for t in texts(batch)], default_field())
        counts = {f"n_{kind}": [sum(s[1] == k for s in base) for base, _ in found] for k, kind in enumerate(KINDS)}
        return {
            "doc_id": batch.column("doc_id"), **counts,
            "rule_spans": [written(base) for base, _ in found], "spans": [written(spans) for _, spans in found],
        }

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), step, f"doc_id long, {counts}, rule_spans string, spans string"
    )


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind in angle brackets."""
    out, at = [], 0
    for start, kind, end in spans:
        if end > at:
            out += [text[at : max(start, at)], f"<{KINDS[kind]}>"]
            at = end
    return "".join([*out, text[at:]])


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """The rows with personal data in ``text`` replaced; other columns stay, and so does a null text."""
    ship_package(docs.sparkSession)
    place = docs.columns.index("text")

    def run(batches):
        for batch in (part for batch in batches for part in slices(batch)):
            originals = batch.column("text").to_pylist()
            found = find_spans([t or "" for t in originals], default_field())
            clean = [None if t is None else redact(t, spans) for t, (_, spans) in zip(originals, found)]
            yield batch.set_column(place, batch.schema.field(place), pa.array(clean, batch.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)
