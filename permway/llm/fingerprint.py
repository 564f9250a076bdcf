"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over a few bytes decides where a text is cut, so an edit moves
only the cuts around it. Each piece becomes a short hash; the row of hashes is
the fingerprint. Cuts are rarer for longer texts, so every fingerprint is short:
it names its block size and holds the hashes at that size and at the double one,
and two fingerprints can be compared if they have a size in common. Likeness is
one less the edit distance (insertions and deletions) over the total length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from permway.llm.text import map_batches, mix, texts

#: Bytes that decide on a cut, the smallest mean piece, and the most pieces in a fingerprint.
WINDOW = 7
SMALLEST_BLOCK = 4
MOST_PIECES = 64
#: Rows handled at one time, as each may have several texts.
COMPARED = 500

_DIGITS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+-", np.uint8)
_VALUE = np.zeros(256, np.uint16)
_VALUE[_DIGITS] = np.arange(64)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def fingerprint(text: bytes) -> str:
    """``size:hashes:hashes at twice the size``, two characters per piece."""
    if not text:
        return f"{SMALLEST_BLOCK}::"
    values = _BYTE[np.frombuffer(text, np.uint8)]
    rolling = np.zeros(len(values), np.uint64)
    for k in range(min(WINDOW, len(values))):
        rolling[k:] += np.roll(values, k)[k:] * np.uint64(2 * k + 1)
    rolling = mix(rolling)
    powers = np.cumprod(np.full(len(values), _FACTOR, np.uint64))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(values * powers)])
    # A cut at one block size is also one at every smaller size.
    size, cuts = SMALLEST_BLOCK, np.flatnonzero(rolling % np.uint64(SMALLEST_BLOCK) == 0)
    while len(cuts) >= MOST_PIECES:
        size *= 2
        cuts = cuts[rolling[cuts] % np.uint64(size) == 0]
    return f"{size}:{_pieces(cuts, sums, powers)}:{_pieces(cuts[rolling[cuts] % np.uint64(2 * size) == 0], sums, powers)}"


def _pieces(cuts: np.ndarray, sums: np.ndarray, powers: np.ndarray) -> str:
    """Hashes of the pieces that end with each cut, and of the rest."""
    ends = cuts + 1
    if not len(ends) or ends[-1] < len(powers):
        ends = np.append(ends, len(powers))
    starts = np.concatenate([[0], ends[:-1]])
    # Dividing by the power at its start makes a piece's hash independent of its place.
    hashes = mix((sums[ends] - sums[starts]) * _inverse(powers[starts]))
    pair = np.stack([hashes >> np.uint64(58), hashes >> np.uint64(52) & np.uint64(63)], 1)
    return _DIGITS[pair.astype(np.int64)].tobytes().decode()


def _inverse(odd: np.ndarray) -> np.ndarray:
    """The number that each odd one has to be multiplied with to give 1."""
    out = odd.copy()
    for _ in range(5):
        out *= np.uint64(2) - odd * out
    return out


def likeness(left: list[str], right: list[str]) -> np.ndarray:
    """Likeness from 0 to 1 of each pair of fingerprints; 0 if their block sizes aren't compatible."""
    parts = [[(int((p := f.split(":"))[0]), p[1], p[2]) for f in side] for side in (left, right)]
    out = np.zeros(len(left))
    rows, a_side, b_side = [], [], []
    for k, ((size_a, a1, a2), (size_b, b1, b2)) in enumerate(zip(*parts)):
        if left[k] == right[k]:
            out[k] = 1
        elif size_a == size_b:
            rows += [k, k]
            a_side += [a1, a2]
            b_side += [b1, b2]
        elif size_a == 2 * size_b or size_b == 2 * size_a:
            rows.append(k)
            a_side.append(a1 if size_a > size_b else a2)
            b_side.append(b2 if size_a > size_b else b1)
    for k in range(0, len(rows), 2000):
        np.maximum.at(out, rows[k : k + 2000], _common_share(a_side[k : k + 2000], b_side[k : k + 2000]))
    return out


def _common_share(left: list[str], right: list[str]) -> np.ndarray:
    """Twice the longest common subsequence over both lengths, for rows of at most 64 pieces."""
    a, n = _codes(left, 0)
    b, m = _codes(right, 1 << 13)
    bits = np.uint64(1) << np.arange(MOST_PIECES, dtype=np.uint64)
    row = np.full(len(left), ~np.uint64(0))
    for k in range(MOST_PIECES):
        match = ((a == b[:, k, None]) * bits).sum(1, dtype=np.uint64)
        hit = row & match
        row = (row + hit) | (row - hit)
    inside = np.where(n < 64, (np.uint64(1) << np.minimum(n, 63).astype(np.uint64)) - np.uint64(1), ~np.uint64(0))
    return 2 * np.bitwise_count(~row & inside) / np.maximum(n + m, 1)


def _codes(rows: list[str], empty: int) -> tuple[np.ndarray, np.ndarray]:
    """Pieces as numbers, padded with values that match nothing, and how many there are."""
    length = np.array([len(r) // 2 for r in rows])
    raw = np.frombuffer("".join(r.ljust(2 * MOST_PIECES, "A") for r in rows).encode(), np.uint8)
    pairs = _VALUE[raw].reshape(len(rows), MOST_PIECES, 2)
    codes = pairs[..., 0] * 64 + pairs[..., 1]
    return np.where(np.arange(MOST_PIECES) < length[:, None], codes, 5000 + empty), length


def compare_fingerprints(rows: DataFrame, columns: dict[str, str], pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Fingerprint text columns and compare them within each row.

    ``columns`` names the fingerprint of each text column. ``pairs`` names the
    likeness (0 to 1) of two text columns. The other columns stay. A null text
    counts as empty; two empty texts are alike, and equal texts always are.
    """
    others = [c for c in rows.columns if c not in columns]
    kept = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others)
    schema = ", ".join([kept, *(f"{c} string" for c in columns.values()), *(f"{c} double" for c in pairs)])

    def step(batch):
        prints = {c: list(map(fingerprint, texts(batch, c))) for c in columns}
        return (
            {c: batch.column(c) for c in others}
            | {columns[c]: found for c, found in prints.items()}
            | {name: likeness(prints[a], prints[b]) for name, (a, b) in pairs.items()}
        )

    return map_batches(rows, step, schema, COMPARED)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each document, one row per input row."""
    return compare_fingerprints(docs.select("doc_id", "text"), {"text": "fingerprint"}, {})
