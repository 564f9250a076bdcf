"""Byte-pair encoding and decoding as streaming transducers.

A text is read left to right. After each byte the transducer knows which token
ends there if the text were cut at that position; that token is unique. A
position stays open while the bytes after it could still begin a longer token.
As soon as all open positions trace back to one common position, the tokens
before it can't change any more: they are emitted and forgotten, so memory
doesn't grow with the text. Decoding passes the tokens' bytes through an
incremental byte-to-text state machine.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permway.llm.text import map_batches, texts

#: How byte-level vocabularies cut a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Most chunks and token pairs a worker remembers; beyond it they are dropped and found again.
REMEMBERED = 600_000


def _printable_bytes() -> dict[str, int]:
    """Vocabulary files write each byte as a printable character: itself, or one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def special_pattern(special: dict[str, int]) -> re.Pattern | None:
    """Finds the special tokens of a vocabulary in a text; None if it has none."""
    return re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None


class Transducer:
    """Encoder and decoder for one merge list.

    ``lookahead`` is the merge list's sufficient lookahead: a token that is
    still to come can begin only in the last so many bytes.
    """

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[str, int]):
        self.ids = vocabulary
        self.special = special
        self.bytes_of = {i: t for t, i in vocabulary.items()} | {i: t.encode() for t, i in special.items()}
        self.rank = {(vocabulary[a], vocabulary[b]): k for k, (a, b) in enumerate(merges)}
        self.parts = {vocabulary[a + b]: (vocabulary[a], vocabulary[b], k) for k, (a, b) in reversed([*enumerate(merges)])}
        self.starts = {t[:k] for t in vocabulary for k in range(len(t))}
        self.longest = max(map(len, vocabulary), default=1)
        self.lookahead = self.longest - 1
        self._adjacent: dict[tuple[int, int], bool] = {}
        self._edges: tuple[dict, dict] = {}, {}
        self._chunks = _Chunks(self)
        self._cut = special_pattern(special)
        self._pieces = regex.compile(PIECES)

    @classmethod
    def from_file(cls, path: str) -> Transducer:
        """Read a byte-level BPE vocabulary in the JSON format of the tokenizers library."""
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        as_byte = _printable_bytes()
        plain = lambda token: bytes(as_byte[c] for c in token)
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        merges = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
        return cls(
            {plain(t): i for t, i in stored["model"]["vocab"].items() if t not in special},
            [(plain(a), plain(b)) for a, b in merges],
            special,
        )

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The parts that stand at one end of a token while it is merged, and the rank at which each is used up."""
        if (known := self._edges[side].get(token)) is not None:
            return known
        out, part = [(token, float("inf"))], token
        while part in self.parts:
            used = self.parts[part][2]
            part = self.parts[part][side]
            out.append((part, used))
        self._edges[side][token] = out
        return out

    def may_follow(self, left: int, right: int) -> bool:
        """Whether no merge joins a part of ``left`` with a part of ``right``.

        Such a merge happens if it ranks before the merges that use its parts
        up inside their own token; of equal merges the left one goes first.
        """
        if len(self._adjacent) > 2 * REMEMBERED:
            self._adjacent.clear()
        starts = self._edge(right, 0)
        known = self._adjacent[left, right] = not any(
            (rank := self.rank.get((a, b))) is not None and rank < a_used and rank <= b_used
            for a, a_used in self._edge(left, 1)
            for b, b_used in starts
        )
        return known

    def encode_chunk(self, chunk: str) -> bytes:
        """Token ids of a text that holds whole pieces."""
        pieces = self._pieces.findall(chunk)
        if len(pieces) == 1:
            return self.encode_piece(chunk.encode())
        return b"".join(map(self._chunks.__getitem__, pieces))  # a piece is a chunk of its own

    def encode_piece(self, piece: bytes) -> bytes:
        """Token ids of one piece, as little-endian unsigned 32-bit integers."""
        out = array("I")
        if (whole := self.ids.get(piece)) is not None:
            out.append(whole)
            return out.tobytes()
        ids, adjacent, longest, starts = self.ids, self._adjacent, self.longest, self.starts
        ends, base, at = [-1], 0, 0  # ends[k]: the token that ends k bytes after base
        first = 0  # no token that begins before it can end later
        while at < len(piece):
            at += 1
            for start in range(first, at):
                token = ids.get(piece[start:at])
                if token is not None:
                    before = ends[start - base]
                    if before < 0 or (known := adjacent.get((before, token))) or known is None and self.may_follow(before, token):
                        break
            ends.append(token)
            while piece[first:at] not in starts:
                first += 1
            if at - base >= 4 * longest:
                settled = self._settled(piece[base:at], ends)
                out.extend(self._trace(ends, settled))
                ends, base = ends[settled:], base + settled
        out.extend(self._trace(ends, at - base))
        return out.tobytes()

    def _trace(self, ends: list[int], at: int) -> list[int]:
        """The tokens up to position ``at``."""
        out = []
        while at:
            out.append(ends[at])
            at -= len(self.bytes_of[ends[at]])
        return out[::-1]

    def _settled(self, rest: bytes, ends: list[int]) -> int:
        """The last position that every open position traces back to."""
        n = len(rest)
        marks = {at for at in range(max(0, n - self.lookahead), n + 1) if rest[at:] in self.starts}
        while len(marks) > 1:
            last = max(marks)
            marks.remove(last)
            marks.add(last - len(self.bytes_of[ends[last]]))
        return marks.pop()

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as little-endian unsigned 32-bit integers."""
        if self._cut and any(t in text for t in self.special):
            return b"".join(
                array("I", [self.special[part]]).tobytes() if part in self.special else self._plain(part)
                for part in self._cut.split(text)
            )
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if not text:
            return b""
        if len(self._chunks) > REMEMBERED:
            self._chunks.clear()
        # A single space before a visible character always begins a piece, so the
        # text falls apart there; other white space stays inside a chunk.
        return b"".join(map(self._chunks.__getitem__, _CHUNK.findall(text)))

    def decode(self, ids: bytes) -> str:
        """Text of token ids: bytes pass through an incremental UTF-8 state machine."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        table, numbers = self.bytes_of, array("I", ids)
        out = [
            machine.decode(b"".join(map(table.__getitem__, numbers[k : k + 65536])))
            for k in range(0, len(numbers), 65536)
        ]
        return "".join([*out, machine.decode(b"", final=True)])


_CHUNK = re.compile(r" ?\S+|\s+(?!\S)|\s+")


class _Chunks(dict):
    """Token ids of chunks met before."""

    def __init__(self, encoder: Transducer):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, chunk: str) -> bytes:
        ids = self.encoder.encode_chunk(chunk)
        if len(chunk) <= 64:
            self[chunk] = ids
        return ids


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    """One transducer per worker and vocabulary file."""
    return Transducer.from_file(path)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids and their decoded text for each document.

    ``vocabulary`` is a file every executor can read. Returns ``doc_id``,
    ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``, one row
    per input row. A null text counts as empty and has no tokens.
    """

    def step(batch):
        encoder = transducer(vocabulary)
        ids = [encoder.encode(t.decode()) for t in texts(batch)]
        return {"doc_id": batch.column("doc_id"), "ids": ids, "decoded": list(map(encoder.decode, ids))}

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), step, "doc_id long, ids binary, decoded string")
