"""Harmonic packing of tokenised documents into training sequences.

A sequence holds ``capacity`` tokens, a power of two. Harmonic packing sorts
lengths into classes by how many of them fit into one sequence, and fills each
sequence with that fixed number of pieces of one class. Documents may be cut, so
each is cut into pieces of ``capacity`` tokens and then powers of two: every
piece has exactly the largest length of its class and full sequences need no
padding.

Workers fill their sequences independently, without a shuffle. At the end of a
worker's rows an unfinished sequence is split into shorter ones whose lengths
are powers of two as well. A worker keeps fewer than ``2 * capacity`` pieces.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from permway.llm.bpe import PIECES, Transducer, special_pattern
from permway.llm.text import slices, texts
from permway.session import ship_package

CAPACITY = 2048
END_ID = 1

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


class _Encoder(Transducer):
    """The same vocabulary, with texts encoded by tiktoken, which needs no tables and no memory of earlier words."""

    def __init__(self, vocabulary, merges, special):
        self.special = special
        self._cut = special_pattern(special)
        self._library = tiktoken.Encoding("packing", pat_str=PIECES, mergeable_ranks=vocabulary, special_tokens={})

    def _plain(self, text: str) -> bytes:
        return array("I", self._library.encode_ordinary(text)).tobytes()


@lru_cache(maxsize=2)
def _encoder(path: str) -> _Encoder:
    return _Encoder.from_file(path)


def cut_lengths(n_tokens: int, capacity: int) -> list[int]:
    """Piece lengths of a document: whole sequences, then falling powers of two."""
    rest = n_tokens % capacity
    return [capacity] * (n_tokens // capacity) + [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]


class Bins:
    """The open sequences of one worker, one for each length class."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity = capacity
        self.next_id = first_id
        self.open: dict[int, list[tuple]] = {}

    def add(self, piece: tuple, length: int) -> list[tuple]:
        """Put a piece into its class; the rows of the sequence that it fills, if it does."""
        waiting = self.open.setdefault(length, [])
        waiting.append(piece)
        if len(waiting) * length < self.capacity:
            return []
        return self._close(self.open.pop(length), length)

    def _close(self, pieces: list[tuple], length: int) -> list[tuple]:
        self.next_id += 1
        return [(*p, self.next_id - 1, k * length) for k, p in enumerate(pieces)]

    def finish(self) -> list[tuple]:
        """The rows of the unfinished sequences, split so that each length is a power of two."""
        rows = []
        for length, waiting in self.open.items():
            for count in cut_lengths(len(waiting), self.capacity):
                rows += self._close(waiting[:count], length)
                waiting = waiting[count:]
        self.open = {}
        return rows


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """One row per piece: which tokens of which document lie where in which sequence.

    Each document's tokens are followed by ``end_id``, so an empty or null text
    has one token. ``start`` counts the document's tokens before the piece,
    ``offset`` those of its sequence. ``ids_crc32`` covers the piece's ids as
    little-endian unsigned 32-bit integers. Repeated rows are packed each.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    ship_package(docs.sparkSession)
    arrow = to_arrow_schema(StructType.fromDDL(SCHEMA))
    end = array("I", [end_id]).tobytes()

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(arrow)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        bins = Bins(capacity, TaskContext.get().partitionId() << 40)
        for batch in (part for whole in batches for part in slices(whole)):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
                ids, start = encoder.encode(text.decode()) + end, 0
                for length in cut_lengths(len(ids) // 4, capacity):
                    crc = zlib.crc32(ids[4 * start : 4 * (start + length)])
                    rows += bins.add((doc_id, start, length, crc, len(ids) // 4), length)
                    start += length
            yield as_batch(rows)
        yield as_batch(bins.finish())

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
