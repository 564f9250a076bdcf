"""Helpers that the text operators share: reading documents, splitting words, hashing.

A word is a run of characters other than ASCII white space. Working on UTF-8
bytes makes that exactly ``bytes.split()``, and lower-casing A-Z exactly
``bytes.lower()``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from permway.session import ship_package

_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


#: Rows of a batch whose texts are Python objects at one time.
SLICE = 2000


def slices(batch: pa.RecordBatch, size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most ``size`` rows."""
    return (batch.slice(k, size) for k in range(0, batch.num_rows, size))


def map_batches(
    rows: DataFrame, step: Callable[[pa.RecordBatch], dict | None], schema: str, size: int = SLICE
) -> DataFrame:
    """Apply ``step`` to at most ``size`` rows of an Arrow batch at a time; it returns the columns of ``schema`` by name."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    ship_package(rows.sparkSession)
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, size)):
            if columns := step(part):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[f.name], f.type) for f in arrow], schema=arrow
                )

    return rows.mapInArrow(run, schema)


def filter_batches(rows: DataFrame, keep: Callable[[pa.RecordBatch], list[bool]]) -> DataFrame:
    """The rows, with all their columns, for which ``keep`` returns true."""
    ship_package(rows.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch)):
            yield part.filter(pa.array(keep(part), pa.bool_()))

    return rows.mapInArrow(run, rows.schema)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column; null becomes empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), ">u8").astype(np.uint64)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive words, order included."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = mix(out + hashes[k : k + n])
    return out


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    values = (values ^ (values >> np.uint64(32))) * _SPREAD
    return values ^ (values >> np.uint64(29))
