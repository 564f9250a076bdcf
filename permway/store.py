"""A folder of Parquet tables whose versions are named by commit records.

A table ``<root>/<name>/`` holds the rows that version 7 wrote in ``v000007/``
and, in ``commits/000007.json``, the folders that make up the table as of that
version. A version counts once its record is there, so a job that dies half-way
leaves the version before it in force, and no reader sees part of a write. Files
are never overwritten.

A table **dealt out by key** is split into buckets by a hash of its key columns,
one folder each. Adding or replacing rows then writes only the buckets of the
keys concerned; the new record takes all others over from the last one.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Buckets of a new table that is dealt out by key. Each should fit a few tasks.
BUCKETS = 16
#: A bucket that so many versions have added to is written anew by the next one.
MOST_PARTS = 8

_BUCKET = "_bucket"


@dataclass(frozen=True)
class Version:
    """What a commit record says: the schema, and the folders that hold the rows, by bucket."""

    number: int
    schema: dict
    folders: dict[str, list[str]]
    by: list[str] = field(default_factory=list)
    buckets: int = 0

    def paths(self, buckets: set[str] | None = None) -> list[str]:
        return [p for b, paths in self.folders.items() if buckets is None or b in buckets for p in paths]


def _like(rows: DataFrame, schema: StructType) -> DataFrame:
    """The columns of ``schema`` in its types, as hashes of equal keys differ between types."""
    return rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) for f in schema))


class TableStore:
    """Named Parquet tables below one shared folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self._written: list[tuple[str, int]] = []
        self._dropped: set[tuple[str, int]] = set()

    # -- file system helpers -------------------------------------------------
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, hpath

    def _exists(self, path: str) -> bool:
        fs, hpath = self._fs_path(path)
        return bool(fs.exists(hpath))

    def _names(self, path: str) -> list[str]:
        fs, hpath = self._fs_path(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(hpath)) if fs.exists(hpath) else []

    def _delete(self, path: str) -> None:
        fs, hpath = self._fs_path(path)
        fs.delete(hpath, True)

    # -- commit records ------------------------------------------------------
    def _versions(self, name: str) -> list[int]:
        return [int(n[:-5]) for n in self._names(f"{self.root}/{name}/commits") if n.endswith(".json") and n[0] != "."]

    def _record(self, name: str, version: int) -> Version:
        fs, path = self._fs_path(f"{self.root}/{name}/commits/{version:06d}.json")
        stream = fs.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Version(version, **json.loads(text))

    def _current(self, name: str) -> Version | None:
        versions = self._versions(name)
        return self._record(name, versions[-1]) if versions else None

    def _commit(self, name: str, version: Version) -> None:
        """Publish a version: its record is written aside, then gets its name in one step."""
        folder = f"{self.root}/{name}/commits"
        fs, final = self._fs_path(f"{folder}/{version.number:06d}.json")
        _, aside = self._fs_path(f"{folder}/.{version.number:06d}-{uuid.uuid4().hex}")
        record = {k: v for k, v in vars(version).items() if k != "number"}
        stream = fs.create(aside, False)
        try:
            stream.write(bytearray(json.dumps(record).encode()))
        finally:
            stream.close()
        if fs.exists(final) or not fs.rename(aside, final):
            raise RuntimeError(f"another writer has just written version {version.number} of {name}")

    def _next_number(self, name: str) -> int:
        """A number that no version has, not even one that was never finished."""
        begun = [int(n[1:]) for n in self._names(f"{self.root}/{name}") if n[0] == "v" and n[1:].isdigit()]
        return max([0, *begun, *self._versions(name)]) + 1

    def _write(self, name: str, rows: DataFrame, last: Version | None, by: Sequence[str] = (), buckets: int = 0,
               replaced: set[str] | None = None) -> DataFrame:
        """Write ``rows`` and commit them with what stays of ``last``: all buckets but the ``replaced`` ones."""
        number = self._next_number(name)
        folder = f"v{number:06d}"
        path = f"{self.root}/{name}/{folder}"
        self._written.append((name, number))
        if by:
            # Rows of a bucket go to one task, or to several if they are many.
            dealt = rows.withColumn(_BUCKET, self._bucket(by, buckets)).hint("rebalance", _BUCKET)
            dealt.write.partitionBy(_BUCKET).parquet(path)
            new = {n.split("=")[1]: f"{folder}/{n}" for n in self._names(path) if n.startswith(f"{_BUCKET}=")}
        else:
            rows.write.parquet(path)
            new = {"all": folder}
        folders = {b: list(paths) for b, paths in last.folders.items() if b not in (replaced or ())} if last else {}
        for bucket, part in new.items():
            folders.setdefault(bucket, []).append(part)
        version = Version(number, json.loads(rows.schema.json()), folders, list(by), buckets)
        self._commit(name, version)
        return self._open(name, version)

    def _open(self, name: str, version: Version, buckets: set[str] | None = None) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        paths = [f"{self.root}/{name}/{p}" for p in version.paths(buckets)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    @staticmethod
    def _bucket(by: Sequence[str], buckets: int) -> Column:
        return F.pmod(F.xxhash64(*by), F.lit(buckets)).cast("int")

    def _buckets_of(self, rows: DataFrame, version: Version) -> set[str]:
        keys = _like(rows, StructType([f for f in StructType.fromJson(version.schema) if f.name in version.by]))
        found = keys.select(self._bucket(version.by, version.buckets).alias("b")).distinct().collect()
        return {str(r.b) for r in found}

    # -- table API -----------------------------------------------------------
    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def read(self, name: str) -> DataFrame | None:
        """The current version of a table, or None if it was never written."""
        version = self._current(name)
        return self._open(name, version) if version else None

    def read_near(self, name: str, keys: DataFrame) -> DataFrame | None:
        """Rows of the buckets that ``keys`` fall into: all rows with these keys, and others.

        ``keys`` has the columns that the table is dealt out by. A table that isn't is read whole.
        """
        version = self._current(name)
        if version is None or not version.by:
            return self.read(name)
        return self._open(name, version, self._buckets_of(keys, version))

    def write(self, name: str, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Write ``df`` as the next version, dealt out by the columns ``by`` if given, and return it read back."""
        return self._write(name, df, None, by, self.buckets if by else 0)

    def n_written(self) -> int:
        """How many versions this store has written so far."""
        return len(self._written)

    def drop_replaced(self, since: int) -> None:
        """Delete what this store wrote after its first ``since`` versions and has replaced twice.

        The version before the current one stays, for readers that have just opened it.
        """
        written = [w for w in self._written[since:] if w not in self._dropped]
        for name in dict(written):
            kept = self._versions(name)[-2:]
            needed = {p for v in kept for p in self._record(name, v).paths()}
            for number in (v for n, v in written if n == name and v not in kept):
                # The record goes first, so that no version is left without its rows.
                self._delete(f"{self.root}/{name}/commits/{number:06d}.json")
                folder = f"v{number:06d}"
                buckets = [n for n in self._names(f"{self.root}/{name}/{folder}") if n.startswith(f"{_BUCKET}=")]
                parts = {f"{folder}/{b}" for b in buckets} or {folder}
                for part in parts - needed:
                    self._delete(f"{self.root}/{name}/{part}")
                if not parts & needed:
                    self._dropped.add((name, number))

    def append_new(self, name: str, df: DataFrame, keys: Sequence[str], by: Sequence[str] | None = None) -> DataFrame:
        """Insert-if-absent: add the rows of ``df`` whose key is not yet stored.

        Stored rows always win, so loading the same input twice changes nothing.
        A new table is dealt out by ``by``, some or all of the keys. Later calls
        read and write only the buckets that ``df`` falls into.
        """
        last = self._current(name)
        if last is None:
            return self.write(name, df, keys if by is None else by)
        if not last.by:
            last = self._dealt_out(name, keys if by is None else by)
        touched = self._buckets_of(df, last)
        fresh = df.join(self._open(name, last, touched).select(*keys), list(keys), "left_anti")
        crowded = {b for b in touched if len(last.folders.get(b, ())) >= MOST_PARTS}
        rows = self._open(name, last, crowded).unionByName(_like(fresh, StructType.fromJson(last.schema)))
        return self._write(name, rows, last, last.by, last.buckets, crowded)

    def replace_keys(self, name: str, rows: DataFrame, keys: Sequence[str], changed: DataFrame) -> DataFrame:
        """Replace every stored row whose key is in ``changed`` by ``rows``.

        Keys come from the change set, so a key that now yields no rows loses
        its old ones. Only the buckets of these keys are written.
        """
        last = self._current(name)
        if last is None:
            return self.write(name, rows, keys)
        if list(keys) != last.by:
            last = self._dealt_out(name, keys)
        changed = changed.select(*keys).distinct()
        touched = self._buckets_of(changed, last)
        kept = self._open(name, last, touched).join(changed, list(keys), "left_anti")
        return self._write(name, kept.unionByName(_like(rows, kept.schema)), last, last.by, last.buckets, touched)

    def _dealt_out(self, name: str, by: Sequence[str]) -> Version:
        """Deal a table out by other columns than before, once."""
        self.write(name, self.read(name), by)
        return self._current(name)

    def checkpoint(self, name: str, df: DataFrame) -> DataFrame:
        """Materialise an intermediate result, cutting its lineage."""
        return self.write(name, df)

    def mark(self, name: str) -> None:
        """Record a marker file (e.g. a finished streaming batch)."""
        self.spark.createDataFrame([(1,)], "done int").write.mode("overwrite").parquet(
            f"{self.root}/_marks/{name}"
        )

    def has_mark(self, name: str) -> bool:
        return self._exists(f"{self.root}/_marks/{name}/_SUCCESS")


def row_count_summary(store: TableStore, names: Sequence[str]) -> DataFrame:
    """One row per stored table with its row count, for build reports."""
    spark = store.spark
    parts = []
    for name in names:
        df = store.read(name)
        if df is not None:
            parts.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows"))
    if not parts:
        return spark.createDataFrame([], "table_name string, n_rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
