"""Similarity join on word n-grams: all links above a Jaccard similarity, by signature trees.

Each document is the set of its word n-grams. The join has three steps:

1. **Blocks.** Two linked sets differ in at most ``d`` n-grams. If the hash range
   is cut into more than ``d`` parts, at least one part is the same in both sets.
   Each set therefore gives one key per part, and sets that share no key can't be
   linked. This finds every link; nothing is estimated. Sets connected by shared
   keys form a block. In a large collection, passages that texts have in common
   join many of them into one block, though few are similar. Such a block is split:
   sets that share a key stay together only if short sketches of them allow a link.
2. **Trees.** Within a block, the leaves of a signature tree hold a bitmap of
   their n-grams and their size; inner nodes hold the OR of the bitmaps below
   and the range of sizes. Pairs of nodes are followed down from the root and
   dropped as soon as even their largest possible overlap is too small, or when
   all below them are known to be connected already. What is left is compared
   exactly. Large blocks are dealt out as pairs of chunks of bounded size.
3. **Components** of the links found, by repeated joins.

Equal sets are merged first, so copies cost nothing in steps 2 and 3.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permway.llm.text import hash_windows, hash_words, map_batches, mix, slices, texts
from permway.operators.components import connected_components
from permway.session import new_work_root, ship_package

#: Sizes are sorted into classes; each is so many times as wide as the one before.
CLASS_RATIO = 1.5
#: Children of a tree node, and most n-grams in one chunk of a block.
FANOUT = 16
CHUNK = 3_000_000
#: Texts handled at one time where each gives hundreds of keys.
KEYED = 250
#: Sets with one key that a task compares by their sketches; more of them stay together.
COMPARED = 20_000
#: An n-gram is common if so many of the sampled documents have it; at most so many are noted.
COMMON_SAMPLE = 10_000
COMMON_IN = 5
MOST_COMMON = 100_000


def shingles(text: bytes, width: int) -> np.ndarray:
    """Sorted hashes of a text's distinct word n-grams; a shorter text is one n-gram, an empty one has none."""
    words = text.lower().split()
    return np.unique(hash_windows(hash_words(words), min(width, len(words)))) if words else np.empty(0, np.uint64)


@dataclass(frozen=True)
class Threshold:
    """A least similarity ``part / whole`` with exact arithmetic."""

    part: int
    whole: int

    def links(self, a: int, b: int, common: int) -> bool:
        return self.whole * common >= self.part * (a + b - common)

    @cached_property
    def classes(self) -> list[tuple[int, int, int]]:
        """Least size, number of parts and spare parts of each size class, up to 10 ** 9 n-grams."""
        out, low = [], 1
        while low < 10**9:
            high = max(low + 1, int(low * CLASS_RATIO))
            differ = (self.whole - self.part) * 2 * (high - 1) // (self.whole + self.part)
            # Empty parts say nothing, so there are spare parts for as many as a small set is likely to have.
            mean = low * self.part / self.whole
            likely = lambda spare: (parts := differ + 1 + spare) * math.exp(-mean / parts)
            spare = next((k for k in range(0, differ + 2, 1 + differ // 50) if 1.3 * likely(k) <= k + 0.02), 0)
            out.append((low, differ + 1 + spare, spare))
            low = high
        return out

    def keys(self, grams: np.ndarray, common: np.ndarray = np.empty(0, np.uint64)) -> np.ndarray:
        """The block keys of a set; linked sets that aren't equal have one in common.

        ``common`` n-grams (sorted), such as those of passages that many texts quote, are
        left out of the keys: without them two sets differ no more than before.
        If too little is left of a set, it gives the keys of all its n-grams too.
        """
        n, out = len(grams), [np.empty(0, np.uint64)]
        rare = grams
        if len(common):  # sorted, so a search per n-gram beats np.isin, which would sort the whole list for each text
            rare = grams[common[np.minimum(np.searchsorted(common, grams), len(common) - 1)] != grams]
        for k, (low, parts, spare) in enumerate(self.classes):
            if low > n * self.whole // self.part:
                break
            if parts == 1 or self.classes[k + 1][0] <= n:
                continue  # another class, or one where only equal sets are linked
            found, filled = _part_keys(rare, parts, 2 * k)
            enough = parts - filled.sum() <= spare
            out.append(found[filled])
            if not enough:
                found, filled = _part_keys(grams, parts, 2 * k + 1)
                # With more empty parts than spare ones, the equal part may be an empty one.
                out.append(found[filled] if parts - filled.sum() <= spare else found)
        return np.concatenate(out)


def _part_keys(grams: np.ndarray, parts: int, kind: int) -> tuple[np.ndarray, np.ndarray]:
    """A key for what a set has in each part of the hash range, and which parts aren't empty."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(grams))])
    edges = np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts)
    ends = np.concatenate([[0], np.searchsorted(grams, edges), [len(grams)]])
    names = mix(np.arange(parts, dtype=np.uint64) + np.uint64((kind + 1) << 40))
    return mix((sums[ends[1:]] - sums[ends[:-1]]) ^ names), ends[1:] > ends[:-1]


def common_shingles(docs: DataFrame, width: int, sample: int = COMMON_SAMPLE) -> np.ndarray:
    """Word n-grams of several differing texts among ``sample`` documents, at most ``MOST_COMMON``.

    They only make blocks smaller; any list gives the same links.
    """
    ids = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def step(batch):
        return {"gram": _signed(np.concatenate([np.empty(0, np.uint64), *(shingles(t, width) for t in set(texts(batch)))]))}

    found = (
        map_batches(docs.join(F.broadcast(ids), "doc_id").select("text"), step, "gram long")
        .groupBy("gram").count().where(F.col("count") >= COMMON_IN).orderBy(F.desc("count"), "gram").limit(MOST_COMMON)
    )
    return np.sort(found.toPandas()["gram"].to_numpy(np.int64).view(np.uint64))


class SignatureTree:
    """Sets in a tree of OR-combined bitmaps and size ranges, and the components that links make of them."""

    def __init__(self, sets: list[np.ndarray], threshold: Threshold):
        # Similar sets have a similar size and often the same least hash: they come to lie side by side.
        self.order = sorted(range(len(sets)), key=lambda k: (len(sets[k]).bit_length(), sets[k][0], len(sets[k])))
        self.sets = [sets[k] for k in self.order]
        self.threshold = threshold
        self.component = np.arange(len(sets))
        size = np.array([len(s) for s in self.sets])
        # One very long text among many short ones must not widen all bitmaps: they take no more room than the sets.
        width = 1 << max(8, min(int(size.max()).bit_length(), int(64 * size.mean()).bit_length() - 1))
        maps, row = np.empty((len(sets), width // 64), np.uint64), np.zeros(width, bool)
        for k, s in enumerate(self.sets):
            at = (s % np.uint64(width)).astype(np.int64)
            row[at] = True
            maps[k] = np.packbits(row).view(np.uint64)
            row[at] = False
        # More n-grams than bits: so many can be shared beyond the shared bits.
        self.levels = [(maps, size, size, size - np.bitwise_count(maps).sum(1, dtype=np.int64))]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, extra = self.levels[-1]
            at = np.arange(0, len(maps), FANOUT)
            self.levels.append((
                np.bitwise_or.reduceat(maps, at), np.minimum.reduceat(low, at),
                np.maximum.reduceat(high, at), np.maximum.reduceat(extra, at),
            ))

    def _possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Which pairs of nodes may hold a link, by their largest possible overlap."""
        maps, low, high, extra = self.levels[level]
        shared = np.bitwise_count(maps[a] & maps[b]).sum(1, dtype=np.int64)
        overlap = np.minimum(np.minimum(high[a], high[b]), shared + np.minimum(extra[a], extra[b]))
        t = self.threshold
        return (t.whole + t.part) * overlap >= t.part * (low[a] + low[b])

    def join(self) -> np.ndarray:
        """The component of each set, as the place of one of its sets."""
        pairs = [(len(self.levels) - 1, 0, 0)]
        while pairs:
            level, a, b = pairs.pop()
            if level == 0:
                self._compare(a, b)
                continue
            span = FANOUT**level
            left, right = self.component[a * span : (a + 1) * span], self.component[b * span : (b + 1) * span]
            if left[0] == right[0] and (left == left[0]).all() and (right == left[0]).all():
                continue
            below = len(self.levels[level - 1][0])
            i, j = np.meshgrid(np.arange(a * FANOUT, min(below, (a + 1) * FANOUT)), np.arange(b * FANOUT, min(below, (b + 1) * FANOUT)), indexing="ij")
            i, j = i[i <= j], j[i <= j]
            if level == 1:
                i, j = i[i < j], j[i < j]
            keep = self._possible(level - 1, i, j)
            i, j = i[keep], j[keep]
            # The last ones are taken first: nodes paired with themselves connect most sets.
            order = np.argsort(j - i, kind="stable")[::-1]
            pairs += zip([level - 1] * len(order), i[order].tolist(), j[order].tolist())
        out = np.empty(len(self.order), np.int64)
        out[self.order] = np.array(self.order)[self.component]
        return out

    def _compare(self, a: int, b: int) -> None:
        one, other = self.component[a], self.component[b]
        if one == other:
            return
        x, y = self.sets[a], self.sets[b]
        at = np.minimum(np.searchsorted(y, x), len(y) - 1)
        if self.threshold.links(len(x), len(y), int((y[at] == x).sum())):
            self.component[self.component == max(one, other)] = min(one, other)


def sketch(grams: np.ndarray) -> bytes:
    """Parities of the numbers of n-grams that fall on each bit; there are about as many bits as n-grams.

    Two sets differ in at least as many n-grams as their sketches do in bits.
    """
    width = 1 << max(6, int(len(grams) - 1).bit_length())
    odd = np.bincount((grams % np.uint64(width)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def _folded(bits: bytes, width: int) -> np.ndarray:
    """A sketch of ``width`` words of 64 bits made from one as wide or wider."""
    return np.bitwise_xor.reduce(np.frombuffer(bits, np.uint64).reshape(-1, width), axis=0)


def possible_links(sketches: list[bytes], sizes: np.ndarray, threshold: Threshold) -> np.ndarray:
    """For each set the place of one that possible links connect it with, the same for all that are connected."""
    part, whole = threshold.part, threshold.whole
    group = np.full(len(sizes), -1)
    order = np.argsort(sizes, kind="stable")
    ordered, widths = sizes[order], np.array([len(s) // 8 for s in sketches])[order]
    # Sets of one sketch width lie side by side; each width also has the sketches of larger sets, folded.
    tables = {}
    for width in np.unique(widths).tolist():
        low = int(np.searchsorted(widths, width))
        high = int(np.searchsorted(ordered, ordered[widths == width][-1] * whole // part, "right"))
        tables[width] = low, np.stack([_folded(sketches[k], width) for k in order[low:high]])
    left = np.ones(len(order), bool)
    for first in range(len(order)):
        if not left[first]:
            continue
        left[first], waiting = False, [first]
        while waiting:
            k = waiting.pop()
            group[order[k]] = order[first]
            low, high = np.searchsorted(ordered, [-(-ordered[k] * part // whole), ordered[k] * whole // part + 1])
            near = low + np.flatnonzero(left[low:high])
            for width in np.unique(np.minimum(widths[near], widths[k])).tolist():
                start, table = tables[width]
                at = near[np.minimum(widths[near], widths[k]) == width]
                differ = np.bitwise_count(table[at - start] ^ table[k - start]).sum(1, dtype=np.int64)
                at = at[(whole + part) * differ <= (whole - part) * (ordered[at] + ordered[k])]
                left[at] = False
                waiting += at.tolist()
    return group


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _table(schema: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.values())], list(schema))


def similar_documents(docs: DataFrame, width: int = 5, similarity: tuple[int, int] = (8, 10)) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of each document, one row per input row.

    Documents are linked if the distinct word n-grams of ``width`` words that
    they share are at least ``similarity`` (a fraction) of those of both.
    ``component_id`` is the smallest ``doc_id`` that links lead to, its own
    included. Empty and null texts have no n-grams and no links. Rows without a
    ``doc_id`` can link others; if no id is within reach they have none.
    """
    spark, threshold = docs.sparkSession, Threshold(*similarity)
    ship_package(spark)
    folder = new_work_root(spark, "similar")
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def sizes(batch):
        found = [shingles(t, width) for t in texts(batch)]
        names = np.array([np.bitwise_xor.reduce(mix(s)) + np.uint64(len(s)) if len(s) else 0 for s in found], np.uint64)
        return {"doc_id": batch.column("doc_id"), "n_shingles": [len(s) for s in found], "node": _signed(names)}

    map_batches(docs, sizes, "doc_id long, n_shingles long, node long").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    common = common_shingles(docs, width)
    key_schema = {"key": pa.int64(), "node": pa.int64()}

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # each set once per task
        for batch in (part for batch in batches for part in slices(batch, KEYED)):
            out, names = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
            for text in texts(batch):
                grams = shingles(text, width)
                if not len(grams) or (name := int(np.bitwise_xor.reduce(mix(grams)) + np.uint64(len(grams)))) in done:
                    continue
                if len(done) > 1_000_000:
                    done.clear()
                done.add(name)
                out.append(threshold.keys(grams, common))
                names.append(np.full(len(out[-1]), name, np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(_signed(np.concatenate(c))) for c in (out, names)], list(key_schema))

    def edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first = None, None
        for batch in batches:
            k, n = (batch.column(c).to_numpy() for c in key_schema)
            if not len(k):
                continue
            new = np.concatenate([[k[0] != key], k[1:] != k[:-1]])
            at = np.maximum.accumulate(np.where(new, np.arange(len(k)), -1))
            firsts = np.where(at >= 0, n[at], first if first is not None else 0)
            key, first = k[-1], firsts[-1]
            more = firsts != n
            yield pa.RecordBatch.from_arrays([pa.array(c[more]) for c in (k, firsts, n)], ["key", "src", "dst"])

    (
        docs.mapInArrow(keys, "key long, node long")
        .repartition("key").sortWithinPartitions("key", "node").mapInArrow(edges, "key long, src long, dst long")
        .write.parquet(f"{folder}/shared")
    )
    shared = spark.read.parquet(f"{folder}/shared")
    blocks = connected_components(shared.select("src", "dst"))
    blocks = _split_blocks(docs, sets, shared, blocks, width, threshold, f"{folder}/blocks")
    # One document stands for all with its set.
    members = (
        sets.where("n_shingles > 0 and doc_id is not null")
        .groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n"))
        .join(blocks, "node")
    )
    chunks = members.groupBy("component").agg(F.ceil(F.sum("n") / CHUNK).cast("int").alias("chunks"))
    here = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    dealt = (
        members.join(chunks, "component")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        .select("doc_id", "node", "component", F.least(here, "other").alias("low"), F.greatest(here, "other").alias("high"))
    )
    link_schema = {"src": pa.int64(), "dst": pa.int64()}

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for whole in batches for batch in slices(whole, KEYED)
            for row in zip(*(batch.column(c).to_pylist() for c in ("component", "low", "high", "node")), texts(batch))
        )
        out: list[tuple] = []
        for _, group in groupby(rows, key=lambda r: r[:3]):
            names, found = [], []
            for *_, node, text in group:
                names.append(node)
                found.append(shingles(text, width))
            if len(names) > 1:
                out += [(names[k], names[c]) for k, c in enumerate(SignatureTree(found, threshold).join()) if k != c]
            if len(out) > 50_000:
                yield _table(link_schema, out)
                out = []
        yield _table(link_schema, out)

    found = (
        docs.join(dealt, "doc_id").select("component", "low", "high", "node", "text")
        .repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "node")
        .mapInArrow(links, "src long, dst long")
    )
    linked = connected_components(found)
    smallest = sets.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least"))
    smallest = smallest.join(linked, "node", "left").select("node", "least", F.coalesce("component", "node").alias("component"))
    ids = smallest.join(smallest.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("node", "component_id")
    return sets.join(ids, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def _split_blocks(
    docs: DataFrame, sets: DataFrame, shared: DataFrame, blocks: DataFrame, width: int, threshold: Threshold, folder: str
) -> DataFrame:
    """``blocks`` with those of more than one chunk split where no link is possible.

    ``shared`` names, for each key of several sets, the first one (``src``) and each other one (``dst``).
    """
    spark = docs.sparkSession
    one = sets.where("n_shingles > 0 and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n"))
    large = one.join(blocks, "node").groupBy("component").agg(F.sum("n").alias("n")).where(F.col("n") > CHUNK)
    blocks.join(large.select("component", F.lit(True).alias("large")), "component", "left").write.parquet(f"{folder}/known")
    known = spark.read.parquet(f"{folder}/known")
    inside = known.where("large").select("node")
    if inside.isEmpty():
        return blocks

    def sketched(batch):
        return {"node": batch.column("node"), "sketch": [sketch(shingles(t, width)) for t in texts(batch)]}

    picked = docs.join(one.join(inside, "node").select("doc_id", "node", "n"), "doc_id").dropDuplicates(["node"])
    map_batches(picked.select("node", "text"), sketched, "node long, sketch binary", KEYED).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches").join(one.select("node", "n"), "node")

    # Many keys are shared by the same sets: these are compared once.
    pairs = shared.join(inside.withColumnRenamed("node", "src"), "src", "left_semi")
    groups = pairs.groupBy("key").agg(
        F.min("src").alias("src"), F.count("*").alias("others"), F.sum(F.xxhash64("dst").cast("decimal(38,0)")).alias("names"))
    chosen = groups.groupBy("src", "others", "names").agg(F.min("key").alias("key")).select("key", "others")
    pairs = pairs.join(chosen, "key")
    members = pairs.where(F.col("others") < COMPARED).select("key", F.explode(F.array("src", "dst")).alias("node")).distinct()

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("key", "node", "n", "sketch"))))
        out: list[tuple] = []
        for _, group in groupby(rows, key=lambda r: r[0]):
            _, names, sizes, bits = zip(*group)
            out += [(names[c], names[k]) for k, c in enumerate(possible_links(bits, np.array(sizes), threshold)) if k != c]
            if len(out) > 50_000:
                yield _table({"src": pa.int64(), "dst": pa.int64()}, out)
                out = []
        yield _table({"src": pa.int64(), "dst": pa.int64()}, out)

    possible = members.join(sketches, "node").select("key", "node", "n", "sketch").repartition("key").sortWithinPartitions(
        "key", "node").mapInArrow(compare, "src long, dst long")
    kept = connected_components(possible.union(pairs.where(F.col("others") >= COMPARED).select("src", "dst")))
    return known.where("large is null").select("node", "component").union(kept.select("node", "component"))


def keep_one_of_each(docs: DataFrame, width: int = 5, similarity: tuple[int, int] = (8, 10)) -> DataFrame:
    """The documents, with all their columns, less those similar to one that stays.

    Of each component the document with the smallest ``doc_id`` stays; of rows
    with one ``doc_id`` one stays. Rows without a ``doc_id`` all stay.
    """
    found = similar_documents(docs, width, similarity)
    stay = found.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(stay, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))
