"""Ordered operations over long per-route sequences, split into chunks.

Route analyses run over vertex rows ordered by index within a route. A plain
window partitioned by route puts a whole route in one task, and one route may
hold a large share of all rows. These helpers split every route into chunks
of consecutive positions:

* neighbour and trailing-frame windows copy the few rows a chunk needs from
  its neighbours (a halo) and run partitioned by ``(route, chunk)``;
* running sums add up chunk totals first (a small table, one row per chunk)
  and then run within chunks.

Results equal those of the unsplit window, for any chunk size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 15

_CHUNK = "_seq_chunk"
_HOME = "_seq_home"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    values: dict[str, Column],
    chunk_of: Column,
    inclusive: bool = True,
) -> DataFrame:
    """Add, for each ``out: value``, the sum of ``value`` over rows up to this one (or before
    it) in ``order``, all in one pass.

    ``chunk_of`` must be non-decreasing in ``order`` within ``keys`` (for
    example ``floor(idx / size)``). NULL values add nothing.
    """
    names = list(values)
    tmp = {f"_seq_v{i}": F.coalesce(values[n], F.lit(0)) for i, n in enumerate(names)}
    keyed = df.withColumn(_CHUNK, chunk_of).withColumns(tmp)
    totals = keyed.groupBy(*keys, _CHUNK).agg(*[F.sum(t).alias(f"{t}_total") for t in tmp])
    before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, _CHUNK, *[
        F.coalesce(F.sum(f"{t}_total").over(before), F.lit(0)).alias(f"{t}_off") for t in tmp])
    joined = keyed.join(offsets, [*keys, _CHUNK])
    end = 0 if inclusive else -1
    within = Window.partitionBy(*keys, _CHUNK).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, end)
    out = joined.withColumns({
        n: F.col(f"{t}_off") + F.coalesce(F.sum(t).over(within), F.lit(0)) for n, t in zip(names, tmp)
    })
    return out.drop(_CHUNK, *tmp, *[f"{t}_off" for t in tmp])


def running_minimum(
    df: DataFrame, keys: Sequence[str], pos: str, value: Column, out: str, chunk: int = DEFAULT_CHUNK, backwards: bool = False
) -> DataFrame:
    """Add ``out`` = the smallest non-NULL ``value`` of this row and all rows before it in ``pos`` order
    (after it if ``backwards``)."""
    keyed = df.withColumns({_CHUNK: F.floor(F.col(pos) / chunk), "_seq_v": value})
    by = lambda column: F.col(column).desc() if backwards else F.col(column).asc()
    before = Window.partitionBy(*keys).orderBy(by(_CHUNK)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy(*keys, _CHUNK).agg(F.min("_seq_v").alias("_seq_m")).select(
        *keys, _CHUNK, F.min("_seq_m").over(before).alias("_seq_off"))
    within = Window.partitionBy(*keys, _CHUNK).orderBy(by(pos)).rowsBetween(Window.unboundedPreceding, 0)
    return keyed.join(offsets, [*keys, _CHUNK]).withColumn(
        out, F.least("_seq_off", F.min("_seq_v").over(within))).drop(_CHUNK, "_seq_v", "_seq_off")


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    value: Column,
    out: str,
    chunk_of: Column,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows up to this one (or before it) in ``order``."""
    return running_sums(df, keys, order, {out: value}, chunk_of, inclusive)


def ordinal(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    out: str,
    chunk_of: Column,
) -> DataFrame:
    """Add a dense 0-based position ``out`` in ``order`` within ``keys`` (order must be unique)."""
    return running_sum(df, keys, order, F.lit(1).cast("long"), out, chunk_of, inclusive=False)


def with_halo(
    df: DataFrame, keys: Sequence[str], pos: str, before: int, after: int, chunk: int = DEFAULT_CHUNK
) -> tuple[DataFrame, list[str]]:
    """Rows of ``df`` split into chunks of ``chunk`` positions, each chunk with copies of the
    ``before`` rows preceding it and the ``after`` rows following it.

    ``pos`` must be a dense 0-based position. Returns the frame and the window
    partition columns; keep only rows where ``_seq_home`` is true after the
    window functions have run.
    """
    p = F.col(pos)
    c = F.floor(p / chunk)
    r = F.pmod(p, chunk)
    home = df.withColumns({_CHUNK: c, _HOME: F.lit(True)})
    parts = [home]
    # A row is copied to every later chunk whose start lies at most `before`
    # positions after it, and to every earlier chunk whose end lies at most
    # `after` positions before it.
    for k in range(1, -(-before // chunk) + 1):
        parts.append(df.filter(r >= k * chunk - before).withColumns({_CHUNK: c + k, _HOME: F.lit(False)}))
    for k in range(1, -(-after // chunk) + 1):
        parts.append(df.filter(r < after - (k - 1) * chunk).withColumns({_CHUNK: c - k, _HOME: F.lit(False)}))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out, [*keys, _CHUNK]


def finish_halo(df: DataFrame) -> DataFrame:
    return df.filter(F.col(_HOME)).drop(_HOME, _CHUNK)


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    columns: Sequence[str],
    prev: int = 1,
    nxt: int = 1,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``prev_<col>`` and ``next_<col>`` (the row at ``pos`` - 1 and + 1) for each column.

    NULL at the first and last position of a key.
    """
    framed, part = with_halo(df, keys, pos, prev, nxt, chunk)
    w = Window.partitionBy(*part).orderBy(pos)
    add = {}
    for c in columns:
        if prev:
            add[f"prev_{c}"] = F.lag(c, 1).over(w)
        if nxt:
            add[f"next_{c}"] = F.lead(c, 1).over(w)
    return finish_halo(framed.withColumns(add))


def trailing_mean(
    df: DataFrame,
    keys: Sequence[str],
    pos: str,
    value: str,
    preceding: int,
    out: str,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``out`` = mean of the non-NULL ``value`` over this row and the ``preceding`` rows
    before it in ``pos`` order (NULL when all are NULL)."""
    framed, part = with_halo(df, keys, pos, preceding, 0, chunk)
    w = Window.partitionBy(*part).orderBy(pos).rowsBetween(-preceding, 0)
    return finish_halo(framed.withColumn(out, F.avg(value).over(w)))


def chunk_by(idx: str, chunk: int = DEFAULT_CHUNK) -> Column:
    """The chunk of an index column, for :func:`running_sum` and :func:`ordinal`."""
    return F.floor(F.col(idx) / chunk)


#: Positions of one block, blocks of the next level, and so on.
_FAN = 16
_LEVELS = 6


def _between(first: Column, end: Column) -> Column:
    return F.when(first < end, F.sequence(first, end - 1)).otherwise(F.array().cast("array<bigint>"))


def _covering_blocks(start: Column, end: Column) -> Column:
    """The fewest aligned blocks that make up the positions ``start`` to ``end``, both included.

    A block of level ``k`` holds ``_FAN ** k`` positions. A range has at most two
    parts on each level below the top: what stands out at either end.
    """
    bound = lambda k: (F.ceil(start / _FAN**k), F.floor((end + 1) / _FAN**k))
    on_level = lambda k: lambda b: F.struct(F.lit(k).alias("level"), b.alias("block"))
    parts = []
    for k in range(_LEVELS):
        low, high = bound(k)
        inner_low, inner_high = bound(k + 1)
        split = (inner_low < inner_high) & F.lit(k + 1 < _LEVELS)
        ends = F.concat(_between(low, inner_low * _FAN), _between(inner_high * _FAN, high))
        blocks = F.when(split, ends).otherwise(_between(low, high))
        parts.append(F.transform(blocks, on_level(k)))
    return F.concat(*parts)


def range_minimum(
    ranges: DataFrame, rows: DataFrame, keys: Sequence[str], span: tuple[str, str], pos: str, value: str, out: str
) -> DataFrame:
    """Add ``out`` to each of ``ranges``: the smallest ``value`` of ``rows`` from position ``span[0]`` to ``span[1]``.

    Both ends are included, NULL values don't count, and ranges without a value
    are left out. Ranges may overlap. They meet the minima of blocks of
    positions, a number that grows with the logarithm of their length, never
    their single rows.
    """
    levels = F.array(*(F.struct(F.lit(k).alias("level"), F.floor(F.col(pos) / _FAN**k).alias("block")) for k in range(_LEVELS)))
    blocks = rows.filter(F.col(value).isNotNull()).select(*keys, value, F.explode(levels).alias(_CHUNK)).groupBy(
        *keys, _CHUNK).agg(F.min(value).alias(out))
    # explode() would add filters that work the blocks out again; explode_outer() does not.
    pieces = ranges.withColumn(_CHUNK, F.explode_outer(_covering_blocks(F.col(span[0]), F.col(span[1]))))
    return pieces.join(blocks, [*keys, _CHUNK]).groupBy(*ranges.columns).agg(F.min(out).alias(out))
