"""Numbering rows in a given order, without one task that sees them all.

Rows are dealt out to ranges of the order and sorted there. A range starts where
all ranges before it end, and their sizes are one number each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ``monotonically_increasing_id`` holds the partition above these bits and the row within it below.
_ROW_BITS = 33

Materialize = Callable[[str, DataFrame], DataFrame]


def checkpointed(_name: str, rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the session's checkpoint folder."""
    return rows.checkpoint(eager=True)


def _with_start(stored: DataFrame, size: Column, first: int) -> DataFrame:
    """Add ``_part``, the range of each row, and ``_start``, ``first`` plus the total ``size`` of the ranges before it."""
    part = F.shiftright("_place", _ROW_BITS)
    sizes = {r["part"]: r["n"] for r in stored.groupBy(part.alias("part")).agg(F.sum(size).alias("n")).collect()}
    starts, before = [], first
    for key in sorted(sizes):
        starts.append((key, before))
        before += sizes[key]
    start = stored.sparkSession.createDataFrame(starts, "_part long, _start long")
    return stored.join(F.broadcast(start), part == F.col("_part"))


def _in_ranges(rows: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranged.withColumn("_place", F.monotonically_increasing_id())


def number_rows(
    rows: DataFrame, order: Sequence[str | Column], out: str, materialize: Materialize = checkpointed, first: int = 1
) -> DataFrame:
    """Add ``out``: the place of each row in ``order`` over the whole table, from ``first``.

    ``materialize`` writes the sorted rows once, so that both passes see the same
    ranges. Rows that are equal in ``order`` fall in one range, in any order: end
    it with a key to fix theirs.
    """
    stored = materialize(f"{out}_ranges", _in_ranges(rows, order))
    within = F.col("_place").bitwiseAND((1 << _ROW_BITS) - 1)
    return _with_start(stored, F.lit(1), first).withColumn(out, F.col("_start") + within).drop("_place", "_part", "_start")


def running_offsets(
    rows: DataFrame, order: Sequence[str | Column], size: Column, out: str, materialize: Materialize = checkpointed
) -> DataFrame:
    """Add ``out``: the total ``size``, a whole number, of all rows before this one in ``order``, which has to be unique."""
    stored = materialize(f"{out}_ranges", _in_ranges(rows, order))
    before = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("_start") + F.coalesce(F.sum(size).over(before), F.lit(0))
    return _with_start(stored, size, 0).withColumn(out, offset).drop("_place", "_part", "_start")


def medians(
    rows: DataFrame, keys: Sequence[str], value: str, out: str, materialize: Materialize = checkpointed
) -> DataFrame:
    """One row per key with ``out``, the exact median of its non-NULL values (the mean of the middle two of an even number).

    Values are ranked over the whole table, so that no group has to fit one task.
    """
    ranked = number_rows(rows.select(*keys, value).filter(F.col(value).isNotNull()), [*keys, value], "_rank", materialize)
    groups = ranked.groupBy(*keys).agg(F.min("_rank").alias("_first"), F.count("*").alias("_n"))
    twice = 2 * (F.col("_rank") - F.col("_first")) + 1  # the middle is at _n
    middle = ranked.join(groups, list(keys)).filter(F.abs(twice - F.col("_n")) <= 1)
    return middle.groupBy(*keys).agg(F.avg(value).alias(out))
