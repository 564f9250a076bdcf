"""Data-quality checks: key violations and orphaned references."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Most keys sent to every task, of some 16 bytes each.
MOST_BROADCAST = 1_000_000


def comparable(df: DataFrame) -> list[Column]:
    """Columns of ``df`` in a form Spark can group on (maps become sorted entry arrays)."""
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.MapType):
            c = F.array_sort(F.map_entries(c))
        out.append(c.alias(field.name))
    return out


def key_violations(df: DataFrame, key: str, table_name: str, most_broadcast: int = MOST_BROADCAST) -> DataFrame:
    """Key values held by two or more rows, with the number of rows and of distinct rows.

    Keys are counted first, which reads no other column. Whole rows are then
    compared for repeated keys only. Up to ``most_broadcast`` of these go to every
    task, so that rows with a unique key aren't moved; more are joined by key.
    NULL keys are skipped.
    """
    rows = df.filter(F.col(key).isNotNull())
    repeated = rows.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows")).filter("n_rows >= 2")
    repeated = repeated.checkpoint(eager=True)
    few = repeated.count() <= most_broadcast
    whole = rows.select(F.col(key).alias("key_value"), F.struct(*comparable(df)).alias("r")).join(
        F.broadcast(repeated) if few else repeated.hint("merge"), "key_value")
    # Equal rows are put together before they are moved.
    return whole.distinct().groupBy("key_value", "n_rows").agg(
        F.count(F.lit(1)).alias("n_distinct")).select(
        F.lit(table_name).alias("table_name"), F.col("key_value").cast("long").alias("key_value"),
        F.col("n_rows").cast("long").alias("n_rows"), F.col("n_distinct").cast("long").alias("n_distinct"))


def orphans(child_refs: DataFrame, parent: DataFrame, source: str) -> DataFrame:
    """Non-NULL references ``ref_id`` absent from ``parent.route_id``, counted."""
    refs = child_refs.filter(F.col("ref_id").isNotNull())
    missing = refs.join(parent.select(F.col("route_id").alias("ref_id")), "ref_id", "left_anti")
    return missing.groupBy("ref_id").agg(F.count(F.lit(1)).alias("n_refs")).select(
        F.lit(source).alias("source"), "ref_id", "n_refs")
