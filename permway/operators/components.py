"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from permway.session import new_work_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node of an edge.

    ``edges`` has the columns ``src`` and ``dst``, both of one orderable type.
    Each round hangs all larger neighbours of a node on its smallest one, and
    then a node's smaller neighbours too, until every node hangs on the smallest
    of its component. The number of rounds grows with the logarithm of the
    longest path. Each round is written to the shared work folder.
    """
    spark = edges.sparkSession
    folder = new_work_root(spark, "components")

    def written(rows: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        seen = Observation()
        total = F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))
        rows.distinct().observe(seen, F.count("*").alias("n"), total.alias("total")).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}"), (seen.get["n"], seen.get["total"])

    # An edge leads from the larger node to the smaller one; a lone node leads to itself.
    rows, state = written(edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")), "0")
    for turn in range(1, 100):
        both = rows.union(rows.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min(F.least("src", "dst")).alias("least"))
        wide = (
            both.join(least, "src").where(F.col("dst") >= F.col("src"))
            .select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        )
        least = wide.groupBy("src").agg(F.min("dst").alias("least"))
        narrow = wide.join(least, "src")
        hung = narrow.select(F.explode(F.array("src", "dst")).alias("src"), F.col("least").alias("dst"))
        rows, next_state = written(hung, str(turn))
        if next_state == state:
            break
        state = next_state
    else:
        raise RuntimeError("connected components did not settle")
    return rows.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("component"))
