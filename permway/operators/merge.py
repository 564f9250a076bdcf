"""Merging multi-part lines into one chain.

A surveyed route arrives as parts that share end points, in any order and
direction. Only the part ends (four numbers per part) go through a small
grouped pandas step that orders and orients the parts of a route; the
vertices stay in Spark and are renumbered with a join. A route is merged when
its parts form one open chain that uses every part once with exactly two
ends at each junction; gaps, branches and rings are rejected.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_SCHEMA = (
    "route_id long, part_no int, k int, reversed boolean, base long, n int, status string"
)


def _route_orderer():
    """The per-route ordering function, built as a closure so that it is shipped to
    executors by value and needs nothing but pandas there."""

    def _order_route(pdf: pd.DataFrame) -> pd.DataFrame:
        route_id = int(pdf["route_id"].iloc[0])
        parts = pdf.sort_values("part_no")
        ends: dict[tuple[float, float], list[tuple[int, int]]] = {}
        info = {}
        for row in parts.itertuples(index=False):
            p = int(row.part_no)
            info[p] = (int(row.n), (row.sx, row.sy), (row.ex, row.ey))
            ends.setdefault((row.sx, row.sy), []).append((p, 0))
            ends.setdefault((row.ex, row.ey), []).append((p, 1))

        def reject(status: str) -> pd.DataFrame:
            return pd.DataFrame([{"route_id": route_id, "part_no": -1, "k": -1, "reversed": False,
                                  "base": 0, "n": 0, "status": status}])

        if any(len(v) > 2 for v in ends.values()):
            return reject("branch")
        terminals = [pt for pt, v in ends.items() if len(v) == 1]
        if not terminals:
            return reject("ring")
        if len(terminals) != 2:
            return reject("gap")

        # Walk the chain from one terminal point.
        order: list[tuple[int, bool]] = []
        used: set[int] = set()
        point = min(terminals)
        while True:
            nxt = [(p, end) for p, end in ends[point] if p not in used]
            if not nxt:
                break
            p, end = nxt[0]
            used.add(p)
            rev = end == 1  # entered at its last point, so it runs backwards
            order.append((p, rev))
            n, start, finish = info[p]
            point = start if rev else finish
        if len(used) != len(info):
            return reject("gap")

        forward = sum(1 for _, rev in order if not rev)
        backward = len(order) - forward
        first_part_reversed = dict(order)[min(info)]
        if backward > forward or (backward == forward and first_part_reversed):
            order = [(p, not rev) for p, rev in reversed(order)]

        rows = []
        base = 0
        for k, (p, rev) in enumerate(order):
            n = info[p][0]
            rows.append({"route_id": route_id, "part_no": p, "k": k, "reversed": rev, "base": base,
                         "n": n, "status": "ok"})
            base += n - 1
        return pd.DataFrame(rows)

    return _order_route


def part_order(routes: DataFrame) -> DataFrame:
    """Line order, direction and first vertex index of every part, or a rejection row."""
    ends = routes.select("route_id", F.posexplode("geom").alias("part_no", "pts")).select(
        "route_id",
        F.col("part_no").cast("int").alias("part_no"),
        F.size("pts").alias("n"),
        F.col("pts")[0]["x"].alias("sx"),
        F.col("pts")[0]["y"].alias("sy"),
        F.element_at("pts", -1)["x"].alias("ex"),
        F.element_at("pts", -1)["y"].alias("ey"),
    )
    # Routes take long for few bytes. The number of partitions is given, because adaptive execution
    # would merge them by their size into one task.
    partitions = int(routes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ends.repartition(partitions, "route_id").groupBy("route_id").applyInPandas(_route_orderer(), ORDER_SCHEMA)


def merged_vertices(routes: DataFrame, order: DataFrame) -> DataFrame:
    """Vertex rows ``(route_id, idx, x, y, z)`` of the merged lines, 0-based ``idx``.

    A junction keeps the point of the earlier part along the line; M is dropped.
    """
    ok = order.filter(F.col("status") == "ok").drop("status")
    pts = routes.select("route_id", F.posexplode("geom").alias("part_no", "pts")).select(
        "route_id", F.col("part_no").cast("int").alias("part_no"),
        F.posexplode("pts").alias("p", "pt"))
    j = pts.join(ok, ["route_id", "part_no"])
    along = F.when(F.col("reversed"), F.col("n") - 1 - F.col("p")).otherwise(F.col("p"))
    return (
        j.withColumn("_j", along)
        .filter((F.col("k") == 0) | (F.col("_j") > 0))
        .select(
            "route_id",
            (F.col("base") + F.col("_j")).cast("int").alias("idx"),
            F.col("pt.x").alias("x"),
            F.col("pt.y").alias("y"),
            F.col("pt.z").alias("z"),
        )
    )


def rejected(order: DataFrame) -> DataFrame:
    return order.filter(F.col("status") != "ok").select("route_id", F.col("status").alias("reason"))
