"""Map matching: nearest speed-limited way per vertex, despiking, segments and tag shares."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permway.operators.sequence import DEFAULT_CHUNK, chunk_by, finish_halo, running_sum, with_halo
from permway.operators.spatial import nearest_segment

DEFAULT_CELL = 0.001
ALL_TAGS = ("electrified", "voltage", "gauge", "maxspeed", "tracks", "usage")


def way_segments_geometry(ways: DataFrame) -> DataFrame:
    """One row per straight piece of each way: ``way_id, maxspeed, ax, ay, bx, by``.
    A one-point way is a degenerate piece; an empty way has none."""
    g = F.col("geom")
    n = F.size(g)
    pieces = (
        F.when(n >= 2, F.zip_with(F.slice(g, 1, F.greatest(n - 1, F.lit(1))),
                                  F.slice(g, 2, F.greatest(n - 1, F.lit(1))),
                                  lambda a, b: F.struct(a.alias("a"), b.alias("b"))))
        .when(n == 1, F.array(F.struct(g[0].alias("a"), g[0].alias("b"))))
    )
    return ways.select("way_id", "maxspeed", F.explode(pieces).alias("s")).select(
        "way_id", "maxspeed",
        F.col("s.a.x").alias("ax"), F.col("s.a.y").alias("ay"),
        F.col("s.b.x").alias("bx"), F.col("s.b.y").alias("by"),
    )


def nearest_ways(
    vertices: DataFrame,
    ways: DataFrame,
    materialize: Callable[[str, DataFrame], DataFrame] | None = None,
    cell: float = DEFAULT_CELL,
) -> DataFrame:
    """For every vertex ``(route_id, idx, lon, lat)``, the nearest way with a speed limit.

    Planar distance in degrees to the closest point of any piece; ties to the
    lowest way id; no distance limit. Returns ``route_id, idx, way_id, maxspeed, dist``.
    """
    segs = way_segments_geometry(ways.filter(F.col("maxspeed").isNotNull()))
    best = nearest_segment(
        vertices.select("route_id", "idx", "lon", "lat"),
        segs,
        point_keys=["route_id", "idx"],
        point_xy=("lon", "lat"),
        segment_ab=("ax", "ay", "bx", "by"),
        rank=["way_id"],
        payload=["maxspeed"],
        cell=cell,
        materialize=materialize,
    )
    return best.select("route_id", "idx", "way_id", "maxspeed", "dist")


def despiked(nearest: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """The way and speed of every vertex without spikes: ``route_id, idx, d_way, d_speed, flag``.

    One pass over raw values: a vertex whose speed differs from the previous
    one, while the previous equals the next, takes the previous vertex's way and
    speed. ``flag`` is 1 where the despiked speed changes. ``idx`` must be dense
    per route.
    """
    framed, part = with_halo(nearest.select("route_id", "idx", "way_id", "maxspeed"),
                             ["route_id"], "idx", before=2, after=1, chunk=chunk)
    w = Window.partitionBy(*part).orderBy("idx")
    prev_s, next_s = F.lag("maxspeed").over(w), F.lead("maxspeed").over(w)
    spike = F.coalesce((prev_s != F.col("maxspeed")) & (prev_s == next_s), F.lit(False))
    d = framed.withColumns({
        "d_way": F.when(spike, F.lag("way_id").over(w)).otherwise(F.col("way_id")),
        "d_speed": F.when(spike, prev_s).otherwise(F.col("maxspeed")),
    })
    d = d.withColumn("flag", F.when(F.lag("d_speed").over(w) != F.col("d_speed"), 1))
    return finish_halo(d)


def segments(nearest: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Cut routes into runs of constant despiked speed; one row per (route, way, run).

    A run starts at each change of :func:`despiked` speed.
    """
    runs = running_sum(despiked(nearest, chunk), ["route_id"], ["idx"], F.col("flag"), "run", chunk_by("idx", chunk))
    return runs.groupBy("route_id", F.col("d_way").alias("way_id"), "run").agg(
        F.min("idx").cast("int").alias("start_order"),
        F.max("idx").cast("int").alias("end_order"),
    ).select("way_id", "route_id", "start_order", "end_order")


def tag_shares(segs: DataFrame, ways: DataFrame, tags: Sequence[str] = ("electrified",)) -> DataFrame:
    """Share of each route's segment rows per tag value, in percent rounded half away from zero.

    NULL is its own group and is renamed ``no`` after grouping, so a route can
    have two ``no`` rows. Integer tags are written in decimal.
    """
    j = segs.join(ways.select("way_id", *tags), "way_id")
    stacked = j.select("route_id", F.explode(F.array(*[
        F.struct(F.lit(t).alias("tag_name"), F.col(t).cast("string").alias("tag_value")) for t in tags
    ])).alias("t")).select("route_id", "t.*")
    counts = stacked.groupBy("route_id", "tag_name", "tag_value").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("route_id", "tag_name"))
    share = F.round(F.col("n").cast("decimal(20,0)") * 100 / total.cast("decimal(20,0)"), 2).cast("double")
    return counts.select(
        "route_id", "tag_name",
        F.coalesce(F.col("tag_value"), F.lit("no")).alias("tag_value"),
        share.alias("tag_portion"),
    )
