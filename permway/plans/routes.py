"""Route lines: merging, reprojection, lengths and even resampling.

Every route is worked on as vertex rows ``(route_id, idx, ...)``; arrays are
only built for stored lines and results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permway.functions import crs
from permway.functions.geometry import planar_distance
from permway.operators import merge
from permway.operators.sequence import chunk_by, running_sums, with_neighbours

EVEN_STEP_M = 10.0


def assemble_line(points: DataFrame, keys: list[str], order: str, fields: list[str], out: str = "geom") -> DataFrame:
    """Ordered aggregate of point rows into one line per key (``n_vertices`` added)."""
    agg = points.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("_o"), *[F.col(f) for f in fields]))).alias("_pts")
    )
    line = F.transform("_pts", lambda p: F.struct(*[p[f].alias(f) for f in fields]))
    return agg.select(*keys, F.size("_pts").cast("int").alias("n_vertices"), line.alias(out))


def merge_routes(current: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merged lines of the current survey features.

    Returns ``(vertices, lines, rejected)``: vertex rows in EPSG 5514
    ``(route_id, idx, x, y, z)``, lines ``(route_id, n_vertices, geom, feature_id)``
    and rejected routes with a reason.
    """
    order = merge.part_order(current.select("route_id", "geom"))
    return merge.merged_vertices(current.select("route_id", "geom"), order), order, merge.rejected(order)


def lines_from_vertices(vertices: DataFrame, features: DataFrame) -> DataFrame:
    lines = assemble_line(vertices, ["route_id"], "idx", ["x", "y", "z"])
    return lines.join(features.select("route_id", "feature_id"), "route_id")


def to_wgs84(vertices: DataFrame) -> DataFrame:
    """Vertex rows in EPSG 5514 to WGS 84 ``(route_id, idx, lon, lat, z)``."""
    return crs.krovak_to_wgs84(vertices, "x", "y", "lon", "lat").select("route_id", "idx", "lon", "lat", "z")


def chainage(vertices: DataFrame) -> DataFrame:
    """Per vertex: length of the segment ending there (geodesic m and planar degrees) and the
    cumulative lengths from vertex 0 (``chain_m``, ``chain_deg``)."""
    v = with_neighbours(vertices, ["route_id"], "idx", ["lon", "lat"], prev=1, nxt=0)
    v = crs.with_geodesic_distance(v, "prev_lon", "prev_lat", "lon", "lat", "seg_m")
    v = v.withColumns({
        "seg_m": F.coalesce("seg_m", F.lit(0.0)),
        "seg_deg": F.coalesce(planar_distance(F.col("prev_lon"), F.col("prev_lat"), F.col("lon"), F.col("lat")),
                              F.lit(0.0)),
    }).drop("prev_lon", "prev_lat")
    return running_sums(v, ["route_id"], ["idx"], {"chain_m": F.col("seg_m"), "chain_deg": F.col("seg_deg")},
                        chunk_by("idx"))


def lengths(chain: DataFrame) -> DataFrame:
    """Per route: geodesic length (m), planar length (degrees) and vertex count."""
    return chain.groupBy("route_id").agg(
        F.sum("seg_m").alias("length_m"),
        F.sum("seg_deg").alias("length_deg"),
        F.count(F.lit(1)).cast("int").alias("n_vertices"),
    )


def even_points(chain: DataFrame, lens: DataFrame, step_m: float = EVEN_STEP_M) -> tuple[DataFrame, DataFrame]:
    """Resample each route to points at planar distances ``k * f * P`` (k = 1 .. floor(1/f)),
    with ``f = step / geodesic length`` and ``P`` the planar length.

    Each sample belongs to exactly one segment: the one whose start is at or
    before it and whose successor's start is after it (the last segment takes
    the rest). Returns ``(points, rejected)``; points are ``(route_id, idx, lon,
    lat, z)`` with 0-based ``idx``; routes with fewer than two points are rejected.
    """
    seg = with_neighbours(chain.select("route_id", "idx", "lon", "lat", "z", "chain_deg"),
                          ["route_id"], "idx", ["lon", "lat", "z", "chain_deg"], prev=0, nxt=1)
    seg = seg.filter(F.col("next_lon").isNotNull())
    f = F.try_divide(F.lit(step_m), F.col("length_m"))
    totals = lens.select(
        "route_id",
        F.col("n_vertices").alias("_n"),
        F.floor(F.try_divide(F.lit(1.0), f)).alias("_K"),
        (f * F.col("length_deg")).alias("_d"),
    )
    s = seg.join(totals, "route_id")
    s0, s1, d, K = F.col("chain_deg"), F.col("next_chain_deg"), F.col("_d"), F.col("_K")
    kmin = F.greatest(F.lit(1), F.ceil(s0 / d))
    last = F.col("idx") == F.col("_n") - 2
    kmax = F.least(K, F.when(last, K).otherwise(F.ceil(s1 / d) - 1))
    ks = F.when((K >= 2) & (kmin <= kmax), F.sequence(kmin.cast("long"), kmax.cast("long"))).otherwise(
        F.array().cast("array<bigint>"))
    pts = s.select("*", F.explode(ks).alias("k"))
    t = F.coalesce(F.try_divide(F.col("k") * d - s0, s1 - s0), F.lit(0.0))
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    out = pts.select(
        "route_id",
        (F.col("k") - 1).cast("int").alias("idx"),
        (F.col("lon") + t * (F.col("next_lon") - F.col("lon"))).alias("lon"),
        (F.col("lat") + t * (F.col("next_lat") - F.col("lat"))).alias("lat"),
        (F.col("z") + t * (F.col("next_z") - F.col("z"))).alias("z"),
    )
    rejected = totals.filter(F.coalesce(F.col("_K") < 2, F.lit(True))).select(
        "route_id", F.lit("fewer_than_two_points").alias("reason"))
    return out, rejected
