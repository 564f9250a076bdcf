"""Planar geometry as Spark column expressions.

Points are structs ``(x, y[, z])``; lines are arrays of points. OSM delivers
``(lat, lon)``, which becomes ``(x = lon, y = lat)``. Distances here are
planar, in the units of the coordinates: degrees for WGS 84 data, which is the
rule for every proximity test of the network (a radius of 0.001 degrees).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def latlon_line(col: Column | str) -> Column:
    """OSM vertex array ``[{lat, lon}]`` to a line ``[{x = lon, y = lat}]``; NULL gives []."""
    c = F.col(col) if isinstance(col, str) else col
    return F.transform(
        F.coalesce(c, F.array().cast("array<struct<lat:double,lon:double>>")),
        lambda p: F.struct(p["lon"].alias("x"), p["lat"].alias("y")),
    )


def flip_coordinates(line: Column) -> Column:
    """A line with x and y swapped, for data that names the axes in the other order; z stays."""
    return F.transform(line, lambda p: p.withField("x", p["y"]).withField("y", p["x"]))


def planar_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Euclidean distance in coordinate units."""
    dx = x2 - x1
    dy = y2 - y1
    return F.sqrt(dx * dx + dy * dy)


def point_segment_distance(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Distance from a point to the closed segment a-b (a point when a = b).

    The projection parameter is clamped, and a clamped end uses the exact end
    coordinates, so two segments that share a node are at exactly the same
    distance from a point nearest to that node.
    """
    dx = bx - ax
    dy = by - ay
    len2 = dx * dx + dy * dy
    t = F.coalesce(F.try_divide((px - ax) * dx + (py - ay) * dy, len2), F.lit(0.0))
    cx = F.when(t <= 0, ax).when(t >= 1, bx).otherwise(ax + t * dx)
    cy = F.when(t <= 0, ay).when(t >= 1, by).otherwise(ay + t * dy)
    return planar_distance(px, py, cx, cy)


def cell_of(v: Column, size: float) -> Column:
    """Grid cell index of a coordinate; ``floor`` so that negative values work."""
    return F.floor(v / F.lit(size)).cast("long")
