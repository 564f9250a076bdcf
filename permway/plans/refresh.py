"""Incremental maintenance: rebuild the derived rows of changed routes only.

A new or replaced survey delivery changes a route's line, its way segments
and its tag shares. :func:`refresh_routes` recomputes exactly those rows for
a set of changed routes and replaces them in the stored tables, which are dealt
out by route: only the buckets of these routes are written. A changed route that
now yields nothing (rejected, or no way to match) loses its old rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permway.operators import merge
from permway.plans import matching, routes
from permway.plans.network import RailNetwork

LINES = "route_lines"
SEGMENTS = "way_segments"
TAGS = "route_tags"
#: Which feature each route was last built from, whether or not it gave a line.
BUILT = "built_features"


def built_features(net: RailNetwork) -> DataFrame | None:
    """The record of what was built: kept by refreshes, and first taken from a full build's lines."""
    store = net.store
    if not store.exists(BUILT) and all(map(store.exists, (LINES, SEGMENTS, TAGS))):
        return store.read(LINES).select("route_id", "feature_id")
    return store.read(BUILT)


def changed_routes(processed: DataFrame, built: DataFrame | None) -> DataFrame:
    """Routes whose current feature differs from the one they were last built from."""
    current = processed.select("route_id", "feature_id")
    if built is None:
        return current.select("route_id")
    built = built.select("route_id", F.col("feature_id").alias("_built"))
    return current.join(built, "route_id", "left").filter(
        F.col("_built").isNull() | (F.col("feature_id") != F.col("_built"))).select("route_id")


def refresh_routes(net: RailNetwork, processed: DataFrame, changed: DataFrame) -> DataFrame:
    """Replace the lines, segments and electrification shares of ``changed`` routes.

    ``processed`` holds the current feature of each route. Returns the route
    lines table after the refresh.
    """
    store = net.store
    keys = net.materialize("refresh_keys", changed.select("route_id").distinct())
    current = net.materialize("refresh_features", processed.join(keys, "route_id", "left_semi"))
    order = net.materialize("refresh_order", merge.part_order(current.select("route_id", "geom")))
    vertices = net.materialize("refresh_vertices", merge.merged_vertices(current.select("route_id", "geom"), order))
    lines = routes.lines_from_vertices(vertices, current)
    wgs = net.materialize("refresh_wgs84", routes.to_wgs84(vertices))
    nearest = net.materialize("refresh_nearest", matching.nearest_ways(wgs, net.ways(), net.materialize))
    segs = net.materialize("refresh_segments", matching.segments(nearest))
    shares = matching.tag_shares(segs, net.ways(), ("electrified",))

    before = built_features(net)
    if before is not None and not store.exists(BUILT):
        store.write(BUILT, before, ["route_id"])
    out = store.replace_keys(LINES, lines, ["route_id"], keys)
    store.replace_keys(SEGMENTS, segs, ["route_id"], keys)
    store.replace_keys(TAGS, shares, ["route_id"], keys)
    # Written last: after a stop in between, the same routes count as changed and are built again.
    store.replace_keys(BUILT, current.select("route_id", "feature_id"), ["route_id"], keys)
    return out


def refresh_changed(net: RailNetwork) -> DataFrame:
    """Refresh every route whose current survey feature is new or replaced."""
    processed = net.processed_routes()
    return refresh_routes(net, processed, changed_routes(processed, built_features(net)))
