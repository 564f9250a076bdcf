"""Stations along routes: radius pairs, placement on a vertex, sequences and interchanges."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from permway.operators.spatial import nearest_segment, radius_join

RADIUS = 0.001


def near_pairs(vertices: DataFrame, stations: DataFrame, radius: float = RADIUS) -> DataFrame:
    """All (route vertex, station) pairs within ``radius`` degrees, boundary included."""
    v = vertices.select("route_id", "idx", "lon", "lat")
    s = stations.select("station_id", F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat"))
    return radius_join(v, s, radius, ("lon", "lat"), ("s_lon", "s_lat")).select(
        "route_id", "idx", "station_id", "dist", "lon", "lat")


def place(pairs: DataFrame) -> DataFrame:
    """Per (route, station): the nearest vertex, ties to the lowest index; the vertex's position."""
    best = pairs.groupBy("route_id", "station_id").agg(F.min(F.struct("dist", "idx", "lon", "lat")).alias("b"))
    return best.select(
        "route_id", "station_id",
        F.col("b.idx").cast("int").alias("station_order"),
        F.col("b.lon").alias("lon"),
        F.col("b.lat").alias("lat"),
    )


def place_on_points(
    placements: DataFrame,
    stations: DataFrame,
    points: DataFrame,
    materialize: Callable[[str, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Place each (route, station) pair on the nearest point of another line of the route
    (ties to the lowest index), with no radius."""
    queries = placements.select("route_id", "station_id").join(
        stations.select("station_id", F.col("lon").alias("s_lon"), F.col("lat").alias("s_lat")), "station_id")
    targets = points.select("route_id", "idx", "lon", "lat",
                            F.col("lon").alias("bx"), F.col("lat").alias("by"))
    best = nearest_segment(
        queries, targets,
        point_keys=["route_id", "station_id"],
        point_xy=("s_lon", "s_lat"),
        segment_ab=("lon", "lat", "bx", "by"),
        rank=["idx"],
        payload=["lon", "lat"],
        match_keys=["route_id"],
        materialize=materialize,
    )
    return best.select("route_id", "station_id", F.col("idx").cast("int").alias("station_order"), "lon", "lat")


def sequence(placements: DataFrame, chain: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations of each route in travel order with chainage and the gap to the next station."""
    j = placements.join(
        chain.select("route_id", F.col("idx").alias("station_order"), "chain_m"), ["route_id", "station_order"]
    ).join(stations.select("station_id", "name"), "station_id")
    w = Window.partitionBy("route_id").orderBy("station_order", "station_id")
    return j.select(
        "route_id",
        F.row_number().over(w).cast("int").alias("seq"),
        "station_id", "name",
        F.col("chain_m").alias("chainage_m"),
        (F.lead("chain_m").over(w) - F.col("chain_m")).alias("gap_m"),
    )


def off_network(
    stations: DataFrame,
    pairs: DataFrame,
    vertices: DataFrame,
    materialize: Callable[[str, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Stations no route passes within the radius, with the distance to the nearest vertex."""
    lonely = stations.join(pairs.select("station_id").distinct(), "station_id", "left_anti")
    targets = vertices.select("route_id", "idx", "lon", "lat", F.col("lon").alias("bx"), F.col("lat").alias("by"))
    nearest = nearest_segment(
        lonely.select("station_id", "lon", "lat"), targets,
        point_keys=["station_id"], point_xy=("lon", "lat"),
        segment_ab=("lon", "lat", "bx", "by"), rank=[], materialize=materialize,
    )
    return lonely.join(nearest.select("station_id", F.col("dist").alias("nearest_vertex_dist")),
                       "station_id", "left").select("station_id", "name", "lon", "lat", "nearest_vertex_dist")


def junctions(placements: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations placed on two or more routes, with the route ids ascending."""
    g = placements.groupBy("station_id").agg(F.array_sort(F.collect_set("route_id")).alias("route_ids"))
    return g.filter(F.size("route_ids") >= 2).join(stations.select("station_id", "name"), "station_id").select(
        "station_id", "name", F.size("route_ids").cast("int").alias("n_routes"), "route_ids")
