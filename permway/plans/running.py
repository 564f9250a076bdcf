"""Running trains along the routes: curves, speeds they allow, running times and distances between stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permway.operators.numbering import Materialize, checkpointed, medians
from permway.operators.sequence import (
    DEFAULT_CHUNK, chunk_by, range_minimum, running_minimum, running_sums, with_neighbours,
)
from permway.plans.matching import despiked

#: Lateral acceleration that passengers bear in a curve, in m/s2.
LATERAL_ACCELERATION = 1.8
#: Turning angles this near to straight on or straight back have no circle, in degrees.
STRAIGHT = 1e-6
#: Distances that differ by less are equal, in metres.
SAME_DISTANCE = 1e-6
SPACING_FACTOR = 3.0


def curvature(vertices: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Turning angle and radius of the circle through each vertex and its neighbours.

    ``vertices`` holds ``route_id, idx, x, y`` in metres, ``idx`` dense from 0.
    Both values are NULL at the ends of a route and beside a repeated position;
    the radius is also NULL where the line runs straight on or back. Running a
    route in the other direction gives the same values.
    """
    v = with_neighbours(vertices.select("route_id", "idx", "x", "y"), ["route_id"], "idx", ["x", "y"], chunk=chunk)
    ux, uy = F.col("x") - F.col("prev_x"), F.col("y") - F.col("prev_y")
    vx, vy = F.col("next_x") - F.col("x"), F.col("next_y") - F.col("y")
    wx, wy = F.col("next_x") - F.col("prev_x"), F.col("next_y") - F.col("prev_y")
    length = lambda a, b: F.sqrt(a * a + b * b)
    v = v.select(
        "route_id", "idx",
        F.abs(ux * vy - uy * vx).alias("cross"), (ux * vx + uy * vy).alias("dot"),
        ((length(ux, uy) * length(vx, vy)) * length(wx, wy)).alias("sides"),
        (((ux != 0) | (uy != 0)) & ((vx != 0) | (vy != 0))).alias("moves"),
    ).withColumn("turn_deg", F.when(F.col("moves"), F.degrees(F.atan2("cross", "dot"))))
    curved = F.col("turn_deg").between(STRAIGHT, 180 - STRAIGHT)
    return v.select("route_id", F.col("idx").cast("int").alias("idx"), "turn_deg",
                    F.when(curved, F.col("sides") / (2 * F.col("cross"))).alias("radius_m"))


def speed_conflicts(segments: DataFrame, ways: DataFrame, curves: DataFrame,
                    acceleration: float = LATERAL_ACCELERATION) -> DataFrame:
    """Segments whose way has a higher speed limit than their tightest curve allows."""
    limited = segments.join(ways.select("way_id", "maxspeed"), "way_id")
    tightest = range_minimum(limited, curves, ["route_id"], ("start_order", "end_order"), "idx", "radius_m", "min_radius_m")
    allowed = 3.6 * F.sqrt(acceleration * F.col("min_radius_m"))
    return tightest.withColumn("allowed_kmh", allowed).filter(F.col("maxspeed") > F.col("allowed_kmh")).select(
        "route_id", "way_id", "start_order", "end_order", "maxspeed", "min_radius_m", "allowed_kmh")


def legs(sequence: DataFrame) -> DataFrame:
    """The rows of a station sequence that have a next station, with ``next_station_id``."""
    after = sequence.select("route_id", (F.col("seq") - 1).alias("seq"), F.col("station_id").alias("next_station_id"))
    return sequence.join(after, ["route_id", "seq"])


def running_times(sequence: DataFrame, placements: DataFrame, chainage: DataFrame, nearest: DataFrame,
                  chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Seconds from each station to the next one at the speed limits on the way.

    Each stretch is run at the limit of the vertex where it starts. NULL if a
    stretch has no limit, or none above 0.
    """
    speeds = despiked(nearest, chunk).select("route_id", "idx", F.col("d_speed").alias("speed"))
    stretches = with_neighbours(chainage.select("route_id", "idx", "chain_m"), ["route_id"], "idx", ["chain_m"],
                                prev=0, chunk=chunk).join(speeds, ["route_id", "idx"], "left")
    runs = F.col("speed") > 0
    sums = running_sums(stretches, ["route_id"], ["idx"], {
        "seconds": F.when(runs, (F.col("next_chain_m") - F.col("chain_m")) * 3.6 / F.col("speed")).otherwise(0.0),
        "closed": F.when(runs, 0).otherwise(1),
    }, chunk_by("idx", chunk), inclusive=False)
    at = placements.select("route_id", "station_id", F.col("station_order").alias("idx")).join(
        sums, ["route_id", "idx"]).select("route_id", "station_id", "seconds", "closed")
    there = at.select("route_id", F.col("station_id").alias("next_station_id"), F.col("seconds").alias("_s"),
                      F.col("closed").alias("_c"))
    return legs(sequence).join(at, ["route_id", "station_id"]).join(there, ["route_id", "next_station_id"]).select(
        "route_id", "seq", "station_id", "next_station_id", F.col("gap_m").alias("distance_m"),
        F.when(F.col("_c") == F.col("closed"), F.col("_s") - F.col("seconds")).alias("run_seconds"))


def busiest_station(sequence: DataFrame) -> int | None:
    """The station on the most routes; ties go to the lowest id."""
    routes = sequence.groupBy("station_id").agg(F.count_distinct("route_id").alias("n"))
    first = routes.orderBy(F.desc("n"), "station_id").first()
    return first.station_id if first else None


def distances_from(sequence: DataFrame, start: int | None, materialize: Materialize = checkpointed,
                   chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Shortest distance by rail from the station ``start`` to every station that can be reached.

    Each step carries the distances known so far along whole routes, in both
    directions at once, and goes on with the routes of the stations that came
    nearer. So there are as many steps as the longest way has changes of route.
    """
    stops = materialize("stops", sequence.select("route_id", "seq", "station_id", "chainage_m"))
    known = materialize("distances", stops.filter(F.col("station_id") == F.lit(start)).select(
        "station_id", F.lit(0.0).alias("distance_m"), F.lit(True).alias("nearer")).distinct())
    while not known.filter("nearer").isEmpty():
        routes = stops.join(known.filter("nearer").select("station_id"), "station_id", "left_semi").select("route_id").distinct()
        along = stops.join(routes, "route_id", "left_semi").join(known.drop("nearer"), "station_id", "left")
        c, d = F.col("chainage_m"), F.col("distance_m")
        along = running_minimum(along, ["route_id"], "seq", d - c, "_ahead", chunk)
        along = running_minimum(along, ["route_id"], "seq", d + c, "_behind", chunk, backwards=True)
        found = along.select("station_id", F.least(F.col("_ahead") + c, F.col("_behind") - c).alias("found"))
        found = found.groupBy("station_id").agg(F.min("found").alias("found"))
        nearer = F.col("found").isNotNull() & (d.isNull() | (F.col("found") < d - SAME_DISTANCE))
        known = materialize("distances", known.drop("nearer").join(found, "station_id", "full").select(
            "station_id", F.when(nearer, F.col("found")).otherwise(d).alias("distance_m"), nearer.alias("nearer")))
    return known.select("station_id", "distance_m")


def spacing_outliers(sequence: DataFrame, factor: float = SPACING_FACTOR,
                     materialize: Materialize = checkpointed) -> DataFrame:
    """Neighbouring stations that lie much closer together, or farther apart, than is typical of their route.

    Typical is the median gap of the route; ``factor`` times less is ``close``,
    and ``factor`` times more is ``far``.
    """
    gaps = legs(sequence).filter(F.col("gap_m").isNotNull())
    typical = medians(gaps, ["route_id"], "gap_m", "typical_m", materialize)
    kind = F.when(F.col("gap_m") < F.col("typical_m") / factor, "close").when(F.col("gap_m") > F.col("typical_m") * factor, "far")
    return gaps.join(typical, "route_id").withColumn("kind", kind).filter(F.col("kind").isNotNull()).select(
        "route_id", "seq", "station_id", "next_station_id", "gap_m", "typical_m", "kind")
