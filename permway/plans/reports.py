"""Network reports built on the matched, placed and draped products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permway.functions import crs
from permway.operators.components import connected_components


def speed_bands(profile: DataFrame) -> DataFrame:
    """Route kilometres per speed limit; overlapping segments both count."""
    return profile.groupBy("maxspeed").agg(
        F.count(F.lit(1)).alias("n_segments"),
        F.count_distinct("route_id").alias("n_routes"),
        F.sum((F.col("end_m") - F.col("start_m")) / 1000).alias("km"),
    )


def shared_sections(segs: DataFrame) -> DataFrame:
    """Pairs of routes matched to the same ways, with the shared way ids."""
    pairs = segs.select("route_id", "way_id").distinct()
    a = pairs.select(F.col("route_id").alias("route_a"), "way_id")
    b = pairs.select(F.col("route_id").alias("route_b"), "way_id")
    j = a.join(b, "way_id").filter(F.col("route_a") < F.col("route_b"))
    g = j.groupBy("route_a", "route_b").agg(F.array_sort(F.collect_list("way_id")).alias("way_ids"))
    return g.select("route_a", "route_b", F.size("way_ids").cast("int").alias("n_shared_ways"), "way_ids")


def unmatched(ways: DataFrame, nearest: DataFrame) -> DataFrame:
    """Speed-limited ways that no vertex chose as nearest."""
    chosen = nearest.select("way_id").distinct()
    return ways.filter(F.col("maxspeed").isNotNull()).join(chosen, "way_id", "left_anti").select(
        "way_id", "maxspeed", "usage", F.size("geom").cast("int").alias("n_vertices"))


def osm_offset(nearest: DataFrame, far: float = 0.0001) -> DataFrame:
    """How far each route's vertices lie from the nearest mapped way, in degrees."""
    return nearest.groupBy("route_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_vertices"),
        F.avg("dist").alias("mean_dist_deg"),
        F.max("dist").alias("max_dist_deg"),
        F.sum(F.when(F.col("dist") > far, 1).otherwise(0)).cast("int").alias("n_far"),
    )


def member_match_agreement(rails: DataFrame, segs: DataFrame) -> DataFrame:
    """Relation member ways against matched ways, per route in both."""
    members = rails.select("route_id", "way_id").filter(F.col("way_id").isNotNull()).distinct() \
        .withColumn("is_member", F.lit(True))
    matched = segs.select("route_id", "way_id").distinct().withColumn("is_matched", F.lit(True))
    both_routes = members.select("route_id").distinct().join(matched.select("route_id").distinct(), "route_id")
    u = members.join(matched, ["route_id", "way_id"], "full").join(both_routes, "route_id", "left_semi")
    g = u.groupBy("route_id").agg(
        F.sum(F.col("is_member").isNotNull().cast("int")).cast("int").alias("n_members"),
        F.sum(F.col("is_matched").isNotNull().cast("int")).cast("int").alias("n_matched"),
        F.sum((F.col("is_member").isNotNull() & F.col("is_matched").isNotNull()).cast("int")).cast("int").alias("n_both"),
        F.count(F.lit(1)).alias("_union"),
        F.array_sort(F.collect_list(F.when(F.col("is_member").isNull(), F.col("way_id")))).alias("matched_not_member"),
    )
    return g.select("route_id", "n_members", "n_matched", "n_both",
                    (F.col("n_both") / F.col("_union")).alias("jaccard"), "matched_not_member")


def way_lengths(ways: DataFrame) -> DataFrame:
    """Geodesic length (km) of each way from its consecutive vertices."""
    pieces = ways.select("way_id", F.posexplode("geom").alias("i", "p")).select(
        "way_id", "i", F.col("p.x").alias("lon"), F.col("p.y").alias("lat"))
    nxt = pieces.select("way_id", (F.col("i") - 1).alias("i"), F.col("lon").alias("lon2"), F.col("lat").alias("lat2"))
    seg = crs.with_geodesic_distance(pieces.join(nxt, ["way_id", "i"]), "lon", "lat", "lon2", "lat2", "m")
    per_way = seg.groupBy("way_id").agg(F.sum("m").alias("m"))
    return ways.select("way_id").join(per_way, "way_id", "left").select(
        "way_id", (F.coalesce(F.col("m"), F.lit(0.0)) / 1000).alias("km"))


def electrification_lengths(ways: DataFrame) -> DataFrame:
    """Kilometres of mapped rail ways per (electrified, voltage), NULLs as their own groups."""
    j = ways.select("way_id", "electrified", "voltage").join(way_lengths(ways), "way_id")
    return j.groupBy("electrified", "voltage").agg(F.count(F.lit(1)).alias("n_ways"), F.sum("km").alias("km"))


def stale_routes(raw_ways: DataFrame, kept: DataFrame, segs: DataFrame) -> DataFrame:
    """Routes whose segments use a way that was refetched later with a changed speed,
    electrification or geometry, with the earliest such fetch."""
    k = kept.select("way_id", F.col("fetched_at").alias("_kept_at"))
    later = raw_ways.join(k, "way_id").filter(F.col("fetched_at") > F.col("_kept_at"))
    first_rows = raw_ways.join(k, "way_id").filter(F.col("fetched_at") == F.col("_kept_at")).select(
        "way_id",
        F.try_element_at("tags", F.lit("maxspeed")).alias("_ms0"),
        F.try_element_at("tags", F.lit("electrified")).alias("_el0"),
        F.col("geometry").alias("_g0"),
    ).dropDuplicates(["way_id"])
    j = later.join(first_rows, "way_id")
    differs = (
        ~F.try_element_at("tags", F.lit("maxspeed")).eqNullSafe(F.col("_ms0"))
        | ~F.try_element_at("tags", F.lit("electrified")).eqNullSafe(F.col("_el0"))
        | ~F.col("geometry").eqNullSafe(F.col("_g0"))
    )
    changed = j.filter(differs).groupBy("way_id").agg(F.min("fetched_at").alias("first_change_at"))
    used = segs.select("route_id", "way_id").distinct()
    return used.join(changed, "way_id").select("route_id", "way_id", "first_change_at")


def way_components(ways: DataFrame) -> DataFrame:
    """The component of each way (its lowest way id) and how many ways it has."""
    points = ways.select("way_id", F.explode("geom").alias("p")).select("way_id", "p.x", "p.y").distinct()
    # Each way hangs on the lowest way at a vertex, so a busy junction gives no pairs.
    lowest = points.groupBy("x", "y").agg(F.min("way_id").alias("dst"))
    edges = points.join(lowest, ["x", "y"]).select(F.col("way_id").alias("src"), "dst")
    found = connected_components(edges)
    rows = ways.select("way_id").join(found.withColumnRenamed("node", "way_id"), "way_id", "left")
    rows = rows.select("way_id", F.coalesce("component", "way_id").alias("component_id"))
    sizes = rows.groupBy("component_id").agg(F.count("*").alias("n_ways"))
    return rows.join(sizes, "component_id").select("way_id", "component_id", "n_ways")
