"""OpenStreetMap loads: the route catalogue, route member rails, rail ways and stations.

Responses are already stored as tables (one row per element per fetch). A load
keeps, per element, the row with the earliest ``fetched_at``: it is an
insert-if-absent, so a stored element is never replaced and loading the same
responses twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permway.functions import tags as T
from permway.functions.geometry import latlon_line
from permway.operators.numbering import Materialize, checkpointed, running_offsets
from permway.operators.spatial import radius_join

CATALOGUE_ID = 1000000000007
ROUTE_REF_MAX = 6
ROUTE_NAME_MAX = 200
STATION_KINDS = ("station", "halt", "stop")
STATION_RADIUS = 0.001


def first_fetch(df: DataFrame, key: str) -> DataFrame:
    """Per key, the row with the earliest ``fetched_at`` (rows equal there are copies)."""
    cols = df.columns
    return (
        df.groupBy(key)
        .agg(F.min_by(F.struct(*cols), F.col("fetched_at")).alias("_row"))
        .select("_row.*")
    )


# --- route catalogue ---------------------------------------------------------------

def catalogue_refs(relations: DataFrame, catalogue_id: int = CATALOGUE_ID) -> DataFrame:
    """Distinct route relation ids listed by every page of the catalogue relation,
    with how many member entries carry each."""
    members = (
        relations.filter(F.col("relation_id") == catalogue_id)
        .select(F.explode("members").alias("m"))
        .filter(F.col("m.type") == "relation")
        .select(F.col("m.ref").alias("route_id"))
    )
    return members.filter(F.col("route_id").isNotNull()).groupBy("route_id").agg(
        F.count(F.lit(1)).alias("n_refs"))


def classify_routes(relations: DataFrame, catalogue_id: int = CATALOGUE_ID) -> DataFrame:
    """Every catalogue route with its chosen row and status.

    Status is checked in order: ``absent`` (no row), ``abandoned`` (tag exactly
    ``yes``), ``no_name``, ``too_long`` (ref over 6 or name over 200 characters
    after normalisation), else ``ok``.
    """
    refs = catalogue_refs(relations, catalogue_id).select("route_id")
    routes = relations.join(refs.withColumnRenamed("route_id", "relation_id"), "relation_id", "left_semi")
    chosen = first_fetch(routes, "relation_id").withColumnRenamed("relation_id", "route_id")
    raw_ref = T.tag("tags", "ref")
    name = T.tag("tags", "name")
    out = refs.join(chosen, "route_id", "left").select(
        "route_id",
        "fetched_at",
        "tags",
        "members",
        raw_ref.alias("raw_ref"),
        T.normalize_ref(raw_ref).alias("ref"),
        name.alias("name"),
    )
    status = (
        F.when(F.col("fetched_at").isNull(), F.lit("absent"))
        .when(T.tag("tags", "abandoned").eqNullSafe("yes"), F.lit("abandoned"))
        .when(F.col("name").isNull(), F.lit("no_name"))
        .when((F.length("ref") > ROUTE_REF_MAX) | (F.length("name") > ROUTE_NAME_MAX), F.lit("too_long"))
        .otherwise(F.lit("ok"))
    )
    return out.withColumn("status", status)


def route_index(classified: DataFrame) -> DataFrame:
    """The route index: ``route_id, ref, name`` of every accepted route."""
    return classified.filter(F.col("status") == "ok").select("route_id", "ref", "name")


def rejected_routes(classified: DataFrame) -> DataFrame:
    """Catalogue routes left out of the index, with the reason."""
    return classified.filter(F.col("status") != "ok").select("route_id", F.col("status").alias("reason"))


def ref_normalization_report(classified: DataFrame) -> DataFrame:
    """Refs that normalisation changes or nulls, over chosen, non-abandoned routes."""
    outcome = T.ref_outcome(F.col("raw_ref"))
    return (
        classified.filter(F.col("status").isin("ok", "no_name", "too_long"))
        .withColumn("outcome", outcome)
        .filter(F.col("outcome") != "kept")
        .select("route_id", "raw_ref", "ref", "outcome")
    )


def member_lines(classified: DataFrame, index: DataFrame) -> DataFrame:
    """One WGS 84 line per way member of each indexed route, in member order.

    ``member_pos`` counts way members only; members without geometry give an
    empty line.
    """
    ways_only = F.filter("members", lambda m: m["type"] == "way")
    return (
        classified.join(index.select("route_id"), "route_id", "left_semi")
        .select("route_id", F.posexplode(ways_only).alias("member_pos", "m"))
        .select(
            "route_id",
            F.col("member_pos").cast("int").alias("member_pos"),
            F.col("m.ref").alias("way_id"),
            latlon_line(F.col("m.geometry")).alias("geom"),
        )
    )


def with_load_order_ids(rows: DataFrame, base: int = 0, materialize: Materialize = checkpointed) -> DataFrame:
    """Add ``gid``: serial ids in load order (route, then member position), from ``base + 1``.

    Offsets come from a per-route count table, which is added up in ranges of routes.
    """
    counts = rows.groupBy("route_id").agg(F.count(F.lit(1)).alias("_n"))
    offsets = running_offsets(counts, ["route_id"], F.col("_n"), "_off", materialize).drop("_n")
    return rows.join(offsets, "route_id").withColumn(
        "gid", F.lit(base) + F.col("_off") + F.col("member_pos") + 1).drop("_off")


# --- rail ways -----------------------------------------------------------------------

def rail_rows(ways: DataFrame) -> DataFrame:
    return ways.filter(T.tag("tags", "railway") == "rail")


def typed_ways(ways: DataFrame) -> DataFrame:
    """The ways table: first-fetched ``railway=rail`` ways with six typed tag columns."""
    first = first_fetch(rail_rows(ways).select("way_id", "fetched_at", "tags", "geometry"), "way_id")
    return first.select(
        "way_id",
        T.bounded_text(T.tag("tags", "electrified")).alias("electrified"),
        T.parse_int(T.tag("tags", "voltage")).alias("voltage"),
        T.bounded_text(T.tag("tags", "gauge")).alias("gauge"),
        T.parse_int(T.tag("tags", "maxspeed")).alias("maxspeed"),
        T.parse_int(T.tag("tags", "tracks")).alias("tracks"),
        T.bounded_text(T.tag("tags", "usage")).alias("usage"),
        latlon_line("geometry").alias("geom"),
        "fetched_at",
    )


WAY_COLUMNS = ["way_id", "electrified", "voltage", "gauge", "maxspeed", "tracks", "usage", "geom"]


def tag_cast_failures(ways: DataFrame) -> DataFrame:
    """Tag values of loaded ways that fail their type (``not_integer``) or length (``too_long``)."""
    first = first_fetch(rail_rows(ways).select("way_id", "fetched_at", "tags"), "way_id")
    entries = F.array(*[
        F.struct(F.lit(name).alias("tag_name"), T.tag("tags", name).alias("tag_value"))
        for name in T.WAY_TAGS
    ])
    exploded = first.select("way_id", F.explode(entries).alias("t")).select("way_id", "t.*")
    v = F.col("tag_value")
    problem = (
        F.when(F.col("tag_name").isin(*T.INTEGER_TAGS) & ~T.is_integer_text(v), F.lit("not_integer"))
        .when(F.col("tag_name").isin(*T.TEXT_TAGS) & (F.length(v) > T.TEXT_TAG_MAX_LENGTH), F.lit("too_long"))
    )
    return exploded.filter(v.isNotNull()).withColumn("problem", problem).filter(F.col("problem").isNotNull())


def way_version_history(ways: DataFrame) -> DataFrame:
    """Per rail way: fetches, first and last version, and what changed between them."""
    rows = rail_rows(ways).dropDuplicates(["way_id", "fetched_at"])
    agg = rows.groupBy("way_id").agg(
        F.count_distinct("fetched_at").cast("int").alias("n_fetches"),
        F.min_by(F.struct("version", "tags", "geometry"), "fetched_at").alias("first"),
        F.max_by(F.struct("version", "tags", "geometry"), "fetched_at").alias("last"),
    )
    keys = F.array_distinct(F.concat(F.map_keys("first.tags"), F.map_keys("last.tags")))
    changed = F.array_sort(F.filter(
        keys,
        lambda k: ~F.try_element_at(F.col("first.tags"), k).eqNullSafe(F.try_element_at(F.col("last.tags"), k)),
    ))
    return agg.select(
        "way_id",
        "n_fetches",
        F.col("first.version").alias("first_version"),
        F.col("last.version").alias("last_version"),
        changed.alias("changed_tags"),
        (~F.col("first.geometry").eqNullSafe(F.col("last.geometry"))).alias("geometry_changed"),
    )


# --- stations ---------------------------------------------------------------------------

def station_candidates(nodes: DataFrame) -> DataFrame:
    """Named station, halt and stop nodes, first fetch per node: ``station_id, name, lon, lat``."""
    named = nodes.filter(
        F.col("tags").isNotNull()
        & T.tag("tags", "railway").isin(*STATION_KINDS)
        & T.tag("tags", "name").isNotNull()
    )
    return first_fetch(named, "node_id").select(
        F.col("node_id").alias("station_id"),
        T.tag("tags", "name").alias("name"),
        "lon",
        "lat",
    )


def _near_pairs(cands: DataFrame, radius: float) -> DataFrame:
    a = cands.select(F.col("station_id").alias("removed_id"), F.col("lon").alias("_lon_a"),
                     F.col("lat").alias("_lat_a"))
    b = cands.select(F.col("station_id").alias("by_id"), F.col("lon").alias("_lon_b"),
                     F.col("lat").alias("_lat_b"))
    return radius_join(a, b, radius, ("_lon_a", "_lat_a"), ("_lon_b", "_lat_b"), dist="distance",
                       extra=lambda j: F.col("by_id") < F.col("removed_id"))


def duplicate_ids(cands: DataFrame, radius: float = STATION_RADIUS) -> DataFrame:
    """Ids that some lower id matches by exact name or by lying within ``radius`` degrees.

    Judged against all candidates, including removed ones. The name rule needs
    only the lowest id per name, so no pairs are formed for it.
    """
    lowest = cands.groupBy("name").agg(F.min("station_id").alias("_lowest"))
    by_name = cands.join(lowest, "name").filter(F.col("station_id") > F.col("_lowest")).select("station_id")
    by_distance = _near_pairs(cands, radius).select(F.col("removed_id").alias("station_id"))
    return by_name.unionByName(by_distance).distinct()


def dedupe_stations(cands: DataFrame, radius: float = STATION_RADIUS) -> DataFrame:
    """Stations that survive the duplicate rule."""
    return cands.join(duplicate_ids(cands, radius), "station_id", "left_anti")


def duplicate_pairs(cands: DataFrame, radius: float = STATION_RADIUS) -> DataFrame:
    """Every (removed, lower id) pair that removes a station, with the rule(s) that hold."""
    a = cands.select(F.col("station_id").alias("removed_id"), "name", F.col("lon").alias("_lon_a"),
                     F.col("lat").alias("_lat_a"))
    b = cands.select(F.col("station_id").alias("by_id"), "name", F.col("lon").alias("_lon_b"),
                     F.col("lat").alias("_lat_b"))
    same = a.join(b, "name").filter(F.col("by_id") < F.col("removed_id")).select(
        "removed_id", "by_id", F.lit(True).alias("same_name"),
        F.sqrt((F.col("_lon_a") - F.col("_lon_b")) ** 2 + (F.col("_lat_a") - F.col("_lat_b")) ** 2).alias("d1"))
    near = _near_pairs(cands, radius).select("removed_id", "by_id", F.lit(True).alias("near"),
                                             F.col("distance").alias("d2"))
    both = same.join(near, ["removed_id", "by_id"], "full")
    return both.select(
        "removed_id",
        "by_id",
        F.coalesce("same_name", F.lit(False)).alias("same_name"),
        F.coalesce("near", F.lit(False)).alias("near"),
        F.coalesce("d2", "d1").alias("distance"),
    )
