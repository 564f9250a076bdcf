"""Runnable jobs: each takes ``(spark, source_dir)`` and returns its result DataFrame.

``source_dir`` is a folder holding the raw tables (``rail_ways.parquet``,
``rail_relations.parquet``, ``station_nodes.parquet``, ``survey_routes.parquet``,
``lidar_points.parquet``, ``dtm_tiles.parquet``, ``osm_responses.parquet``,
``delivered_files.parquet``). Each call builds what it needs
in a fresh folder below ``spark.checkpoint.dir`` and writes the tables named in
its description there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permway.operators import quality, raster
from permway.operators.spatial import points_in_polygon
from permway.plans import elevation, refresh, reports, running, stations
from permway.plans.network import RailNetwork
from permway.session import apply_recommended_conf, new_work_root, ship_package
from permway.sources import deliveries, osm
from permway.store import TableStore, row_count_summary
from permway.streaming import ingest

# A coarse outline of Czechia as (lon, lat), the default area of the ways load.
CZECHIA_OUTLINE = [
    (12.09, 50.32), (12.32, 50.17), (12.55, 50.40), (13.02, 50.50), (13.55, 50.71), (14.31, 51.05),
    (14.82, 50.87), (15.20, 50.98), (16.24, 50.67), (16.44, 50.29), (16.86, 50.47), (17.72, 50.32),
    (18.04, 50.00), (18.58, 49.91), (18.86, 49.52), (18.57, 49.49), (18.13, 49.08), (17.65, 48.85),
    (17.19, 48.86), (16.94, 48.62), (16.54, 48.81), (16.10, 48.75), (15.28, 48.99), (14.99, 49.00),
    (14.70, 48.58), (14.33, 48.56), (13.84, 48.77), (13.52, 48.97), (13.03, 49.30), (12.64, 49.43),
    (12.40, 49.75), (12.47, 49.99), (12.09, 50.32),
]


def open_network(spark: SparkSession, source_dir: str) -> RailNetwork:
    """A network build over ``source_dir`` with a fresh store below the checkpoint folder."""
    apply_recommended_conf(spark)
    ship_package(spark)
    return RailNetwork(spark, source_dir, TableStore(spark, new_work_root(spark)))


# --- OSM and survey loads ------------------------------------------------------------

def load_route_catalogue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route index from the catalogue relation: abandoned routes dropped, refs normalised.
    Writes ``route_index``, ``route_rejects`` and ``ref_normalization_report``."""
    net = open_network(spark, source_dir)
    net.route_rejects()
    net.ref_normalization_report()
    return net.route_index().select("route_id", "ref", "name")


def route_member_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One WGS 84 line per way member of each indexed route (table ``route_rails``)."""
    return open_network(spark, source_dir).route_rails().select("route_id", "member_pos", "way_id", "geom")


def load_rail_ways(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rail ways, first-loaded version kept (table ``ways``)."""
    net = open_network(spark, source_dir)
    net.way_tag_failures()
    return net.ways().select(*osm.WAY_COLUMNS)


def load_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named stations, halts and stops without duplicates (table ``stations``)."""
    return open_network(spark, source_dir).stations().select("station_id", "name", "lon", "lat")


def load_survey_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current valid survey delivery per catalogued route (table ``processed_routes``);
    invalid features are quarantined with reasons."""
    net = open_network(spark, source_dir)
    net.quarantined_features()
    return net.processed_routes().select("route_id", "feature_id", "n_parts", "n_points", "geom")


def way_tag_cast_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tag values of loaded ways that fail their declared type or length."""
    return open_network(spark, source_dir).way_tag_failures().select("way_id", "tag_name", "tag_value", "problem")


def station_duplicate_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each removed station with every lower-id station that removes it, and why."""
    return osm.duplicate_pairs(open_network(spark, source_dir).station_candidates())


def key_violation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values held by more than one row in the raw inputs."""
    net = open_network(spark, source_dir)
    raw = net.raw
    parts = [
        quality.key_violations(raw.rail_ways, "way_id", "rail_ways"),
        quality.key_violations(raw.rail_relations, "relation_id", "rail_relations"),
        quality.key_violations(raw.station_nodes, "node_id", "station_nodes"),
        quality.key_violations(raw.survey_routes, "route_id", "survey_routes"),
        quality.key_violations(raw.dtm_tiles, "rid", "dtm_tiles"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """References to routes absent from the route index."""
    net = open_network(spark, source_dir)
    index = net.route_index()
    survey_refs = net.raw.survey_routes.select(F.col("route_id").alias("ref_id"))
    catalogue_refs = (
        net.raw.rail_relations.filter(F.col("relation_id") == net.catalogue_id)
        .select(F.explode("members").alias("m")).filter(F.col("m.type") == "relation")
        .select(F.col("m.ref").alias("ref_id"))
    )
    return quality.orphans(survey_refs, index, "survey").unionByName(
        quality.orphans(catalogue_refs, index, "catalogue"))


def ways_within_boundary(spark: SparkSession, source_dir: str,
                         rings: list[list[tuple[float, float]]] | None = None) -> DataFrame:
    """Loaded rail ways with at least one vertex inside a boundary (default: Czechia's outline)."""
    rings = rings or [CZECHIA_OUTLINE]
    edges = [(r[i][0], r[i][1], r[i + 1][0], r[i + 1][1]) for r in rings for i in range(len(r) - 1)]
    edge_df = spark.createDataFrame(edges, "x0 double, y0 double, x1 double, y1 double")
    net = open_network(spark, source_dir)
    verts = net.ways().select("way_id", F.posexplode("geom").alias("i", "p")).select(
        "way_id", "i", F.col("p.x").alias("x"), F.col("p.y").alias("y"))
    flagged = points_in_polygon(verts, edge_df, ["way_id", "i"], ("x", "y"))
    g = flagged.groupBy("way_id").agg(
        F.sum(F.col("inside").cast("int")).cast("int").alias("n_inside"),
        F.count(F.lit(1)).cast("int").alias("n_vertices"),
    )
    return g.filter(F.col("n_inside") > 0)


def route_ref_normalization_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route refs that normalisation changes or nulls."""
    return open_network(spark, source_dir).ref_normalization_report()


def abandoned_and_rejected_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue routes left out of the index, with the reason."""
    return open_network(spark, source_dir).route_rejects().select("route_id", "reason")


def way_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rail way: fetches, versions, and attributes changed between first and last fetch."""
    return osm.way_version_history(open_network(spark, source_dir).raw.rail_ways)


def network_length_by_electrification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kilometres of rail ways per electrification value and voltage."""
    return reports.electrification_lengths(open_network(spark, source_dir).ways())


# --- route lines -----------------------------------------------------------------------

def build_route_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One merged 3D line per route (table ``route_lines``); unmergeable routes rejected."""
    net = open_network(spark, source_dir)
    net.route_line_rejects()
    return net.route_lines().select("route_id", "n_vertices", "geom")


def reproject_route_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route vertices in WGS 84."""
    return open_network(spark, source_dir).route_vertices()


def route_geodesic_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Geodesic (m) and planar (degrees) length of each route."""
    return open_network(spark, source_dir).route_lengths()


def build_even_route_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routes resampled to points about 10 m apart (table ``even_lines``)."""
    net = open_network(spark, source_dir)
    net.even_rejects()
    return net.even_lines()


# --- matching ---------------------------------------------------------------------------

def nearest_way_per_vertex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nearest speed-limited way of every route vertex, with no distance limit."""
    return open_network(spark, source_dir).nearest_ways()


def match_route_ways(spark: SparkSession, source_dir: str) -> DataFrame:
    """Way segments of constant speed along each route (table ``way_segments``)."""
    return open_network(spark, source_dir).way_segments()


def match_even_route_ways(spark: SparkSession, source_dir: str) -> DataFrame:
    """Way segments along the resampled routes."""
    return open_network(spark, source_dir).even_way_segments()


ROUTE_WAYS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(r BIGINT)
RETURNS TABLE (way_id BIGINT, route_id BIGINT, start_order INT, end_order INT)
RETURN SELECT way_id, route_id, start_order, end_order FROM {segments} WHERE route_id = r ORDER BY start_order, way_id
"""


def register_route_ways(net: RailNetwork, even: bool = False) -> None:
    """Publish the SQL table function ``route_ways(r)``: the way segments of one route in travel order.

    With ``even``, it is ``even_route_ways(r)`` over the resampled routes instead.
    """
    name, segments = ("even_route_ways", "even_way_segments") if even else ("route_ways", "way_segments")
    (net.even_way_segments() if even else net.way_segments()).createOrReplaceTempView(segments)
    net.spark.sql(ROUTE_WAYS_FUNCTION.format(name=name, segments=segments))


def route_ways_for_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table function ``route_ways(r)`` applied to every indexed route, in travel order."""
    net = open_network(spark, source_dir)
    register_route_ways(net)
    net.route_index().createOrReplaceTempView("route_index")
    return spark.sql(
        "SELECT t.way_id, t.route_id, t.start_order, t.end_order "
        "FROM route_index i, LATERAL route_ways(i.route_id) t ORDER BY t.route_id, t.start_order, t.way_id")


def route_electrification_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each route's segments per electrification value, greatest first (table ``route_tags``)."""
    return open_network(spark, source_dir).route_tags().orderBy("route_id", F.desc("tag_portion"), "tag_value")


def route_tag_shares_all_tags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route tag shares for all six way attributes."""
    return open_network(spark, source_dir).route_tags_all()


def route_speed_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every way segment with speed, electrification and start/end chainage."""
    return open_network(spark, source_dir).speed_profile()


def network_length_by_speed_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route kilometres per speed limit."""
    return reports.speed_bands(open_network(spark, source_dir).speed_profile())


def shared_route_sections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of routes matched to the same ways."""
    return reports.shared_sections(open_network(spark, source_dir).way_segments())


def unmatched_ways(spark: SparkSession, source_dir: str) -> DataFrame:
    """Speed-limited ways no vertex chose as nearest."""
    net = open_network(spark, source_dir)
    return reports.unmatched(net.ways(), net.nearest_ways())


def survey_osm_offset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance of each surveyed route from the nearest mapped ways."""
    return reports.osm_offset(open_network(spark, source_dir).nearest_ways())


def route_member_match_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Relation member ways against the ways map matching chose."""
    net = open_network(spark, source_dir)
    return reports.member_match_agreement(net.route_rails(), net.way_segments())


def stale_routes_after_way_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routes whose segments use a way refetched later with changed attributes."""
    net = open_network(spark, source_dir)
    return reports.stale_routes(net.raw.rail_ways, net.ways(), net.way_segments())


# --- stations -----------------------------------------------------------------------------

def stations_near_route_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """All (route vertex, station) pairs within 0.001 degrees."""
    return open_network(spark, source_dir).station_pairs().select("route_id", "idx", "station_id", "dist")


def place_route_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations of each route at their nearest vertex, by route and station; also published as view ``station_relation``."""
    rel = open_network(spark, source_dir).station_relation()
    rel.createOrReplaceTempView("station_relation")
    return rel.orderBy("route_id", "station_id")


def place_even_route_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each route's stations placed on its resampled line."""
    rel = open_network(spark, source_dir).even_station_relation()
    rel.createOrReplaceTempView("even_station_relation")
    return rel.orderBy("route_id", "station_id")


def route_station_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations in travel order with chainage and the gap to the next one."""
    return open_network(spark, source_dir).station_sequence()


def stations_off_network(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations no route passes within 0.001 degrees of."""
    net = open_network(spark, source_dir)
    return stations.off_network(net.stations(), net.station_pairs(), net.route_vertices(), net.materialize)


def junction_stations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations placed on two or more routes."""
    net = open_network(spark, source_dir)
    return stations.junctions(net.station_relation(), net.stations())


# --- running along routes ----------------------------------------------------------------

def route_curvature_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Turning angle and curve radius at every vertex of each surveyed route."""
    return open_network(spark, source_dir).route_curves()


def speed_limit_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Way segments whose speed limit is higher than the curves of the surveyed line allow."""
    net = open_network(spark, source_dir)
    return running.speed_conflicts(net.way_segments(), net.ways(), net.route_curves())


def station_running_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shortest running time from each station of a route to the next at the matched speed limits."""
    net = open_network(spark, source_dir)
    return running.running_times(net.station_sequence(), net.station_relation(), net.route_chainage(), net.nearest_ways())


def station_distances_from_hub(spark: SparkSession, source_dir: str, start: int | None = None) -> DataFrame:
    """Shortest distance by rail from a station (default: the one on the most routes) to all that can be reached."""
    net = open_network(spark, source_dir)
    sequence = net.station_sequence()
    start = running.busiest_station(sequence) if start is None else start
    return running.distances_from(sequence, start, net.materialize)


def station_spacing_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Neighbouring stations unusually close together or far apart for their route."""
    net = open_network(spark, source_dir)
    return running.spacing_outliers(net.station_sequence(), materialize=net.materialize)


# --- terrain --------------------------------------------------------------------------------

def rasterize_lidar_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """LiDAR heights burnt into a 5 m grid per sheet."""
    return open_network(spark, source_dir).lidar_cells().select("sheet", "row", "col", "z", "n_points")


def fill_terrain_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-filled 5 m grid cells."""
    return open_network(spark, source_dir).filled_cells()


TILE_COLUMNS = ["rid", "sheet", "ulx", "uly", "scale_x", "scale_y", "width", "height", "values"]


def tile_terrain_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    """The filled grid cut into numbered 32 x 32 tiles."""
    return open_network(spark, source_dir).terrain_tiles().select(*TILE_COLUMNS)


def build_terrain_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole terrain build (table ``terrain_tiles``), checked against its tile profile."""
    net = open_network(spark, source_dir)
    tiles = net.terrain_tiles()
    profile = raster.tile_profile(tiles, "dmr").first()
    if profile["n_bad"]:
        raise ValueError(f"terrain build produced {profile['n_bad']} malformed tiles")
    return tiles.select(*TILE_COLUMNS)


def terrain_tile_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of both tiled rasters: EU DTM and the built 5 m model."""
    net = open_network(spark, source_dir)
    return raster.tile_profile(net.dtm_tiles(), "dtm").unionByName(
        raster.tile_profile(net.terrain_tiles(), "dmr"))


def lidar_sheet_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sheet: point counts, repeats, extent and height range."""
    pts = open_network(spark, source_dir).raw.lidar_points
    per_point = pts.groupBy("sheet", "seq").agg(
        F.count(F.lit(1)).alias("n"), F.first("x").alias("x"), F.first("y").alias("y"), F.first("z").alias("z"))
    return per_point.groupBy("sheet").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_points"),
        (F.sum("n") - F.count(F.lit(1))).alias("n_repeated"),
        F.min("x").alias("min_x"), F.max("x").alias("max_x"),
        F.min("y").alias("min_y"), F.max("y").alias("max_y"),
        F.min("z").alias("min_z"), F.max("z").alias("max_z"),
        F.sum(F.when(F.col("z") == 0, 1).otherwise(0)).cast("long").alias("n_zero"),
    )


def sample_dmr_heights_at_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Height of the lowest covering 5 m tile under each route vertex."""
    return open_network(spark, source_dir).dmr_samples()


def sample_dtm_heights_at_vertices(spark: SparkSession, source_dir: str) -> DataFrame:
    """EU DTM heights from every covering tile under each route vertex."""
    return open_network(spark, source_dir).dtm_samples()


def route_terrain_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per route, vertices covered by each terrain model and those that get a height."""
    net = open_network(spark, source_dir)
    dmr = net.dmr_samples().groupBy("route_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_dmr"),
        F.count("value").cast("int").alias("n_dmr_value"))
    dtm_v = net.dtm_samples().groupBy("route_id", "idx").agg(
        F.max(F.col("rid").isNotNull().cast("int")).alias("c"), F.max(F.col("value").isNotNull().cast("int")).alias("v"))
    dtm = dtm_v.groupBy("route_id").agg(F.sum("c").cast("int").alias("n_dtm"),
                                        F.sum("v").cast("int").alias("n_dtm_value"))
    lines = net.route_lines().select("route_id", "n_vertices")
    return lines.join(dmr, "route_id", "left").join(dtm, "route_id", "left").select(
        "route_id", "n_vertices",
        F.coalesce("n_dmr", F.lit(0)).alias("n_dmr"), F.coalesce("n_dmr_value", F.lit(0)).alias("n_dmr_value"),
        F.coalesce("n_dtm", F.lit(0)).alias("n_dtm"), F.coalesce("n_dtm_value", F.lit(0)).alias("n_dtm_value"))


def station_terrain_heights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Terrain height at each station from the lowest covering 5 m tile."""
    from permway.functions import crs
    from permway.operators.spatial import tile_grid_size
    net = open_network(spark, source_dir)
    st = net.store.write("station_points_5514", crs.wgs84_to_krovak(
        net.stations().select("station_id", "lon", "lat"), "lon", "lat", "x", "y"))
    tiles = net.terrain_tiles()
    s = raster.sample_first_tile(st, ["station_id"], tiles, ("x", "y"), tile_grid_size(tiles))
    return s.join(st.select("station_id", "x", "y"), "station_id").select("station_id", "x", "y", "rid", "value")


# --- height profiles ----------------------------------------------------------------------------

def drape_routes_on_terrain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routes with terrain heights smoothed over 31 vertices (table ``draped_lines``)."""
    return open_network(spark, source_dir).draped_lines()


def drape_even_routes_on_terrain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resampled routes draped on the 5 m terrain, in WGS 84 (table ``even_draped_lines``)."""
    return open_network(spark, source_dir).even_draped_lines()


def correct_route_heights_from_dtm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Implausible heights repaired from the EU DTM and smoothed (table ``corrected_lines``)."""
    return open_network(spark, source_dir).corrected_lines()


def correct_even_route_heights_from_dtm(spark: SparkSession, source_dir: str) -> DataFrame:
    """DTM repair on the resampled routes, in WGS 84 (table ``even_corrected_lines``)."""
    return open_network(spark, source_dir).even_corrected_lines()


def elevation_corrections_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vertices whose surveyed height the DTM repair replaced or nulled."""
    return elevation.corrections_report(open_network(spark, source_dir).dtm_repair_rows())


def terrain_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and largest difference between the 5 m model and the EU DTM under each route."""
    net = open_network(spark, source_dir)
    dtm = net.dtm_samples().filter(F.col("value").isNotNull()).groupBy("route_id", "idx").agg(
        F.min_by("value", "rid").alias("dtm"))
    dmr = net.dmr_samples().filter(F.col("value").isNotNull()).select("route_id", "idx", F.col("value").alias("dmr"))
    j = dmr.join(dtm, ["route_id", "idx"]).withColumn("d", F.col("dmr") - F.col("dtm"))
    return j.groupBy("route_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_compared"),
        F.avg("d").alias("mean_diff"),
        F.max(F.abs("d")).alias("max_abs_diff"),
    )


def route_gradient_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gradient between consecutive draped points, in per mille, with chainage."""
    return open_network(spark, source_dir).gradient_profile().select(
        "route_id", "seq", "run_m", "rise_m", "gradient_permille", "chainage_m")


def steepest_routes_top10(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten routes with the steepest gradient over any 1 km stretch."""
    return elevation.steepest(open_network(spark, source_dir).gradient_profile())


def route_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One overview line per indexed route."""
    net = open_network(spark, source_dir)
    lines = net.route_lines().select("route_id", "n_vertices")
    n_st = net.station_relation().groupBy("route_id").agg(F.count(F.lit(1)).cast("int").alias("_n_st"))
    tags = net.route_tags()
    matched = tags.select("route_id").distinct().withColumn("_matched", F.lit(True))
    contact = tags.filter(F.col("tag_value") == "contact_line").groupBy("route_id").agg(
        F.max("tag_portion").alias("_pct"))
    draped = net.draped_lines().select("route_id", F.array_min(F.transform("geom", lambda p: p["z"])).alias("min_z"),
                                       F.array_max(F.transform("geom", lambda p: p["z"])).alias("max_z"))
    out = (
        net.route_index().select("route_id", "ref", "name")
        .join(net.route_lengths().select("route_id", "length_m"), "route_id", "left")
        .join(lines, "route_id", "left")
        .join(n_st, "route_id", "left")
        .join(matched, "route_id", "left")
        .join(contact, "route_id", "left")
        .join(draped, "route_id", "left")
    )
    merged = F.col("n_vertices").isNotNull()
    return out.select(
        "route_id", "ref", "name", "length_m", "n_vertices",
        F.when(merged, F.coalesce("_n_st", F.lit(0))).cast("int").alias("n_stations"),
        F.when(merged & F.col("_matched").isNotNull(), F.coalesce("_pct", F.lit(0.0))).alias("electrified_pct"),
        "min_z", "max_z",
    )


# --- incremental maintenance and streaming ------------------------------------------------------

def refresh_changed_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild lines, segments and shares of routes whose current survey feature is new or
    replaced since the stored build, replacing their old rows; returns the lines table."""
    net = open_network(spark, source_dir)
    return refresh.refresh_changed(net).select("route_id", "n_vertices", "geom")


def stream_route_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming ingest of survey deliveries keeping lines, segments and shares current."""
    return ingest.ingest_route_deliveries(open_network(spark, source_dir), source_dir, batch_bytes=ingest.BATCH_BYTES)


def stream_way_fetches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming ingest of way responses into the typed ways table."""
    net = open_network(spark, source_dir)
    return ingest.ingest_ways(spark, source_dir, net.store, batch_bytes=ingest.BATCH_BYTES).select(*osm.WAY_COLUMNS)


def stream_station_nodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming ingest of station nodes with duplicate removal."""
    net = open_network(spark, source_dir)
    return ingest.ingest_stations(spark, source_dir, net.store, batch_bytes=ingest.BATCH_BYTES).select("station_id", "name", "lon", "lat")


def stream_lidar_sheets_to_terrain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incremental terrain build: tiles of sheets that received points are rebuilt."""
    net = open_network(spark, source_dir)
    return ingest.ingest_lidar(spark, source_dir, net.store, batch_bytes=ingest.BATCH_BYTES)


def stream_relation_fetches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streaming ingest of relation responses into the route index and route rails."""
    net = open_network(spark, source_dir)
    return ingest.ingest_relations(spark, source_dir, net.store, batch_bytes=ingest.BATCH_BYTES).select("route_id", "ref", "name")


BUILD_STEPS = [
    "route_index", "route_rejects", "route_rails", "ways", "way_tag_failures", "stations",
    "processed_routes", "quarantined_features", "route_lines", "route_line_rejects", "route_vertices",
    "route_lengths", "even_lines", "even_rejects", "way_segments", "even_way_segments", "route_tags",
    "station_relation", "even_station_relation", "terrain_tiles", "draped_lines", "even_draped_lines",
    "corrected_lines", "even_corrected_lines",
]


def build_network_database(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full build of every table in dependency order; returns each table's row count."""
    net = open_network(spark, source_dir)
    for step in BUILD_STEPS:
        getattr(net, step)()
    profile = raster.tile_profile(net.terrain_tiles(), "dmr").first()
    if profile["n_bad"]:
        raise ValueError(f"terrain build produced {profile['n_bad']} malformed tiles")
    return row_count_summary(net.store, BUILD_STEPS)


# --- rejection reports ----------------------------------------------------------------------

def quarantined_survey_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Survey features that fail validation, with every rule they break."""
    return open_network(spark, source_dir).quarantined_features().select(
        "feature_id", "route_id", "loaded_at", "reasons")


def unmergeable_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current survey routes whose parts do not form one chain (gap, branch or ring)."""
    return open_network(spark, source_dir).route_line_rejects().select("route_id", "reason")


# --- responses and deliveries ------------------------------------------------------------------

def load_osm_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every way, node and relation of the usable raw OSM responses as a typed row; the
    others are stored with a reason."""
    from permway.sources import responses
    store = open_network(spark, source_dir).store
    raw = spark.read.parquet(f"{source_dir}/osm_responses.parquet")
    store.write("rejected_responses", responses.rejected_responses(raw))
    return store.write("osm_elements", responses.response_elements(raw))


def load_track_axes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The map routes table: one measured line per record of the delivered shapefiles; unfit
    records and archives are stored with a reason."""
    store = open_network(spark, source_dir).store
    delivered = spark.read.parquet(f"{source_dir}/delivered_files.parquet")
    records = store.write("track_axis_records", deliveries.read_track_axes(delivered))
    store.write("rejected_track_axes", records.where("reason is not null").select("file_id", "record", "reason"))
    return store.write("map_routes", records.where("reason is null").drop("reason"))


def load_terrain_sheets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every LiDAR sheet that is listed or delivered: loaded, missing or unreadable. The points
    are stored, and so are listed feeds that were never delivered."""
    store = open_network(spark, source_dir).store
    delivered = spark.read.parquet(f"{source_dir}/delivered_files.parquet")
    store.write("missing_feeds", deliveries.listed_sheets(delivered)[1])
    return deliveries.load_sheets(store, delivered)


def sheet_download_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives that the terrain registry's feeds list and that haven't been delivered yet."""
    delivered = spark.read.parquet(f"{source_dir}/delivered_files.parquet")
    present = delivered.select(F.element_at(F.split("path", "/"), -1).alias("filename"))
    return deliveries.listed_sheets(delivered)[0].join(present, "filename", "left_anti").select("url", "filename")


def decode_lidar_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points of all readable sheet archives, LAS or XYZ."""
    delivered = spark.read.parquet(f"{source_dir}/delivered_files.parquet")
    return deliveries.read_sheet_points(deliveries.sheet_archives(delivered))


def rail_network_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Connected networks of rail ways: ways belong together if they share a vertex, directly
    or through others."""
    return reports.way_components(open_network(spark, source_dir).ways())


# --- files ------------------------------------------------------------------------------------

def decode_terrain_rasters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered single-band GeoTIFFs as 128 x 128 tiles with georeference and row-major heights."""
    from permway.sources import files
    delivered = spark.read.parquet(f"{source_dir}/delivered_files.parquet")
    return files.decode_rasters(deliveries.raster_files(delivered))
