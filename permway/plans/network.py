"""The railway network build: every product, each materialised once in a table store.

:class:`RailNetwork` reads the raw tables of a source folder and builds the
products in dependency order, on demand. Each product is written to the store
the first time it is asked for and read back from there afterwards, so shared
inputs (route vertices, matched segments, terrain tiles) are computed once
and their lineage is cut.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permway.functions import crs
from permway.operators import raster
from permway.operators.spatial import tile_grid_size
from permway.plans import elevation, matching, routes, running, stations
from permway.sources import osm, survey
from permway.sources.tables import RawTables
from permway.store import TableStore


#: Tables that are refreshed route by route, and so dealt out by route.
ROUTE_TABLES = ("route_lines", "way_segments", "route_tags")


def _cached(fn: Callable[["RailNetwork"], DataFrame]):
    name = fn.__name__
    by = ["route_id"] if name in ROUTE_TABLES else []

    def wrapper(self: "RailNetwork") -> DataFrame:
        if name not in self._memo:
            self._memo[name] = self.store.write(name, fn(self), by)
        return self._memo[name]

    wrapper.__name__ = name
    wrapper.__doc__ = fn.__doc__
    return wrapper


class RailNetwork:
    """Products of one source folder, stored below ``store``."""

    def __init__(self, spark: SparkSession, source_dir: str, store: TableStore,
                 catalogue_id: int = osm.CATALOGUE_ID):
        self.spark = spark
        self.raw = RawTables(spark, source_dir)
        self.store = store
        self.catalogue_id = catalogue_id
        self._memo: dict[str, DataFrame] = {}
        self._steps = 0

    def materialize(self, name: str, df: DataFrame) -> DataFrame:
        """Write an intermediate result (a search level, say) and read it back."""
        self._steps += 1
        return self.store.write(f"_steps/{self._steps:04d}_{name}", df)

    # --- OSM loads ----------------------------------------------------------------
    @_cached
    def route_status(self) -> DataFrame:
        """Catalogue routes with their chosen row, normalised ref and status."""
        return osm.classify_routes(self.raw.rail_relations, self.catalogue_id)

    def route_index(self) -> DataFrame:
        """The route index (insert-if-absent: a stored route keeps its values)."""
        if "route_index" not in self._memo:
            self._memo["route_index"] = self.store.append_new(
                "route_index", osm.route_index(self.route_status()), ["route_id"])
        return self._memo["route_index"]

    @_cached
    def route_rejects(self) -> DataFrame:
        """Catalogue routes left out, less those that have reached the index since."""
        return osm.rejected_routes(self.route_status()).join(self.route_index(), "route_id", "left_anti")

    @_cached
    def ref_normalization_report(self) -> DataFrame:
        """Route numbers that normalisation changes, or nulls as they can't be parsed."""
        return osm.ref_normalization_report(self.route_status())

    def route_rails(self) -> DataFrame:
        """Member rails of indexed routes, with load-order ids; loaded routes are skipped."""
        if "route_rails" not in self._memo:
            lines = osm.member_lines(self.route_status(), self.route_index())
            stored = self.store.read("route_rails")
            base = 0
            if stored is not None:
                lines = lines.join(stored.select("route_id").distinct(), "route_id", "left_anti")
                base = stored.agg(F.coalesce(F.max("gid"), F.lit(0))).first()[0]
            with_ids = osm.with_load_order_ids(lines, base, self.materialize)
            self._memo["route_rails"] = self.store.append_new("route_rails", with_ids, ["route_id", "member_pos"])
        return self._memo["route_rails"]

    def ways(self) -> DataFrame:
        """The typed ways table (insert-if-absent by way id)."""
        if "ways" not in self._memo:
            self._memo["ways"] = self.store.append_new("ways", osm.typed_ways(self.raw.rail_ways), ["way_id"])
        return self._memo["ways"]

    @_cached
    def way_tag_failures(self) -> DataFrame:
        return osm.tag_cast_failures(self.raw.rail_ways)

    def station_candidates(self) -> DataFrame:
        """Named nodes of all loads so far (insert-if-absent), before duplicates go."""
        if "station_candidates" not in self._memo:
            self._memo["station_candidates"] = self.store.append_new(
                "station_candidates", osm.station_candidates(self.raw.station_nodes), ["station_id"])
        return self._memo["station_candidates"]

    @_cached
    def stations(self) -> DataFrame:
        """Named stations after removing duplicates by name or distance."""
        return osm.dedupe_stations(self.station_candidates())

    # --- survey routes ---------------------------------------------------------------
    @_cached
    def validated_features(self) -> DataFrame:
        return survey.validate_features(self.raw.survey_routes, self.route_index())

    @_cached
    def processed_routes(self) -> DataFrame:
        """The current valid delivery of every catalogued route."""
        return survey.current_routes(self.validated_features())

    @_cached
    def quarantined_features(self) -> DataFrame:
        return survey.quarantined(self.validated_features())

    @_cached
    def part_order(self) -> DataFrame:
        return routes.merge_routes(self.processed_routes())[1]

    @_cached
    def route_vertices_5514(self) -> DataFrame:
        """Merged route vertices in EPSG 5514, 0-based ``idx``."""
        from permway.operators import merge
        return merge.merged_vertices(self.processed_routes().select("route_id", "geom"), self.part_order())

    @_cached
    def route_lines(self) -> DataFrame:
        return routes.lines_from_vertices(self.route_vertices_5514(), self.processed_routes())

    @_cached
    def route_line_rejects(self) -> DataFrame:
        from permway.operators import merge
        return merge.rejected(self.part_order())

    @_cached
    def route_vertices(self) -> DataFrame:
        """Merged route vertices in WGS 84."""
        return routes.to_wgs84(self.route_vertices_5514())

    @_cached
    def route_chainage(self) -> DataFrame:
        return routes.chainage(self.route_vertices())

    @_cached
    def route_lengths(self) -> DataFrame:
        return routes.lengths(self.route_chainage())

    @_cached
    def even_points(self) -> DataFrame:
        """Points about 10 m apart along every route, WGS 84, 0-based ``idx``."""
        return routes.even_points(self.route_chainage(), self.route_lengths())[0]

    @_cached
    def even_rejects(self) -> DataFrame:
        return routes.even_points(self.route_chainage(), self.route_lengths())[1]

    @_cached
    def even_lines(self) -> DataFrame:
        lines = routes.assemble_line(self.even_points(), ["route_id"], "idx", ["lon", "lat", "z"])
        return lines.select("route_id", F.col("n_vertices").alias("n_points"), F.transform(
            "geom", lambda p: F.struct(p["lon"].alias("x"), p["lat"].alias("y"), p["z"].alias("z"))).alias("geom"))

    # --- map matching ------------------------------------------------------------------
    @_cached
    def nearest_ways(self) -> DataFrame:
        return matching.nearest_ways(self.route_vertices(), self.ways(), self.materialize)

    @_cached
    def even_nearest_ways(self) -> DataFrame:
        return matching.nearest_ways(self.even_points(), self.ways(), self.materialize)

    @_cached
    def way_segments(self) -> DataFrame:
        return matching.segments(self.nearest_ways())

    @_cached
    def even_way_segments(self) -> DataFrame:
        return matching.segments(self.even_nearest_ways())

    @_cached
    def route_tags(self) -> DataFrame:
        return matching.tag_shares(self.way_segments(), self.ways(), ("electrified",))

    @_cached
    def route_tags_all(self) -> DataFrame:
        return matching.tag_shares(self.way_segments(), self.ways(), matching.ALL_TAGS)

    @_cached
    def speed_profile(self) -> DataFrame:
        seg = self.way_segments().join(self.ways().select("way_id", "maxspeed", "electrified"), "way_id")
        ch = self.route_chainage().select("route_id", "idx", "chain_m")
        j = seg.join(ch.select("route_id", F.col("idx").alias("start_order"), F.col("chain_m").alias("start_m")),
                     ["route_id", "start_order"]).join(
            ch.select("route_id", F.col("idx").alias("end_order"), F.col("chain_m").alias("end_m")),
            ["route_id", "end_order"])
        return j.select("route_id", "way_id", "start_order", "end_order", "maxspeed", "electrified",
                        "start_m", "end_m")

    @_cached
    def route_curves(self) -> DataFrame:
        """Turning angle and curve radius at every vertex of the surveyed lines."""
        return running.curvature(self.route_vertices_5514())

    # --- stations ------------------------------------------------------------------------
    @_cached
    def station_pairs(self) -> DataFrame:
        return stations.near_pairs(self.route_vertices(), self.stations())

    @_cached
    def station_relation(self) -> DataFrame:
        return stations.place(self.station_pairs())

    @_cached
    def even_station_relation(self) -> DataFrame:
        return stations.place_on_points(self.station_relation(), self.stations(), self.even_points(),
                                        self.materialize)

    @_cached
    def station_sequence(self) -> DataFrame:
        """Stations of each route in travel order."""
        return stations.sequence(self.station_relation(), self.route_chainage(), self.stations())

    # --- terrain ---------------------------------------------------------------------------
    @_cached
    def lidar_grids(self) -> DataFrame:
        return raster.sheet_grids(self.raw.lidar_points)

    @_cached
    def lidar_cells(self) -> DataFrame:
        return raster.rasterize(self.raw.lidar_points, self.lidar_grids(), materialize=self.materialize)

    def _filled(self, as_blocks: bool) -> DataFrame:
        blocks = raster.rasterize(self.raw.lidar_points, self.lidar_grids(), as_blocks=True, materialize=self.materialize)
        return raster.fill_gaps(blocks, self.lidar_grids(), as_blocks=as_blocks)

    @_cached
    def filled_cells(self) -> DataFrame:
        return self._filled(as_blocks=False)

    @_cached
    def terrain_tiles(self) -> DataFrame:
        """The terrain model. Filled squares and tiles are one job: no grid is stored in between."""
        return raster.tile(self._filled(as_blocks=True), self.lidar_grids(), materialize=self.materialize)

    def dtm_tiles(self) -> DataFrame:
        return self.raw.dtm_tiles

    @_cached
    def dmr_samples(self) -> DataFrame:
        pts = self.route_vertices_5514().select("route_id", (F.col("idx") + 1).alias("idx"), "x", "y")
        tiles = self.terrain_tiles()
        return elevation.dmr_samples(pts, tiles, tile_grid_size(tiles))

    @_cached
    def dtm_samples(self) -> DataFrame:
        pts = self.route_vertices().select("route_id", (F.col("idx") + 1).alias("idx"), "lon", "lat")
        tiles = self.dtm_tiles()
        return elevation.dtm_samples(pts, tiles, tile_grid_size(tiles))

    def _vertices_1based(self) -> DataFrame:
        return self.route_vertices_5514().select("route_id", (F.col("idx") + 1).alias("idx"), "x", "y", "z")

    @_cached
    def smoothed_points(self) -> DataFrame:
        """Covered route vertices with their smoothed terrain height, which may be NULL."""
        return elevation.drape(self.dmr_samples(), self._vertices_1based())

    def draped_points(self) -> DataFrame:
        return self.smoothed_points().filter(F.col("z").isNotNull())

    @_cached
    def draped_lines(self) -> DataFrame:
        return elevation.draped_lines(self.smoothed_points())

    def _even_1based(self) -> DataFrame:
        return self.even_points().select("route_id", (F.col("idx") + 1).alias("idx"), "lon", "lat", "z")

    @_cached
    def even_points_5514(self) -> DataFrame:
        return crs.wgs84_to_krovak(self._even_1based(), "lon", "lat", "x", "y")

    @_cached
    def even_draped_lines(self) -> DataFrame:
        pts = self.even_points_5514()
        tiles = self.terrain_tiles()
        samples = elevation.dmr_samples(pts.select("route_id", "idx", "x", "y"), tiles, tile_grid_size(tiles))
        return elevation.draped_lines(elevation.drape(samples, pts, xy=("lon", "lat")))

    @_cached
    def dtm_repair_rows(self) -> DataFrame:
        return elevation.repair_rows(self.dtm_samples(), self._vertices_1based())

    @_cached
    def corrected_lines(self) -> DataFrame:
        return elevation.correct(self.dtm_repair_rows(), self._vertices_1based())

    @_cached
    def even_dtm_repair_rows(self) -> DataFrame:
        tiles = self.dtm_tiles()
        samples = elevation.dtm_samples(self._even_1based(), tiles, tile_grid_size(tiles))
        return elevation.repair_rows(samples, self._even_1based())

    @_cached
    def even_corrected_lines(self) -> DataFrame:
        return elevation.correct(self.even_dtm_repair_rows(), self._even_1based(), xy=("lon", "lat"))

    @_cached
    def gradient_profile(self) -> DataFrame:
        return elevation.gradient(self.draped_points())
