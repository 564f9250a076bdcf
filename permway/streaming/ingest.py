"""Structured Streaming ingests that keep the network tables current.

Each ingest reads a folder of Parquet files as a stream (file arrival order
is free) and merges every micro-batch into the stored tables with
``foreachBatch``. The streaming checkpoint records which files were read, and
a marker per finished batch makes a replayed batch a no-op, so a stopped
ingest resumes without losing or repeating a batch. Every merge is also
idempotent on its own: re-applying a batch changes nothing.

The final tables equal the batch loads over the same rows, whatever order
the rows arrive in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permway.operators import raster
from permway.operators.numbering import checkpointed
from permway.plans.network import RailNetwork
from permway.plans.refresh import built_features, changed_routes, refresh_routes
from permway.sources import osm, survey
from permway.sources.tables import SCHEMAS
from permway.store import TableStore


#: Size of a batch for folders with many waiting files. Every batch has fixed costs and
#: rebuilds all that it touches, so many small ones take far longer than a few large ones.
BATCH_BYTES = 2 << 30


def read_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None,
                files_per_batch: int = 1, batch_bytes: int | None = None) -> DataFrame:
    """A stream over the Parquet files, or folders of part files, in ``folder`` matching ``glob`` (default ``<table>*.parquet``).

    With ``batch_bytes`` a batch takes as many files as make up that size, whatever their number.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if batch_bytes is None else ("maxBytesPerTrigger", batch_bytes)
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option(*limit)
        .parquet(f"{folder}/{glob or f'{table}*.parquet'}")
    )


def run_batches(stream: DataFrame, store: TableStore, name: str,
                handle: Callable[[DataFrame, int], None]) -> None:
    """Run ``handle`` on every micro-batch until the available files are consumed.

    Of the versions that the batches write, the last two of each table stay.
    """
    earlier = store.n_written()

    def apply(batch: DataFrame, batch_id: int) -> None:
        mark = f"{name}/batch-{batch_id:08d}"
        if store.has_mark(mark):
            return
        handle(batch, batch_id)
        store.mark(mark)
        store.drop_replaced(earlier)

    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# --- ways ------------------------------------------------------------------------------

def ingest_ways(spark: SparkSession, folder: str, store: TableStore, glob: str | None = None,
                batch_bytes: int | None = None) -> DataFrame:
    """Merge way responses into the ways table: per way the earliest fetch wins, even one
    that arrives late. Also keeps the tag cast failure report current."""
    def handle(batch: DataFrame, _bid: int) -> None:
        rows = osm.rail_rows(batch)
        keys = rows.select("way_id").distinct()
        stored = store.read_near("stream_way_rows", keys)
        if stored is not None:
            rows = stored.join(keys, "way_id", "left_semi").unionByName(rows)
        store.replace_keys("stream_way_rows", osm.first_fetch(rows, "way_id"), ["way_id"], keys)
        merged = store.read_near("stream_way_rows", keys).join(keys, "way_id", "left_semi")
        store.replace_keys("stream_ways", osm.typed_ways(merged), ["way_id"], keys)
        store.replace_keys("stream_way_tag_failures", osm.tag_cast_failures(merged), ["way_id"], keys)

    run_batches(read_stream(spark, folder, "rail_ways", glob, batch_bytes=batch_bytes), store, "ways", handle)
    return store.read("stream_ways")


# --- stations ----------------------------------------------------------------------------

def ingest_stations(spark: SparkSession, folder: str, store: TableStore, glob: str | None = None,
                    batch_bytes: int | None = None) -> DataFrame:
    """Merge station nodes and remove duplicates again over all candidates, so a late lower
    id can remove a station already stored."""
    def handle(batch: DataFrame, _bid: int) -> None:
        named = batch.filter(
            F.col("tags").isNotNull()
            & F.try_element_at("tags", F.lit("railway")).isin(*osm.STATION_KINDS)
            & F.try_element_at("tags", F.lit("name")).isNotNull())
        stored = store.read("stream_station_rows")
        merged = named if stored is None else stored.unionByName(named)
        merged = store.write("stream_station_rows", osm.first_fetch(merged, "node_id"))
        store.write("stream_stations", osm.dedupe_stations(osm.station_candidates(merged)))

    run_batches(read_stream(spark, folder, "station_nodes", glob, batch_bytes=batch_bytes), store, "stations", handle)
    return store.read("stream_stations")


# --- relations -----------------------------------------------------------------------------

def ingest_relations(spark: SparkSession, folder: str, store: TableStore, glob: str | None = None,
                     catalogue_id: int = osm.CATALOGUE_ID, batch_bytes: int | None = None) -> DataFrame:
    """Hold relation rows until their catalogue page arrives, and keep the route index and
    route rails of affected routes current."""
    def handle(batch: DataFrame, _bid: int) -> None:
        rows = store.append_new("stream_relation_rows", batch.dropDuplicates(["relation_id", "fetched_at"]),
                                ["relation_id", "fetched_at"], by=["relation_id"])
        touched = batch.select(F.col("relation_id").alias("route_id")).unionByName(
            osm.catalogue_refs(batch.filter(F.col("relation_id") == catalogue_id), catalogue_id).select("route_id")
        ).distinct()
        relations = touched.withColumnRenamed("route_id", "relation_id")
        classified = osm.classify_routes(
            store.read_near("stream_relation_rows", relations).join(relations, "relation_id", "left_semi")
            .unionByName(rows.filter(F.col("relation_id") == catalogue_id)), catalogue_id)
        classified = classified.join(touched, "route_id", "left_semi")
        index = osm.route_index(classified)
        store.replace_keys("stream_route_index", index, ["route_id"], touched)
        lines = osm.member_lines(classified, index)
        store.replace_keys("stream_route_rails", lines, ["route_id"], touched)

    run_batches(read_stream(spark, folder, "rail_relations", glob, batch_bytes=batch_bytes), store, "relations", handle)
    return store.read("stream_route_index")


# --- LiDAR ------------------------------------------------------------------------------------

def ingest_lidar(spark: SparkSession, folder: str, store: TableStore, glob: str | None = None,
                 batch_bytes: int | None = None) -> DataFrame:
    """Rebuild the tiles of every sheet that received points, from all its points so far."""
    def handle(batch: DataFrame, _bid: int) -> None:
        store.append_new("stream_lidar_points", batch.dropDuplicates(["sheet", "seq"]), ["sheet", "seq"], by=["sheet"])
        sheets = batch.select("sheet").distinct()
        pts = store.read_near("stream_lidar_points", sheets).join(sheets, "sheet", "left_semi")
        grids = checkpointed("grids", raster.sheet_grids(pts))
        blocks = raster.rasterize(pts, grids, as_blocks=True)
        tiles = raster.tile(raster.fill_gaps(blocks, grids, as_blocks=True), grids).select(
            "sheet", "br", "bc", "ulx", "uly", "width", "height", "values")
        store.replace_keys("stream_terrain_tiles", tiles, ["sheet"], sheets)

    run_batches(read_stream(spark, folder, "lidar_points", glob, batch_bytes=batch_bytes), store, "lidar", handle)
    return store.read("stream_terrain_tiles")


# --- survey routes --------------------------------------------------------------------------------

def ingest_route_deliveries(net: RailNetwork, folder: str, glob: str | None = None,
                            batch_bytes: int | None = None) -> DataFrame:
    """Validate arriving survey features, keep the current delivery per route and refresh
    the lines, segments and shares of routes whose current delivery changed."""
    store = net.store

    def handle(batch: DataFrame, _bid: int) -> None:
        validated = survey.validate_features(batch, net.route_index())
        store.append_new("stream_quarantine", survey.quarantined(validated), ["feature_id"])
        candidates = survey.current_routes(validated)
        stored = store.read("stream_processed_routes")
        if stored is not None:
            candidates = survey.newer_than(candidates, stored)
        candidates = net.materialize("delivery_candidates", candidates)
        if stored is None:
            processed = store.write("stream_processed_routes", candidates, ["route_id"])
        else:
            processed = store.replace_keys("stream_processed_routes", candidates, ["route_id"],
                                           candidates.select("route_id"))
        refresh_routes(net, processed, changed_routes(processed, built_features(net)))

    run_batches(read_stream(net.spark, folder, "survey_routes", glob, batch_bytes=batch_bytes), store, "deliveries", handle)
    lines = store.read("route_lines")
    if lines is None:
        return net.spark.createDataFrame([], "route_id bigint, n_vertices int, "
                                             "geom array<struct<x:double,y:double,z:double>>")
    return lines.select("route_id", "n_vertices", "geom")
