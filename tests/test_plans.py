"""Plan shapes: no Cartesian products or nested loops between inputs, and pruned scans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from permway.operators import raster
from permway.operators.spatial import covering_tiles, radius_join
from permway.plans import matching, stations
from permway.plans.network import RailNetwork
from permway.session import apply_recommended_conf, new_work_root
from permway.sources import osm
from permway.sources.tables import read_table
from permway.store import TableStore
from tests.conftest import data_dir


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def assert_no_loops(df):
    text = plan_text(df)
    assert "CartesianProduct" not in text
    assert "NestedLoopJoin" not in text
    return text


@pytest.fixture(scope="module")
def net(spark):
    return RailNetwork(spark, data_dir("sf0.01"), TableStore(spark, new_work_root(spark, "plans")))


def test_radius_join_is_an_equi_join(net):
    assert_no_loops(stations.near_pairs(net.route_vertices(), net.stations()))
    cands = net.station_candidates()
    a = cands.select(F.col("station_id").alias("a"), F.col("lon").alias("ax"), F.col("lat").alias("ay"))
    b = cands.select(F.col("station_id").alias("b"), F.col("lon").alias("bx"), F.col("lat").alias("by"))
    assert_no_loops(radius_join(a, b, 0.001, ("ax", "ay"), ("bx", "by"), extra=lambda j: F.col("b") < F.col("a")))


def test_station_duplicates_plan(net):
    assert_no_loops(osm.duplicate_pairs(net.station_candidates()))
    assert_no_loops(osm.dedupe_stations(net.station_candidates()))


def test_tile_cover_join_moves_footprints_only(net):
    tiles = net.terrain_tiles()
    pts = net.route_vertices_5514().select("route_id", "idx", "x", "y")
    cover = covering_tiles(pts, tiles.select("rid", "ulx", "uly", "scale_x", "scale_y", "width", "height"),
                           ("x", "y"), 160.0)
    text = assert_no_loops(cover)
    assert "values" not in text
    assert_no_loops(raster.sample_first_tile(pts, ["route_id", "idx"], tiles, ("x", "y"), 160.0))


def test_segments_and_windows_are_partitioned(net):
    text = assert_no_loops(matching.segments(net.nearest_ways()))
    assert "Window" in text
    assert "SinglePartition" not in text


def test_gap_fill_windows_are_per_grid_line(net):
    text = assert_no_loops(raster.fill_gaps(net.lidar_cells(), net.lidar_grids()))
    assert "SinglePartition" not in text


def test_way_scan_prunes_unused_columns(spark):
    df = osm.typed_ways(read_table(spark, data_dir("sf0.01"), "rail_ways"))
    scan = [line for line in plan_text(df).splitlines() if line.startswith("ReadSchema")]
    assert scan and all("edited_at" not in line and "version" not in line for line in scan)


def test_profile_filters_reach_the_scan(spark):
    pts = read_table(spark, data_dir("sf0.01"), "lidar_points").filter(F.col("sheet") == "HUBC00")
    text = plan_text(raster.sheet_grids(pts))
    assert "PushedFilters: [IsNotNull(sheet), EqualTo(sheet,HUBC00)]" in text


def test_rows_that_grow_when_read_are_not_sent_to_every_task(spark, tmp_path):
    apply_recommended_conf(spark)
    spark.range(300).select("id", F.sequence(F.lit(0), F.lit(2000)).alias("n")).write.parquet(f"{tmp_path}/lines")
    points = lambda: spark.read.parquet(f"{tmp_path}/lines").select("id", F.explode("n").alias("k"))
    joined = points().join(points().withColumn("twice", 2 * F.col("k")), ["id", "k"]).agg(F.sum("twice"))
    assert joined.first()[0] == 300 * 2000 * 2001
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()


def test_points_are_dealt_out_once_on_their_way_to_tiles(spark):
    points = read_table(spark, data_dir("sf0.001"), "lidar_points")
    grids = raster.sheet_grids(points).checkpoint()
    blocks = raster.fill_gaps(raster.rasterize(points, grids, as_blocks=True), grids, as_blocks=True)
    plan = assert_no_loops(raster.tile(blocks, grids)).splitlines()
    shuffles = [line for line in plan if "hashpartitioning(" in line and "(_part#" not in line]  # that one has a row per sheet
    assert len(shuffles) == 2  # of points, then of squares
