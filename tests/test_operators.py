"""Small hand-computed cases for the building blocks."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from permway.functions import crs, tags
from permway.functions.geometry import flip_coordinates
from permway.operators import merge, raster, sequence
from permway.operators.quality import key_violations
from permway.operators.spatial import _cells_in_reach, nearest_segment, points_in_polygon, radius_join
from permway.plans import elevation, matching
from permway.sources import osm


def _segments(spark, ways, speeds):
    rows = [(1, i, w, speeds[w]) for i, w in enumerate(ways)]
    df = spark.createDataFrame(rows, "route_id long, idx int, way_id long, maxspeed int")
    out = matching.segments(df).collect()
    return sorted((r.way_id, r.start_order, r.end_order) for r in out)


SPEEDS = {1: 80, 2: 40, 3: 80}


@pytest.mark.parametrize("ways, expected", [
    ([1, 1, 2, 1, 1], [(1, 0, 4)]),
    ([1, 2, 2, 1], [(1, 0, 0), (1, 3, 3), (2, 1, 2)]),
    ([2, 1, 1], [(1, 1, 2), (2, 0, 0)]),
    ([1, 2, 1, 2, 1], [(1, 0, 1), (1, 3, 4), (2, 2, 2)]),
    ([1, 2, 3], [(1, 0, 1), (3, 2, 2)]),
    ([1, 3, 1], [(1, 0, 2), (3, 1, 1)]),
])
def test_segmentation_cases(spark, ways, expected):
    assert _segments(spark, ways, SPEEDS) == expected


def test_segmentation_is_independent_of_chunk_size(spark):
    rnd = random.Random(7)
    ways = [rnd.choice([1, 2, 3]) for _ in range(300)]
    rows = [(5, i, w, SPEEDS[w]) for i, w in enumerate(ways)]
    df = spark.createDataFrame(rows, "route_id long, idx int, way_id long, maxspeed int")
    small = sorted(tuple(r) for r in matching.segments(df, chunk=16).collect())
    big = sorted(tuple(r) for r in matching.segments(df).collect())
    assert small == big


def test_running_sum_across_chunks(spark):
    df = spark.createDataFrame([(1, i, float(i)) for i in range(50)] + [(2, i, 1.0) for i in range(7)],
                               "k long, idx int, v double")
    out = sequence.running_sum(df, ["k"], ["idx"], F.col("v"), "s", F.floor(F.col("idx") / 8))
    got = {(r.k, r.idx): r.s for r in out.collect()}
    assert got[(1, 49)] == sum(range(50))
    assert got[(2, 6)] == 7.0
    excl = sequence.running_sum(df, ["k"], ["idx"], F.col("v"), "s", F.floor(F.col("idx") / 8), inclusive=False)
    assert {(r.k, r.idx): r.s for r in excl.collect()}[(1, 9)] == sum(range(9))


def test_trailing_mean_ignores_nulls(spark):
    df = spark.createDataFrame([(1, 0, None), (1, 1, 10.0), (1, 2, None), (1, 3, 20.0)],
                               "route_id long, pos long, v double")
    out = sequence.trailing_mean(df, ["route_id"], "pos", "v", 30, "m", chunk=2)
    assert [r.m for r in out.orderBy("pos").collect()] == [None, 10.0, 10.0, 15.0]


def test_tag_shares_round_half_away_and_two_no_rows(spark):
    segs = spark.createDataFrame([(1, w, i, i) for i, w in enumerate([10, 11, 12, 13])],
                                 "route_id long, way_id long, start_order int, end_order int")
    ways = spark.createDataFrame([(10, "contact_line"), (11, "contact_line"), (12, "no"), (13, None)],
                                 "way_id long, electrified string")
    out = sorted((r.tag_value, r.tag_portion) for r in matching.tag_shares(segs, ways).collect())
    assert out == [("contact_line", 50.0), ("no", 25.0), ("no", 25.0)]
    segs32 = spark.createDataFrame([(1, 10 if i == 0 else 12, i, i) for i in range(32)],
                                   "route_id long, way_id long, start_order int, end_order int")
    shares = {r.tag_value: r.tag_portion for r in matching.tag_shares(segs32, ways).collect()}
    assert shares["contact_line"] == 3.13


def test_ref_normalization(spark):
    df = spark.createDataFrame([(None,), ("-",), ("010",), ("0 10",), ("32 1",), ("S 1",)], "r string")
    got = [r[0] for r in df.select(tags.normalize_ref(F.col("r"))).collect()]
    assert got == [None, None, "010", "10", "321", None]


def test_integer_tags(spark):
    df = spark.createDataFrame([("80",), ("80;100",), (None,), (" 60",), ("100 km/h",), ("3 000",), ("-5",)], "v string")
    got = [r[0] for r in df.select(tags.parse_int(F.col("v"))).collect()]
    assert got == [80, None, None, 60, None, None, -5]


def test_height_repair_rule(spark):
    df = spark.createDataFrame([(300.0, 200.0), (301.0, 200.0), (49.0, 60.0), (50.0, 60.0), (300.0, None), (10.0, None)],
                               "z double, v double")
    got = [r[0] for r in df.select(elevation.corrected_height(F.col("z"), F.col("v"))).collect()]
    assert got == [300.0, 200.0, 60.0, 50.0, 300.0, None]


def test_station_dedupe_is_neither_greedy_nor_transitive(spark):
    # 1 is near 2 and 2 is near 3, but 1 is not near 3: only 1 stays.
    a = spark.createDataFrame([(1, "a", 0.0, 0.0), (2, "b", 0.0009, 0.0), (3, "c", 0.0018, 0.0)],
                              "station_id long, name string, lon double, lat double")
    assert [r.station_id for r in osm.dedupe_stations(a).collect()] == [1]
    # 3 is near 1 and 2, but 1 is not near 2: 1 and 2 stay.
    b = spark.createDataFrame([(1, "a", 0.0, 0.0), (2, "b", 0.0018, 0.0), (3, "c", 0.0009, 0.0)],
                              "station_id long, name string, lon double, lat double")
    assert sorted(r.station_id for r in osm.dedupe_stations(b).collect()) == [1, 2]


def _merge(spark, parts):
    pts = [[{"x": float(x), "y": float(y), "z": float(z), "m": 1.0} for x, y, z in p] for p in parts]
    df = spark.createDataFrame([(1, pts)], "route_id long, geom array<array<struct<x:double,y:double,z:double,m:double>>>")
    order = merge.part_order(df)
    rej = merge.rejected(order).collect()
    if rej:
        return rej[0].reason
    v = merge.merged_vertices(df, order).orderBy("idx").collect()
    return [(r.x, r.y, r.z) for r in v]


def test_merge_reverses_parts(spark):
    # A->B, C->B, C->D gives A B C D.
    got = _merge(spark, [[(0, 0, 1), (1, 0, 2)], [(2, 0, 3), (1, 0, 9)], [(2, 0, 4), (3, 0, 5)]])
    assert [p[:2] for p in got] == [(0, 0), (1, 0), (2, 0), (3, 0)]
    assert got[1][2] == 2.0  # the junction keeps the earlier part's point


def test_routes_are_merged_in_several_tasks(spark):
    df = spark.createDataFrame([(k, [[(0.0, 0.0), (1.0, float(k))]]) for k in range(40)],
                               "route_id long, geom array<array<struct<x:double,y:double>>>")
    tasks = merge.part_order(df).select("route_id", F.spark_partition_id().alias("task")).collect()
    assert len(tasks) == 40 and len({r.task for r in tasks}) > 1


def test_merge_rejects_gap_branch_ring(spark):
    assert _merge(spark, [[(0, 0, 0), (1, 0, 0)], [(2, 0, 0), (3, 0, 0)]]) == "gap"
    assert _merge(spark, [[(0, 0, 0), (1, 0, 0)], [(1, 0, 0), (2, 0, 0)], [(1, 0, 0), (1, 1, 0)]]) == "branch"
    assert _merge(spark, [[(0, 0, 0), (1, 0, 0)], [(1, 0, 0), (0, 0, 0)]]) == "ring"


def test_merge_direction_follows_most_parts(spark):
    got = _merge(spark, [[(3, 0, 0), (2, 0, 0)], [(2, 0, 0), (1, 0, 0)], [(0, 0, 0), (1, 0, 0)]])
    assert [p[0] for p in got] == [3, 2, 1, 0]


def test_radius_join_equals_brute_force(spark):
    rnd = random.Random(3)
    left = [(i, rnd.uniform(0, 0.01), rnd.uniform(0, 0.01)) for i in range(120)]
    right = [(j, rnd.uniform(0, 0.01), rnd.uniform(0, 0.01)) for j in range(80)]
    ldf = spark.createDataFrame(left, "a long, ax double, ay double")
    rdf = spark.createDataFrame(right, "b long, bx double, by double")
    got = {(r.a, r.b) for r in radius_join(ldf, rdf, 0.001, ("ax", "ay"), ("bx", "by")).collect()}
    want = {(a, b) for a, ax, ay in left for b, bx, by in right if math.sqrt((ax - bx) ** 2 + (ay - by) ** 2) <= 0.001}
    assert got == want


def test_nearest_segment_equals_brute_force_including_far_points(spark):
    rnd = random.Random(11)
    segs = []
    for k in range(40):
        ax, ay = rnd.uniform(0, 0.05), rnd.uniform(0, 0.05)
        segs.append((k, ax, ay, ax + rnd.uniform(-0.003, 0.003), ay + rnd.uniform(-0.003, 0.003)))
    pts = [(i, rnd.uniform(-2, 2), rnd.uniform(-2, 2)) for i in range(60)]
    pts += [(100 + i, rnd.uniform(0, 0.05), rnd.uniform(0, 0.05)) for i in range(60)]
    sdf = spark.createDataFrame(segs, "sid long, ax double, ay double, bx double, by double")
    pdf = spark.createDataFrame(pts, "pid long, px double, py double")
    got = {r.pid: (r.sid, r.dist) for r in nearest_segment(
        pdf, sdf, ["pid"], ("px", "py"), ("ax", "ay", "bx", "by"), ["sid"], cell=0.001).collect()}

    def dist(p, s):
        _, px, py = p
        _, ax, ay, bx, by = s
        dx, dy = bx - ax, by - ay
        t = ((px - ax) * dx + (py - ay) * dy) / (dx * dx + dy * dy)
        t = min(max(t, 0.0), 1.0)
        return math.hypot(px - (ax + t * dx), py - (ay + t * dy))

    for p in pts:
        best = min(segs, key=lambda s: (dist(p, s), s[0]))
        sid, d = got[p[0]]
        assert abs(d - dist(p, best)) < 1e-12
        assert sid == best[0] or abs(dist(p, segs[sid]) - dist(p, best)) < 1e-12


def test_far_point_meets_only_segments_within_reach(spark):
    # Ten thousand pieces of line along the x axis, and a point one degree above its start.
    segs = spark.range(10_000).select(
        F.col("id").alias("sid"), (F.col("id") * 0.001).alias("ax"), F.lit(0.0).alias("ay"),
        ((F.col("id") + 1) * 0.001).alias("bx"), F.lit(0.0).alias("by"))
    far = spark.createDataFrame([(1, 0.0, 1.0)], "pid long, px double, py double")
    steps = {}

    def keep(name, df):
        steps[name] = df.checkpoint()
        return steps[name]

    got = nearest_segment(far, segs, ["pid"], ("px", "py"), ("ax", "ay", "bx", "by"), ["sid"], materialize=keep).collect()
    assert [(r.sid, r.dist) for r in got] == [(0, 1.0)]
    reach = _cells_in_reach(far.withColumnsRenamed({"px": "_px", "py": "_py"}), steps["nearest_occupied"],
                            ["pid"], [], 0.001, 8, 10.0, keep).count()
    assert reach < 500


def test_terrain_grid_spreads_over_tasks_and_tiles_keep_gaps(spark):
    grids = spark.createDataFrame([("a", 0.0, 0.0, 5, 70)], "sheet string, ulx double, uly double, width int, height int")
    grid = raster.full_grid(grids)
    assert grid.count() == 350
    assert grid.select(F.spark_partition_id()).distinct().count() > 1
    cells = spark.createDataFrame([("a", 1, 2, 7.0), ("a", 33, 4, 8.0)], "sheet string, row int, col int, z double")
    tiles = {r.rid: r for r in raster.tile(cells, grids, 5.0, 4).collect()}
    assert len(tiles) == 36
    assert tiles[1]["values"] == [7.0 if k == 6 else None for k in range(16)]
    assert tiles[18]["values"] == [None, 8.0, None, None]  # rows 32 to 35, last column
    assert tiles[36]["values"] == [None, None]  # two rows are left at the end


def test_point_in_polygon_edges_count_inside(spark):
    square = [(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)]
    edges = spark.createDataFrame([(square[i] + square[i + 1]) for i in range(4)],
                                  "x0 double, y0 double, x1 double, y1 double")
    pts = spark.createDataFrame([(1, 0.5, 0.5), (2, 1.5, 0.5), (3, 1.0, 0.5), (4, 0.0, 0.0)],
                                "id long, x double, y double")
    got = {r.id: r.inside for r in points_in_polygon(pts, edges, ["id"], ("x", "y")).collect()}
    assert got == {1: True, 2: False, 3: True, 4: True}


def test_krovak_and_laea_known_answers(spark):
    lat = 50 + 12 / 60 + 32.442 / 3600
    lon = 16 + 50 / 60 + 59.179 / 3600
    df = spark.createDataFrame([(lon, lat)], "lon double, lat double")
    r = crs.bessel_to_krovak(df, "lon", "lat").first()
    assert abs(r.x - -568991.00) < 0.02 and abs(r.y - -1050538.63) < 0.02
    r = crs.wgs84_to_laea(spark.createDataFrame([(5.0, 50.0)], "lon double, lat double"), "lon", "lat").first()
    assert abs(r.x3035 - 3962799.45) < 0.02 and abs(r.y3035 - 2999718.85) < 0.02


def test_krovak_round_trip(spark):
    pts = spark.createDataFrame([(-742119.305, -1043217.127), (-867512.727, -1162147.244), (-560000.0, -1100000.0)],
                                "x double, y double")
    back = crs.wgs84_to_krovak(crs.krovak_to_wgs84(pts, "x", "y"), "lon", "lat", "x2", "y2").collect()
    for r in back:
        assert abs(r.x2 - r.x) < 0.02 and abs(r.y2 - r.y) < 0.02


def test_geodesic_distance(spark):
    df = spark.createDataFrame([(0.0, 0.0, 1.0, 0.0), (14.0, 50.0, 14.0, 50.0)], "a double, b double, c double, d double")
    got = [r.s for r in crs.with_geodesic_distance(df, "a", "b", "c", "d", "s").collect()]
    assert abs(got[0] - 111319.49079327357) < 1e-6
    assert got[1] == 0.0


def test_flipped_coordinates_swap_x_and_y_only(spark):
    df = spark.createDataFrame([([(1.0, 2.0, 3.0), (4.0, 5.0, None)],)], "g array<struct<x:double,y:double,z:double>>")
    assert [tuple(p) for p in df.select(flip_coordinates(F.col("g")).alias("g")).first().g] == [(2.0, 1.0, 3.0), (5.0, 4.0, None)]


@pytest.mark.parametrize("most_broadcast", [10, 0])
def test_key_check_moves_rows_of_repeated_keys_only(spark, most_broadcast):
    rows = [(k, [float(k)] * 3) for k in range(50)] + [(7, [7.0] * 3), (7, [None, 1.0]), (8, [8.0] * 3), (None, []), (None, [])]
    df = spark.createDataFrame(rows, "rid long, values array<double>")
    out = key_violations(df, "rid", "tiles", most_broadcast)
    assert sorted(map(tuple, out.collect())) == [("tiles", 7, 3, 2), ("tiles", 8, 2, 1)]
    plan = out._jdf.queryExecution().sparkPlan().toString()
    assert ("BroadcastHashJoin" in plan) == (most_broadcast > 0)


def test_gaps_are_filled_alike_whatever_the_block_size(spark):
    rng = random.Random(5)
    known = {(r, c): rng.uniform(1, 9) for r in range(23) for c in range(31) if rng.random() < 0.05}
    cells = spark.createDataFrame([("a", r, c, z) for (r, c), z in known.items()], "sheet string, row int, col int, z double")
    grids = spark.createDataFrame([("a", 0.0, 0.0, 31, 23)], "sheet string, ulx double, uly double, width int, height int")
    want = {}
    for r in range(23):
        for c in range(31):
            near = []
            for down, right in ((0, -1), (0, 1), (-1, 0), (1, 0)):
                near += [(d, z) for d in range(1, 7) if (z := known.get((r + d * down, c + d * right))) is not None][:1]
            if (r, c) in known:
                want[r, c] = known[r, c], False
            elif near:
                want[r, c] = sum(z / d for d, z in near) / sum(1 / d for d, _ in near), True
    for side in (6, 8, 64):
        got = {(x.row, x.col): (x.z, x.filled) for x in raster.fill_gaps(cells, grids, 6, side).collect()}
        assert got.keys() == want.keys()
        assert all(got[k][1] == want[k][1] and abs(got[k][0] - want[k][0]) < 1e-9 for k in want)


def test_last_point_of_a_cell_wins_and_repeats_count_once_in_any_batch(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "2")
    try:
        points = [("a", 1, 0.0, 0.0, 5.0), ("a", 2, 1.0, -1.0, 6.0), ("a", 2, 1.0, -1.0, 6.0), ("a", 2, 1.0, -1.0, 6.0), ("a", 3, 2.0, -2.0, 7.0),
                  ("a", 4, 700.0, -3.0, 8.0), ("a", 5, 701.0, -3.0, 0.0), ("b", 1, 9.0, 9.0, 4.0)]
        df = spark.createDataFrame(points, "sheet string, seq long, x double, y double, z double")
        got = {tuple(r) for r in raster.rasterize(df, raster.sheet_grids(df)).collect()}
    finally:
        spark.conf.set(key, before)
    assert got == {("a", 0, 0, 7.0, 3), ("a", 0, 140, None, 2), ("b", 0, 0, 4.0, 1)}


def test_points_are_sorted_by_square_not_one_by_one(spark):
    rows = [("s", k, -900000.0 + k % 700, -1150000.0 - k % 300, 100.0 + k) for k in range(30000)]
    points = spark.createDataFrame(rows, "sheet string, seq long, x double, y double, z double").coalesce(2)
    packed = {}

    def keep(name, df):
        packed[name] = df.checkpoint()
        return packed[name]

    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    cells = raster.rasterize(points, raster.sheet_grids(points), materialize=keep)
    assert cells.agg(F.sum("n_points")).first()[0] == 30000
    assert packed["packed_cells"].count() <= 2 * 2  # the sheet has two squares, and two tasks read it
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
