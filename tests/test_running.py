"""Curves, speeds, running times and distances along routes, against loops in plain Python."""

from __future__ import annotations

import heapq
import itertools
import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from permway.operators.numbering import medians
from permway.operators.sequence import range_minimum
from permway.plans import running
from permway.plans.network import RailNetwork
from permway.session import apply_recommended_conf, new_work_root
from permway.store import TableStore
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def net(spark):
    apply_recommended_conf(spark)
    return RailNetwork(spark, data_dir("sf0.01"), TableStore(spark, new_work_root(spark, "running-tests")))


def _by_route(df, *columns):
    out = defaultdict(list)
    for row in df.select("route_id", *columns).collect():
        out[row.route_id].append(tuple(row)[1:])
    return {k: sorted(v) for k, v in out.items()}


def _curve(a, b, c):
    if a == b or b == c:
        return None, None
    turn = math.degrees(abs(math.remainder(math.atan2(c[1] - b[1], c[0] - b[0]) - math.atan2(b[1] - a[1], b[0] - a[0]), math.tau)))
    if min(turn, 180 - turn) <= running.STRAIGHT:
        return turn, None
    return turn, math.dist(a, c) / (2 * math.sin(math.radians(turn)))  # law of sines


def test_curvature_of_known_lines(spark):
    circle = [(100 * math.cos(k / 9), 100 * math.sin(k / 9)) for k in range(20)]
    corner = [(0.0, 0.0), (5.0, 0.0), (5.0, 5.0), (5.0, 5.0), (5.0, 9.0), (5.0, 12.0), (5.0, 9.0)]
    lines = {1: circle, 2: circle[::-1], 3: corner, 4: [(1.0, 1.0)]}
    rows = [(r, k, *p) for r, line in lines.items() for k, p in enumerate(line)]
    got = _by_route(running.curvature(spark.createDataFrame(rows, "route_id long, idx long, x double, y double"), chunk=4),
                    "idx", "turn_deg", "radius_m")
    assert got[1][0] == (0, None, None) and got[1][19] == (19, None, None)
    assert all(abs(r - 100) < 1e-6 and abs(t - math.degrees(1 / 9)) < 1e-6 for _, t, r in got[1][1:-1])
    assert [v[1:] for v in got[1]] == [v[1:] for v in got[2][::-1]]
    assert [t for _, t, _ in got[3]] == [None, 90.0, None, None, 0.0, 180.0, None]
    assert [r for *_, r in got[3][2:]] == [None] * 5 and abs(got[3][1][2] - math.hypot(5, 5) / 2) < 1e-9
    assert got[4] == [(0, None, None)]


def test_range_minimum_equals_a_loop(spark):
    rng = random.Random(4)
    values = {(r, k): rng.choice([None, rng.random(), rng.random()]) for r in range(3) for k in range(5000)}
    ranges = []
    for k in range(300):
        a = rng.randrange(5000)
        ranges.append((k, rng.randrange(4), a, min(4999, a + rng.choice([0, 1, 15, 16, 300, 4999]))))
    rows = spark.createDataFrame([(*k, v) for k, v in values.items()], "r long, idx long, v double")
    got = range_minimum(spark.createDataFrame(ranges, "id long, r long, a int, b int"), rows, ["r"], ("a", "b"), "idx", "v", "low")
    expected = {}
    for k, r, a, b in ranges:
        found = [v for j in range(a, b + 1) if (v := values.get((r, j))) is not None]
        if found:
            expected[k] = min(found)
    assert {r.id: r.low for r in got.collect()} == expected


def test_speed_conflicts_equal_a_loop(net):
    points = _by_route(net.route_vertices_5514(), "idx", "x", "y")
    speeds = {r.way_id: r.maxspeed for r in net.ways().collect()}
    expected = {}
    for s in net.way_segments().collect():
        line = [p[1:] for p in points[s.route_id]]
        radii = [_curve(*line[k - 1 : k + 2])[1] for k in range(max(1, s.start_order), min(len(line) - 1, s.end_order + 1))]
        if radii := [r for r in radii if r]:
            allowed = 3.6 * math.sqrt(running.LATERAL_ACCELERATION * min(radii))
            if speeds[s.way_id] > allowed:
                expected[s.route_id, s.way_id, s.start_order, s.end_order] = (min(radii), allowed)
    got = {tuple(r)[:4]: r for r in running.speed_conflicts(net.way_segments(), net.ways(), net.route_curves()).collect()}
    assert got.keys() == expected.keys() and got
    for key, (radius, allowed) in expected.items():
        assert got[key].min_radius_m == pytest.approx(radius, rel=1e-4) and got[key].allowed_kmh == pytest.approx(allowed, rel=1e-4)


@pytest.mark.parametrize("closed", [False, True])
def test_running_times_equal_a_loop(net, closed):
    # In the second case some vertices get no limit, or one of 0.
    limit = F.when(F.col("idx").between(60, 64), F.when(F.col("route_id") % 2 == 0, 0)).otherwise(F.col("maxspeed"))
    nearest = net.nearest_ways().withColumn("maxspeed", limit) if closed else net.nearest_ways()
    if closed:
        from permway.plans.matching import despiked
        speed = {(r.route_id, r.idx): r.d_speed for r in despiked(nearest).collect()}
    else:
        limits, speed = {r.way_id: r.maxspeed for r in net.ways().collect()}, {}
        for s in net.way_segments().collect():
            speed |= {(s.route_id, k): limits[s.way_id] for k in range(s.start_order, s.end_order + 1)}
    chain = {(r.route_id, r.idx): r.chain_m for r in net.route_chainage().collect()}
    order = {(r.route_id, r.station_id): r.station_order for r in net.station_relation().collect()}
    rows = running.running_times(net.station_sequence(), net.station_relation(), net.route_chainage(), nearest, chunk=64).collect()
    assert len(rows) == net.station_sequence().filter("gap_m is not null").count()
    assert any(r.run_seconds is None for r in rows) == closed and any(r.run_seconds for r in rows)
    for r in rows:
        vertices = range(order[r.route_id, r.station_id], order[r.route_id, r.next_station_id])
        limits_here = [speed.get((r.route_id, k)) for k in vertices]
        if all(v and v > 0 for v in limits_here):
            seconds = sum((chain[r.route_id, k + 1] - chain[r.route_id, k]) * 3.6 / v for k, v in zip(vertices, limits_here))
            assert r.run_seconds == pytest.approx(seconds, abs=1e-6)
        else:
            assert r.run_seconds is None


def _dijkstra(stops, start):
    links, routes = defaultdict(list), defaultdict(list)
    for route, seq, station, chain in stops:
        routes[route].append((seq, station, chain))
    for line in routes.values():
        for (_, a, c), (_, b, d) in itertools.pairwise(sorted(line)):
            links[a].append((b, d - c))
            links[b].append((a, d - c))
    done, queue = {}, [(0.0, start)]
    while queue:
        d, station = heapq.heappop(queue)
        if station not in done:
            done[station] = d
            for other, length in links[station]:
                heapq.heappush(queue, (d + length, other))
    return done


@pytest.mark.parametrize("seed", [1, 2])
def test_distances_equal_dijkstra_on_random_networks(spark, seed):
    rng, stops = random.Random(seed), []
    for route in range(25):
        chain = 0.0
        for seq, station in enumerate(rng.sample(range(120), rng.randint(1, 9)), 1):
            stops.append((route, seq, station, chain))
            chain += rng.choice([0.0, rng.random() * 1000])
    sequence = spark.createDataFrame(stops, "route_id long, seq int, station_id long, chainage_m double")
    start = running.busiest_station(sequence)
    got = {r.station_id: r.distance_m for r in running.distances_from(sequence, start, chunk=3).collect()}
    assert got == pytest.approx(_dijkstra(stops, start), abs=1e-5)
    assert running.busiest_station(sequence.limit(0)) is None
    assert running.distances_from(sequence.limit(0), None).count() == 0


def test_hub_distances_of_the_network(net):
    sequence = net.station_sequence()
    start = running.busiest_station(sequence)
    stops = [tuple(r) for r in sequence.select("route_id", "seq", "station_id", "chainage_m").collect()]
    got = {r.station_id: r.distance_m for r in running.distances_from(sequence, start, net.materialize).collect()}
    assert got == pytest.approx(_dijkstra(stops, start), abs=1e-4) and len(got) > 2


def test_medians_of_odd_and_even_groups(spark):
    rng = random.Random(3)
    groups = {k: [rng.choice([1.0, 2.0, rng.random() * 9]) for _ in range(n)] for k, n in enumerate([1, 2, 3, 4, 7, 100, 501])}
    rows = [(k, v) for k, values in groups.items() for v in [*values, None]] + [(99, None)]
    got = {r.k: r.m for r in medians(spark.createDataFrame(rows, "k long, v double"), ["k"], "v", "m").collect()}
    assert got == pytest.approx({k: statistics.median(v) for k, v in groups.items()})


def test_spacing_outliers_equal_a_loop(net):
    expected = set()
    for route, stops in _by_route(net.station_sequence(), "seq", "station_id", "gap_m").items():
        gaps = [g for *_, g in stops if g is not None]
        for (seq, station, gap), (_, after, _) in itertools.pairwise(stops):
            typical = statistics.median(gaps)
            if gap * 3 < typical or gap > 3 * typical:
                expected.add((route, seq, station, after, "close" if gap < typical else "far"))
    rows = running.spacing_outliers(net.station_sequence(), materialize=net.materialize).drop("gap_m", "typical_m").collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected) > 0
