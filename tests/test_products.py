"""Products checked against brute-force Python over the same inputs (sf0.01 and the odd rows).

Each check recomputes a product from the rows of its input tables with plain
loops, sharing none of the grid, chunking or window logic of the jobs.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from permway import jobs
from permway.plans.network import RailNetwork
from permway.session import new_work_root
from permway.store import TableStore
from tests.conftest import data_dir

A, INV_F = 6378137.0, 298.257223563


def vincenty(lon1, lat1, lon2, lat2):
    """WGS 84 geodesic distance in metres (Vincenty's inverse formula, iterated to convergence)."""
    f = 1 / INV_F
    b = A * (1 - f)
    L = math.radians(lon2 - lon1)
    u1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    u2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    su1, cu1, su2, cu2 = math.sin(u1), math.cos(u1), math.sin(u2), math.cos(u2)
    lam = L
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cu2 * sl, cu1 * su2 - su1 * cu2 * cl)
        if ss == 0:
            return 0.0
        cs = su1 * su2 + cu1 * cu2 * cl
        sigma = math.atan2(ss, cs)
        sa = cu1 * cu2 * sl / ss
        c2a = 1 - sa * sa
        c2sm = cs - 2 * su1 * su2 / c2a if c2a else 0.0
        C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev, lam = lam, L + (1 - C) * f * sa * (sigma + C * ss * (c2sm + C * cs * (-1 + 2 * c2sm * c2sm)))
        if abs(lam - prev) < 1e-14:
            break
    u2_ = c2a * (A * A - b * b) / (b * b)
    Ac = 1 + u2_ / 16384 * (4096 + u2_ * (-768 + u2_ * (320 - 175 * u2_)))
    Bc = u2_ / 1024 * (256 + u2_ * (-128 + u2_ * (74 - 47 * u2_)))
    ds = Bc * ss * (c2sm + Bc / 4 * (cs * (-1 + 2 * c2sm ** 2) - Bc / 6 * c2sm * (-3 + 4 * ss ** 2) * (-3 + 4 * c2sm ** 2)))
    return b * Ac * (sigma - ds)


def seg_dist(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else ((px - ax) * dx + (py - ay) * dy) / l2
    if t <= 0:
        cx, cy = ax, ay
    elif t >= 1:
        cx, cy = bx, by
    else:
        cx, cy = ax + t * dx, ay + t * dy
    return math.sqrt((px - cx) ** 2 + (py - cy) ** 2)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def net(request, spark):
    return RailNetwork(spark, data_dir(request.param), TableStore(spark, new_work_root(spark, "tests")))


def _vertices(net):
    out = defaultdict(list)
    for r in net.route_vertices().orderBy("route_id", "idx").collect():
        out[r.route_id].append((r.idx, r.lon, r.lat, r.z))
    return out


def _nearest_brute(points, ways):
    result = {}
    for key, (px, py) in points.items():
        best = None
        for w in ways:
            g = w.geom
            pieces = [(g[0], g[0])] if len(g) == 1 else list(zip(g[:-1], g[1:]))
            d = min(seg_dist(px, py, a.x, a.y, b.x, b.y) for a, b in pieces)
            if best is None or (d, w.way_id) < best[:2]:
                best = (d, w.way_id, w.maxspeed)
        result[key] = best
    return result


def test_nearest_way_matches_brute_force(net):
    ways = [w for w in net.ways().collect() if w.maxspeed is not None and w.geom]
    verts = _vertices(net)
    pts = {(rid, i): (lon, lat) for rid, vs in verts.items() for i, lon, lat, _ in vs}
    want = _nearest_brute(pts, ways)
    got = {(r.route_id, r.idx): r for r in net.nearest_ways().collect()}
    assert set(got) == set(want)
    for k, (d, way_id, _speed) in want.items():
        g = got[k]
        assert abs(g.dist - d) < 1e-12
        if g.way_id != way_id:
            alt = [w for w in ways if w.way_id == g.way_id][0]
            alt_d = min(seg_dist(*pts[k], a.x, a.y, b.x, b.y) for a, b in zip(alt.geom[:-1], alt.geom[1:]))
            assert abs(alt_d - d) < 1e-12


def _segments_brute(seq):
    """seq: list of (way_id, speed) in index order; returns {(way, start, end)}."""
    n = len(seq)
    dw, ds = [], []
    for i, (w, s) in enumerate(seq):
        if 0 < i < n - 1 and seq[i - 1][1] != s and seq[i - 1][1] == seq[i + 1][1]:
            dw.append(seq[i - 1][0])
            ds.append(seq[i - 1][1])
        else:
            dw.append(w)
            ds.append(s)
    run, groups = 0, {}
    for i in range(n):
        if i > 0 and ds[i] != ds[i - 1]:
            run += 1
        key = (dw[i], run)
        lo, hi = groups.get(key, (i, i))
        groups[key] = (min(lo, i), max(hi, i))
    return {(w, lo, hi) for (w, _), (lo, hi) in groups.items()}


def test_segments_match_brute_force(net):
    by_route = defaultdict(list)
    for r in net.nearest_ways().orderBy("route_id", "idx").collect():
        by_route[r.route_id].append((r.way_id, r.maxspeed))
    got = defaultdict(set)
    for r in net.way_segments().collect():
        got[r.route_id].add((r.way_id, r.start_order, r.end_order))
    for rid, seq in by_route.items():
        assert got[rid] == _segments_brute(seq)


def test_lengths_and_even_points_match_brute_force(net):
    verts = _vertices(net)
    lens = {r.route_id: r for r in net.route_lengths().collect()}
    even = defaultdict(list)
    for r in net.even_points().orderBy("route_id", "idx").collect():
        even[r.route_id].append((r.lon, r.lat, r.z))
    for rid, vs in verts.items():
        L = sum(vincenty(a[1], a[2], b[1], b[2]) for a, b in zip(vs[:-1], vs[1:]))
        cum = [0.0]
        for a, b in zip(vs[:-1], vs[1:]):
            cum.append(cum[-1] + math.hypot(b[1] - a[1], b[2] - a[2]))
        P = cum[-1]
        assert abs(lens[rid].length_m - L) <= 1e-9 * L
        assert abs(lens[rid].length_deg - P) <= 1e-12
        f = 10 / L
        K = math.floor(1 / f)
        pts = []
        for k in range(1, K + 1):
            s = k * f * P
            j = max(i for i in range(len(vs) - 1) if cum[i] <= s) if s < P else len(vs) - 2
            while cum[j + 1] - cum[j] == 0 and j > 0:
                j -= 1
            t = (s - cum[j]) / (cum[j + 1] - cum[j]) if cum[j + 1] > cum[j] else 0.0
            t = min(max(t, 0.0), 1.0)
            a, b = vs[j], vs[j + 1]
            pts.append((a[1] + t * (b[1] - a[1]), a[2] + t * (b[2] - a[2])))
        if K < 2:
            assert rid not in even
            continue
        assert len(even[rid]) == K
        for (x, y), (gx, gy, _gz) in zip(pts, even[rid]):
            assert abs(x - gx) < 1e-9 and abs(y - gy) < 1e-9


def test_station_placement_matches_brute_force(net):
    stations = net.stations().collect()
    verts = _vertices(net)
    want = {}
    for rid, vs in verts.items():
        for s in stations:
            cands = [(math.sqrt((lon - s.lon) ** 2 + (lat - s.lat) ** 2), i, lon, lat) for i, lon, lat, _ in vs]
            near = [c for c in cands if c[0] <= 0.001]
            if near:
                d, i, lon, lat = min(near)
                want[(rid, s.station_id)] = (i, lon, lat)
    got = {(r.route_id, r.station_id): (r.station_order, r.lon, r.lat) for r in net.station_relation().collect()}
    assert got == want


def test_chainage_and_drape_match_brute_force(net):
    samples = defaultdict(list)
    for r in net.dmr_samples().orderBy("route_id", "idx").collect():
        samples[r.route_id].append(r.value)
    draped = {r.route_id: r for r in net.draped_lines().collect()}
    for rid, vals in samples.items():
        means = []
        for i in range(len(vals)):
            window = [v for v in vals[max(0, i - 30): i + 1] if v is not None]
            means.append(sum(window) / len(window) if window else None)
        want = [m for m in means if m is not None]
        got = [p.z for p in draped[rid].geom]
        assert len(got) == len(want)
        assert all(abs(a - b) < 1e-9 for a, b in zip(got, want))
    ch = net.route_chainage().groupBy("route_id").agg(F.max("chain_m").alias("c")).collect()
    lens = {r.route_id: r.length_m for r in net.route_lengths().collect()}
    for r in ch:
        assert abs(r.c - lens[r.route_id]) <= 1e-9 * max(1.0, lens[r.route_id])


def test_route_ways_function_lists_a_route_in_travel_order(net):
    jobs.register_route_ways(net)
    stored = defaultdict(list)
    for r in net.way_segments().collect():
        stored[r.route_id].append((r.start_order, r.way_id, r.end_order))
    for route_id, want in stored.items():
        got = net.spark.sql(f"SELECT * FROM route_ways({route_id})").collect()
        assert [(r.start_order, r.way_id, r.end_order) for r in got] == sorted(want)
    assert not net.store.exists("even_way_segments")
