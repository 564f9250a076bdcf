"""Raw responses, delivered archives and connected components, on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import io
import random
import zipfile

import numpy as np
import pytest

from permway.operators.components import connected_components
from permway.plans.reports import way_components
from permway.session import new_work_root
from permway.sources import deliveries, files, responses
from permway.store import TableStore


def _zip(members: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return out.getvalue()


def test_responses_are_unpacked_or_rejected_with_a_reason(spark):
    # Made-up service answers.
    good = '{"remark": "cut", "elements": [{"type": "node", "id": 1, "lat": 50.0, "lon": 14.0, "tags": {"name": "\\u010cas"}},' \
           ' {"type": "way", "id": 2, "nodes": [1], "geometry": [{"lat": 1.0, "lon": 2.0}]}]}'
    bodies = [(1, 200, good), (2, 200, good[:-5]), (3, 200, good + " x"), (4, 504, "<html>"), (5, 200, '{"a": 1}'), (6, 200, '{"elements": []}')]
    now = dt.datetime(2024, 1, 1)
    raw = spark.createDataFrame([(i, "ways", now, s, b) for i, s, b in bodies],
                                "response_id long, query string, fetched_at timestamp, status int, body string")
    rows = responses.response_elements(raw).orderBy("pos").collect()
    assert [(r.response_id, r.pos, r.type, r.id) for r in rows] == [(1, 0, "node", 1), (1, 1, "way", 2)]
    assert rows[0].tags == {"name": "Čas"} and rows[0].geometry is None and rows[1].geometry[0].lon == 2.0
    assert {r.response_id for r in responses.rejected_responses(raw).collect()} == {2, 3, 4, 5}
    assert responses.ways_of(responses.response_elements(raw)).first().tags == {}


def test_archives_are_loaded_or_accounted_for(spark, monkeypatch):
    line = [(1.0, 2.0, 3.0, None), (4.0, 5.0, 6.0, 7.0)]
    shp, dbf = files.encode_shapefile([({"id": "a", "popis": "ž" * 120}, [line]), ({"id": "b"}, [line, line])])
    feed = b'<feed xmlns="http://www.w3.org/2005/Atom"><entry><link href="http://h/AA.zip"/></entry><entry><link href="http://h/CC.zip"/></entry></feed>'
    registry = b'<r xmlns:i="urn:x"><Query i:spatial_dataset_identifier_code="http://h/f.xml"/><Query i:spatial_dataset_identifier_code="http://h/gone.xml"/></r>'
    las = files.encode_las(np.array([1.0, 2.0]), np.array([3.0, 4.0]), np.array([5.0, 9.0]))
    side = _zip({"EE.xyz": b"1 2 3\n", "readme.txt": b"made-up side file"})
    with_damaged_side_file = side.replace(b"made-up side", b"MADE-UP SIDE", 1)  # its checksum no longer fits
    given = [
        ("survey/one.zip", _zip({"one.shp": shp, "one.dbf": dbf})), ("survey/cut.zip", _zip({"cut.shp": shp})[:40]),
        ("terrain/registry/r.xml", registry), ("terrain/feeds/f.xml", feed),
        ("terrain/sheets/AA.zip", _zip({"AA.las": las})), ("terrain/sheets/BB.zip", _zip({"other.txt": b""})),
        ("terrain/sheets/DD.zip", _zip({"DD.xyz": b""})), ("terrain/sheets/EE.zip", with_damaged_side_file),
    ]
    rows = [(k, path, dt.datetime(2024, 1, 1), content) for k, (path, content) in enumerate(given)]
    delivered = spark.createDataFrame(rows, "file_id long, path string, delivered_at timestamp, content binary")
    found = {(r.file_id, r.record): r for r in deliveries.read_track_axes(delivered).collect()}
    assert found[0, 1].reason is None and found[0, 1].description == "ž" * 120 and found[0, 1].geom[1].m == 7.0
    assert found[0, 2].reason == "several parts" and found[1, None].reason.startswith("archive")
    store = TableStore(spark, new_work_root(spark, "sheets"))
    expected = {
        "AA": (True, "loaded", 2, 9.0), "BB": (False, "unreadable", None, None), "CC": (True, "missing", None, None),
        "DD": (False, "loaded", 0, None), "EE": (False, "loaded", 1, 3.0),
    }
    for _ in range(2):
        rows = deliveries.load_sheets(store, delivered).collect()
        assert {r.sheet: (r.listed, r.status, r.n_points, r.max_z) for r in rows} == expected
        assert sorted(tuple(r)[:3] for r in store.read("sheet_points").collect()) == [("AA", 1, 1.0), ("AA", 2, 2.0), ("EE", 1, 1.0)]
        # The second run must not read any archive.
        monkeypatch.setattr(deliveries, "read_sheet_points", lambda _: pytest.fail("read again"))
    assert [r.url for r in deliveries.listed_sheets(delivered)[1].collect()] == ["http://h/gone.xml"]


def test_a_value_too_long_for_its_field_is_an_error():
    with pytest.raises(ValueError, match="popis"):
        files.encode_shapefile([({"popis": "ž" * 128}, [[(1.0, 2.0, 3.0, None)]])])


def test_components_equal_a_search_on_one_machine(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(400, 460)]
    parent = list(range(500))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {x: root(x) for edge in edges for x in edge}


def test_ways_that_share_a_vertex_belong_together(spark):
    ways = spark.createDataFrame(
        [(3, [(1.0, 1.0), (2.0, 2.0)]), (2, [(2.0, 2.0), (3.0, 3.0)]), (9, [(3.0, 3.0)]), (5, [(8.0, 8.0)]), (6, [])],
        "way_id long, geom array<struct<x:double,y:double>>")
    assert {tuple(r) for r in way_components(ways).collect()} == {(2, 2, 3), (3, 2, 3), (9, 2, 3), (5, 5, 1), (6, 6, 1)}
