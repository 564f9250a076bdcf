"""File round trips: every decoder reads back what its encoder (or a hand-built file) holds."""

from __future__ import annotations

import struct
import tempfile
import zipfile
from pathlib import Path

import numpy as np

from permway.sources import files


def _folder() -> Path:
    return Path(tempfile.mkdtemp(prefix="run-"))


def test_las_round_trip(spark):
    d = _folder()
    x = np.array([-742000.12, -742001.5, -742003.99])
    y = np.array([-1043000.01, -1043002.0, -1043004.25])
    z = np.array([371.15, 0.0, 380.5])
    (d / "HUBC00.las").write_bytes(files.encode_las(x, y, z))
    rows = files.decode_point_clouds(files.read_binary(spark, str(d), "*.las")).orderBy("seq").collect()
    assert [r.sheet for r in rows] == ["HUBC00"] * 3
    assert [r.seq for r in rows] == [1, 2, 3]
    assert np.allclose([r.x for r in rows], x, atol=1e-6) and np.allclose([r.z for r in rows], z, atol=1e-6)


def test_las_hand_built_header(spark):
    # A LAS 1.2 header laid out by hand: one point of format 1 (28-byte records).
    d = _folder()
    header = bytearray(227)
    header[0:4] = b"LASF"
    struct.pack_into("<I", header, 96, 227)
    header[104] = 1
    struct.pack_into("<H", header, 105, 28)
    struct.pack_into("<I", header, 107, 1)
    struct.pack_into("<6d", header, 131, 0.001, 0.001, 0.001, 100.0, 200.0, 0.0)
    record = struct.pack("<3i", 1500, -2500, 12345) + bytes(16)
    (d / "S1.las").write_bytes(bytes(header) + record)
    r = files.decode_point_clouds(files.read_binary(spark, str(d), "*.las")).first()
    assert (r.x, r.y, r.z) == (101.5, 197.5, 12.345)


def test_xyz_text(spark):
    d = _folder()
    (d / "AB12.xyz").write_text("1.5 2.5 3.5\n4.0,5.0,6.0\n")
    rows = files.decode_point_clouds(files.read_binary(spark, str(d), "*.xyz")).orderBy("seq").collect()
    assert [(r.x, r.y, r.z) for r in rows] == [(1.5, 2.5, 3.5), (4.0, 5.0, 6.0)]


def test_zip_expansion(spark):
    d = _folder()
    with zipfile.ZipFile(d / "sheet.zip", "w") as z:
        z.writestr("sheet.las", b"abc")
        z.writestr("inner/readme.txt", b"hello")
    rows = {r.member: bytes(r.content) for r in files.expand_archives(files.read_binary(spark, str(d), "*.zip")).collect()}
    assert rows == {"sheet.las": b"abc", "inner/readme.txt": b"hello"}


def test_shapefile_round_trip(spark):
    d = _folder()
    # Made-up route features and attributes for the round trip.
    feats = [
        ({"ID": "5100243", "POPIS": "Trať Raky"}, [[(-1.0, -2.0, 300.0, None), (-3.0, -4.0, 301.0, 5.0)],
                                                  [(-3.0, -4.0, 302.0, None), (-6.0, -7.0, 303.0, None)]]),
        ({"ID": "42", "POPIS": None}, [[(10.0, 20.0, 1.0, None), (11.0, 21.0, 2.0, None)]]),
    ]
    shp, dbf = files.encode_shapefile(feats)
    (d / "routes.shp").write_bytes(shp)
    (d / "routes.dbf").write_bytes(dbf)
    rows = files.decode_shapefiles(files.read_binary(spark, str(d), "routes.*")).orderBy("record").collect()
    assert [r.attributes["ID"] for r in rows] == ["5100243", "42"]
    assert rows[0].attributes["POPIS"] == "Trať Raky" and rows[1].attributes["POPIS"] is None
    assert [[(p.x, p.y, p.z, p.m) for p in part] for part in rows[0].geom] == feats[0][1]
    assert rows[0].srid == 5514


def test_geotiff_round_trip(spark):
    d = _folder()
    arr = np.arange(12, dtype=float).reshape(3, 4) + 200.0
    arr[1, 2] = np.nan
    (d / "S2.tif").write_bytes(files.write_geotiff(arr, -742500.0, -1042000.0, 5.0))
    decoded, ulx, uly, sx, sy, nodata = files.read_geotiff((d / "S2.tif").read_bytes())
    assert (ulx, uly, sx, sy, nodata) == (-742500.0, -1042000.0, 5.0, -5.0, 0.0)
    tiles = files.decode_rasters(files.read_binary(spark, str(d), "*.tif"), tile_size=2).orderBy("rid").collect()
    assert [t.rid for t in tiles] == [1, 2, 3, 4]
    assert tiles[1].ulx == -742490.0 and tiles[2].uly == -1042010.0
    assert tiles[0].values == [200.0, 201.0, 204.0, 205.0]
    assert tiles[1].values == [202.0, 203.0, None, 207.0]
    assert (tiles[3].width, tiles[3].height, tiles[3].values) == (2, 1, [210.0, 211.0])


def test_feed_manifest(spark):
    # A made-up registry and feed, laid out like the terrain service's documents.
    registry = ('<root><Query spatial_dataset_identifier_code="http://x/feed/A.xml"/>'
                '<Query other="no"/></root>')
    feed = ('<feed xmlns="http://www.w3.org/2005/Atom"><entry><link href="http://x/files/A1.zip"/></entry>'
            '<entry><link href="http://x/files/A2.zip"/></entry></feed>')
    reg = spark.createDataFrame([(registry,)], "content string")
    feeds = spark.createDataFrame([("http://x/feed/A.xml", feed)], "url string, content string")
    present = spark.createDataFrame([("A2.zip",)], "filename string")
    rows = files.feed_manifest(reg, feeds, present).collect()
    assert [(r.url, r.filename) for r in rows] == [("http://x/files/A1.zip", "A1.zip")]
