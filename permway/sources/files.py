"""Delivered files: zip archives, LiDAR point clouds, shapefiles and GeoTIFF rasters.

Files are read with Spark's ``binaryFile`` source, so every file is one row
and files spread over tasks. Decoding a file is a small NumPy step inside
``mapInPandas``; everything after it (joins, tiling, numbering) is Spark.
Only uncompressed LAS (point formats 0-10 share the X, Y, Z layout), XYZ
text, PolyLine/PolyLineZ/PolyLineM shapefiles with dBASE attributes, and
single-band GeoTIFF (uncompressed or DEFLATE, strips) are handled.

This module is pickled by value, so executors need only NumPy and pandas.
"""

from __future__ import annotations

import io
import os
import struct
import sys
import zipfile
import zlib

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from permway.operators.numbering import running_offsets

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_binary(spark: SparkSession, path: str, glob: str) -> DataFrame:
    """Files below ``path`` matching ``glob`` as ``(path, name, stem, content)`` rows."""
    df = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    name = F.element_at(F.split("path", "/"), -1)
    return df.select("path", name.alias("name"),
                     F.regexp_replace(name, r"\.[^.]*$", "").alias("stem"), "content")


# --- archives ---------------------------------------------------------------------------

def expand_archives(files: DataFrame) -> DataFrame:
    """Unpack zip archives into ``(archive, member, content)`` rows, one per member file."""
    def unzip(batches):
        for pdf in batches:
            rows = []
            for archive, content in zip(pdf["name"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(bytes(content))) as z:
                    for info in z.infolist():
                        if not info.is_dir():
                            rows.append((archive, info.filename, z.read(info)))
            yield pd.DataFrame(rows, columns=["archive", "member", "content"])

    return files.select("name", "content").mapInPandas(unzip, "archive string, member string, content binary")


# --- LiDAR -------------------------------------------------------------------------------

def _las_points(buf: bytes) -> np.ndarray:
    if buf[:4] != b"LASF":
        raise ValueError("not a LAS file")
    offset = struct.unpack_from("<I", buf, 96)[0]
    rec_len = struct.unpack_from("<H", buf, 105)[0]
    count = struct.unpack_from("<I", buf, 107)[0]
    if count == 0 and len(buf) >= 255:
        count = struct.unpack_from("<Q", buf, 247)[0]
    sx, sy, sz, ox, oy, oz = struct.unpack_from("<6d", buf, 131)
    raw = np.frombuffer(buf, dtype=np.uint8, count=count * rec_len, offset=offset).reshape(count, rec_len)
    xyz = raw[:, :12].copy().view("<i4").reshape(count, 3).astype(np.float64)
    return np.column_stack([xyz[:, 0] * sx + ox, xyz[:, 1] * sy + oy, xyz[:, 2] * sz + oz])


def _xyz_points(buf: bytes) -> np.ndarray:
    text = buf.decode("ascii").replace(",", " ")
    arr = np.loadtxt(io.StringIO(text), dtype=np.float64, ndmin=2)
    return arr[:, :3] if arr.size else np.zeros((0, 3))


def decode_point_clouds(files: DataFrame) -> DataFrame:
    """LAS or XYZ files to ``(sheet, seq, x, y, z)``: the sheet is the file stem and ``seq``
    the 1-based point number in the file. No class is filtered."""
    def decode(batches):
        for pdf in batches:
            for stem, name, content in zip(pdf["stem"], pdf["name"], pdf["content"]):
                buf = bytes(content)
                pts = _las_points(buf) if name.lower().endswith(".las") else _xyz_points(buf)
                yield pd.DataFrame({"sheet": stem, "seq": np.arange(1, len(pts) + 1, dtype=np.int64),
                                    "x": pts[:, 0], "y": pts[:, 1], "z": pts[:, 2]})

    return files.select("stem", "name", "content").mapInPandas(
        decode, "sheet string, seq long, x double, y double, z double")


def encode_las(x: np.ndarray, y: np.ndarray, z: np.ndarray, scale: float = 0.01) -> bytes:
    """An uncompressed LAS 1.2 file (point format 0) holding the given points."""
    n = len(x)
    ox, oy, oz = (float(np.floor(v.min())) if n else 0.0 for v in (x, y, z))
    header = bytearray(227)
    header[0:4] = b"LASF"
    header[24], header[25] = 1, 2
    struct.pack_into("<H", header, 94, 227)
    struct.pack_into("<I", header, 96, 227)
    header[104] = 0
    struct.pack_into("<H", header, 105, 20)
    struct.pack_into("<I", header, 107, n)
    struct.pack_into("<6d", header, 131, scale, scale, scale, ox, oy, oz)
    if n:
        struct.pack_into("<6d", header, 179, x.max(), x.min(), y.max(), y.min(), z.max(), z.min())
    rec = np.zeros((n, 20), dtype=np.uint8)
    ints = np.column_stack([np.rint((x - ox) / scale), np.rint((y - oy) / scale),
                            np.rint((z - oz) / scale)]).astype("<i4")
    rec[:, :12] = ints.view(np.uint8).reshape(n, 12)
    return bytes(header) + rec.tobytes()


# --- shapefiles ---------------------------------------------------------------------------

def _read_dbf(buf: bytes) -> list[dict[str, str | None]]:
    n_rec = struct.unpack_from("<I", buf, 4)[0]
    header_len, rec_len = struct.unpack_from("<HH", buf, 8)
    fields, pos = [], 32
    while buf[pos] != 0x0D:
        name = buf[pos:pos + 11].split(b"\x00")[0].decode("ascii")
        fields.append((name, buf[pos + 16]))
        pos += 32
    out = []
    for i in range(n_rec):
        rec = buf[header_len + i * rec_len: header_len + (i + 1) * rec_len]
        row, p = {}, 1
        for name, length in fields:
            value = rec[p:p + length].decode("utf-8", errors="replace").strip()
            row[name] = value if value else None
            p += length
        out.append(row)
    return out


def _read_shp(buf: bytes) -> list[list[list[tuple]]]:
    pos, out = 100, []
    while pos + 8 <= len(buf):
        length = struct.unpack_from(">I", buf, pos + 4)[0] * 2
        c = pos + 8
        shape = struct.unpack_from("<i", buf, c)[0]
        if shape == 0:
            out.append([])
        else:
            n_parts, n_pts = struct.unpack_from("<ii", buf, c + 36)
            parts = list(struct.unpack_from(f"<{n_parts}i", buf, c + 44))
            p = c + 44 + 4 * n_parts
            xy = np.frombuffer(buf, dtype="<f8", count=2 * n_pts, offset=p).reshape(n_pts, 2)
            p += 16 * n_pts
            z = m = None
            if shape == 13:
                z = np.frombuffer(buf, dtype="<f8", count=n_pts, offset=p + 16)
                p += 16 + 8 * n_pts
            if shape in (13, 23) and p + 16 + 8 * n_pts <= c + length:
                m = np.frombuffer(buf, dtype="<f8", count=n_pts, offset=p + 16)
            bounds = parts + [n_pts]
            geom = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                geom.append([(float(xy[i, 0]), float(xy[i, 1]),
                              None if z is None else float(z[i]),
                              None if m is None or m[i] < -1e38 else float(m[i])) for i in range(a, b)])
            out.append(geom)
        pos = c + length
    return out


def decode_shapefiles(files: DataFrame, srid: int = 5514) -> DataFrame:
    """Shapefile ``.shp`` and ``.dbf`` pairs (joined on file stem) to feature rows:
    ``(source, record, attributes, srid, geom)``. The SRID is assigned, not reprojected."""
    shp = files.filter(F.lower("name").endswith(".shp")).select("stem", F.col("content").alias("shp"))
    dbf = files.filter(F.lower("name").endswith(".dbf")).select("stem", F.col("content").alias("dbf"))
    pairs = shp.join(dbf, "stem", "left")

    def decode(batches):
        for pdf in batches:
            for stem, s, d in zip(pdf["stem"], pdf["shp"], pdf["dbf"]):
                geoms = _read_shp(bytes(s))
                attrs = _read_dbf(bytes(d)) if d is not None else [{} for _ in geoms]
                rows = [{"source": stem, "record": i + 1, "attributes": a,
                         "geom": [[{"x": p[0], "y": p[1], "z": p[2], "m": p[3]} for p in part] for part in g]}
                        for i, (g, a) in enumerate(zip(geoms, attrs))]
                yield pd.DataFrame(rows, columns=["source", "record", "attributes", "geom"])

    schema = ("source string, record long, attributes map<string,string>, "
              "geom array<array<struct<x:double,y:double,z:double,m:double>>>")
    return pairs.mapInPandas(decode, schema).withColumn("srid", F.lit(srid))


def encode_shapefile(features: list[tuple[dict[str, str], list[list[tuple[float, float, float, float]]]]]
                     ) -> tuple[bytes, bytes]:
    """A PolyLineZ ``.shp`` and its ``.dbf`` for (attributes, parts) features."""
    records = []
    for i, (_attrs, parts) in enumerate(features):
        pts = [p for part in parts for p in part]
        n_parts, n_pts = len(parts), len(pts)
        xs = [p[0] for p in pts] or [0.0]
        ys = [p[1] for p in pts] or [0.0]
        zs = [p[2] for p in pts] or [0.0]
        ms = [(-1e39 if p[3] is None else p[3]) for p in pts]
        body = struct.pack("<i4d2i", 13, min(xs), min(ys), max(xs), max(ys), n_parts, n_pts)
        offsets, k = [], 0
        for part in parts:
            offsets.append(k)
            k += len(part)
        body += struct.pack(f"<{n_parts}i", *offsets)
        body += b"".join(struct.pack("<2d", p[0], p[1]) for p in pts)
        body += struct.pack("<2d", min(zs), max(zs)) + struct.pack(f"<{n_pts}d", *[p[2] for p in pts])
        body += struct.pack("<2d", 0.0, 0.0) + struct.pack(f"<{n_pts}d", *ms)
        records.append(struct.pack(">2i", i + 1, len(body) // 2) + body)
    content = b"".join(records)
    header = struct.pack(">7i", 9994, 0, 0, 0, 0, 0, (100 + len(content)) // 2) + struct.pack("<2i", 1000, 13)
    header += struct.pack("<8d", 0, 0, 0, 0, 0, 0, 0, 0)
    shp = header + content
    names = sorted({k for a, _ in features for k in a})
    widths = {n: max([len((a.get(n) or "").encode("utf-8")) for a, _ in features] + [1]) for n in names}
    if too_long := [n for n, width in widths.items() if width > 254]:
        raise ValueError(f"a dBASE field holds 254 bytes at most: {', '.join(too_long)}")
    dbf_fields = b"".join(n.encode("ascii")[:10].ljust(11, b"\x00") + b"C" + b"\x00" * 4
                          + bytes([widths[n]]) + b"\x00" * 15 for n in names)
    header_len = 32 + len(dbf_fields) + 1
    rec_len = 1 + sum(widths[n] for n in names)
    dbf = struct.pack("<4BIHH20x", 3, 126, 1, 1, len(features), header_len, rec_len) + dbf_fields + b"\x0D"
    for a, _ in features:
        dbf += b" " + b"".join((a.get(n) or "").encode("utf-8").ljust(widths[n], b" ") for n in names)
    return shp, dbf + b"\x1A"


# --- GeoTIFF -----------------------------------------------------------------------------------

_TYPES = {1: ("B", 1), 2: ("s", 1), 3: ("H", 2), 4: ("I", 4), 11: ("f", 4), 12: ("d", 8), 16: ("Q", 8)}


def _tiff_tags(buf: bytes) -> tuple[str, dict[int, tuple]]:
    order = "<" if buf[:2] == b"II" else ">"
    ifd = struct.unpack_from(order + "I", buf, 4)[0]
    n = struct.unpack_from(order + "H", buf, ifd)[0]
    tags = {}
    for i in range(n):
        tag, typ, count, value = struct.unpack_from(order + "HHI4s", buf, ifd + 2 + 12 * i)
        fmt, size = _TYPES.get(typ, ("B", 1))
        data = value if size * count <= 4 else buf[struct.unpack(order + "I", value)[0]:][:size * count]
        if fmt == "s":
            tags[tag] = (data[:count].rstrip(b"\x00").decode("ascii", errors="replace"),)
        else:
            tags[tag] = struct.unpack(order + fmt * count, data[:size * count])
    return order, tags


def read_geotiff(buf: bytes) -> tuple[np.ndarray, float, float, float, float, float | None]:
    """Band 1 of a strip GeoTIFF: ``(array, ulx, uly, scale_x, scale_y, nodata)``."""
    order, tags = _tiff_tags(buf)
    width, height = tags[256][0], tags[257][0]
    bits = tags.get(258, (8,))[0]
    fmt = tags.get(339, (1,))[0]
    compression = tags.get(259, (1,))[0]
    dtype = {(3, 32): "f4", (3, 64): "f8", (2, 16): "i2", (2, 32): "i4", (1, 16): "u2", (1, 8): "u1"}[(fmt, bits)]
    data = b""
    for off, cnt in zip(tags[273], tags[279]):
        chunk = buf[off:off + cnt]
        data += zlib.decompress(chunk) if compression in (8, 32946) else chunk
    arr = np.frombuffer(data, dtype=np.dtype(dtype).newbyteorder(order), count=width * height).reshape(height, width)
    sx, sy = tags[33550][0], tags[33550][1]
    tie = tags[33922]
    ulx, uly = tie[3] - tie[0] * sx, tie[4] + tie[1] * sy
    nodata = float(tags[42113][0]) if 42113 in tags else None
    return arr.astype(np.float64), ulx, uly, sx, -sy, nodata


def write_geotiff(arr: np.ndarray, ulx: float, uly: float, res: float, nodata: float = 0.0,
                  epsg: int = 5514) -> bytes:
    """A single-band float32 GeoTIFF, DEFLATE-compressed in one strip per row block."""
    height, width = arr.shape
    rows_per_strip = max(1, min(height, 65536 // max(1, width * 4)))
    data = np.where(np.isnan(arr), nodata, arr).astype("<f4")
    strips = [zlib.compress(data[r:r + rows_per_strip].tobytes()) for r in range(0, height, rows_per_strip)]
    nod = f"{nodata:g}".encode("ascii") + b"\x00"
    geokeys = [1, 1, 0, 3, 1024, 0, 1, 1, 1025, 0, 1, 1, 3072, 0, 1, epsg]
    entries = [
        (256, 4, [width]), (257, 4, [height]), (258, 3, [32]), (259, 3, [8]), (262, 3, [1]),
        (273, 4, None), (277, 3, [1]), (278, 4, [rows_per_strip]), (279, 4, [len(s) for s in strips]),
        (284, 3, [1]), (339, 3, [3]), (33550, 12, [res, res, 0.0]), (33922, 12, [0.0, 0.0, 0.0, ulx, uly, 0.0]),
        (34735, 3, geokeys), (42113, 2, nod),
    ]
    n = len(entries)
    ifd_size = 2 + 12 * n + 4
    extra_at = 8 + ifd_size
    extra = b""
    layout = []
    for tag, typ, vals in entries:
        if tag == 273:
            layout.append((tag, typ, vals))
            continue
        fmt, size = _TYPES[typ]
        raw = vals if typ == 2 else struct.pack("<" + fmt * len(vals), *vals)
        count = len(raw) if typ == 2 else len(vals)
        if len(raw) <= 4:
            layout.append((tag, typ, (count, raw.ljust(4, b"\x00"))))
        else:
            layout.append((tag, typ, (count, struct.pack("<I", extra_at + len(extra)))))
            extra += raw + (b"\x00" if len(raw) % 2 else b"")
    offsets_at = extra_at + len(extra)
    strip_data_at = offsets_at + 4 * len(strips)
    offsets, pos = [], strip_data_at
    for s in strips:
        offsets.append(pos)
        pos += len(s)
    out = bytearray(b"II*\x00" + struct.pack("<I", 8) + struct.pack("<H", n))
    for tag, typ, v in layout:
        if tag == 273:
            val = struct.pack("<I", offsets[0]) if len(strips) == 1 else struct.pack("<I", offsets_at)
            out += struct.pack("<HHI", tag, 4, len(strips)) + val
        else:
            out += struct.pack("<HHI", tag, typ, v[0]) + v[1]
    out += struct.pack("<I", 0) + extra + struct.pack(f"<{len(strips)}I", *offsets) + b"".join(strips)
    return bytes(out)


def decode_rasters(files: DataFrame, tile_size: int = 128) -> DataFrame:
    """GeoTIFF files to tiles ``(rid, ulx, uly, scale_x, scale_y, width, height, values)``
    cut into ``tile_size`` blocks; nodata pixels become NULL.

    Tiles are numbered in file-name order, then block row and column, from a
    per-file tile count table, added up in ranges of names.
    """
    def decode(batches):
        for pdf in batches:
            for name, content in zip(pdf["name"], pdf["content"]):
                arr, ulx, uly, sx, sy, nodata = read_geotiff(bytes(content))
                h, w = arr.shape
                nbc = -(-w // tile_size)
                rows = []
                for br in range(-(-h // tile_size)):
                    for bc in range(nbc):
                        block = arr[br * tile_size:(br + 1) * tile_size, bc * tile_size:(bc + 1) * tile_size]
                        vals = [None if (nodata is not None and v == nodata) or np.isnan(v) else float(v)
                                for v in block.ravel()]
                        rows.append((name, br * nbc + bc, ulx + bc * tile_size * sx, uly + br * tile_size * sy,
                                     sx, sy, block.shape[1], block.shape[0], vals))
                yield pd.DataFrame(rows, columns=["name", "pos", "ulx", "uly", "scale_x", "scale_y", "width",
                                                  "height", "values"])

    tiles = files.select("name", "content").mapInPandas(
        decode, "name string, pos long, ulx double, uly double, scale_x double, scale_y double, "
                "width int, height int, values array<double>")
    counts = tiles.groupBy("name").agg(F.count(F.lit(1)).alias("_n"))
    offsets = running_offsets(counts, ["name"], F.col("_n"), "_off")
    return tiles.join(offsets.select("name", "_off"), "name").select(
        (F.col("_off") + F.col("pos") + 1).alias("rid"), "ulx", "uly", "scale_x", "scale_y", "width", "height",
        "values", F.col("name").alias("source"))


# --- download manifest ---------------------------------------------------------------------------

def feed_manifest(registry: DataFrame, feeds: DataFrame, present: DataFrame | None = None) -> DataFrame:
    """Sheet archive URLs from a registry and its feeds, skipping files already present.

    ``registry`` holds XML documents (``content`` string) whose ``Query``
    elements name per-dataset feeds in an attribute whose name contains
    ``spatial_dataset_identifier_code``; ``feeds`` holds ``(url, content)`` Atom
    documents whose ``entry/link/@href`` are archive URLs. The file name is the
    last URL segment.
    """
    feed_urls = registry.select(F.explode(F.xpath(
        "content",
        F.lit("//*[local-name()='Query']/@*[contains(local-name(), 'spatial_dataset_identifier_code')]"),
    )).alias("url")).distinct()
    links = feeds.join(feed_urls, "url").select(F.explode(F.xpath(
        "content", F.lit("//*[local-name()='entry']/*[local-name()='link']/@href"))).alias("href"))
    out = links.distinct().select(F.col("href").alias("url"), F.element_at(F.split("href", "/"), -1).alias("filename"))
    if present is not None:
        out = out.join(present.select("filename"), "filename", "left_anti")
    return out.select("url", "filename")
