"""Delivered archives: surveyed track axes and LiDAR sheets, with an account of what can't be read."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permway.session import ship_package
from permway.sources import files
from permway.store import TableStore

LONGEST_ATTRIBUTE = 200
_FIELDS = {"id": "id", "popis": "description", "rokzameren": "survey_year", "zkratka": "abbrev"}
_LINE = "array<struct<x:double,y:double,z:double,m:double>>"


def _members(content: bytes, wanted: Callable[[str], bool]) -> dict[str, bytes]:
    """The wanted files of a zip archive by name, each read to its end; others may be damaged."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        names = {i.filename.rsplit("/", 1)[-1]: i for i in archive.infolist() if not i.is_dir()}
        return {name: archive.read(i) for name, i in names.items() if wanted(name)}


def read_track_axes(delivered: DataFrame) -> DataFrame:
    """One row per shapefile record of the archives under ``survey/``.

    ``reason`` tells why a record or a whole archive (``record`` is null then)
    can't go into a table of single lines; it is null for fit records.
    """
    ship_package(delivered.sparkSession)
    columns = ["file_id", "record", *_FIELDS.values(), "geom", "reason"]

    def read(batches):
        for batch in batches:
            rows = []
            for file_id, content in zip(batch["file_id"], batch["content"]):
                try:
                    shape_files = _members(bytes(content), lambda name: name.lower().endswith((".shp", ".dbf")))
                    found = {name.rsplit(".", 1)[-1].lower(): data for name, data in shape_files.items()}
                    shapes, attributes = files._read_shp(found["shp"]), files._read_dbf(found["dbf"])
                    pairs = list(zip(shapes, attributes, strict=True))
                except Exception as error:  # damaged archives fail in many ways
                    rows.append((file_id, None, *[None] * len(_FIELDS), None, f"archive: {type(error).__name__}"))
                    continue
                for k, (parts, values) in enumerate(pairs, 1):
                    texts = [values.get(name) for name in _FIELDS]
                    reason = "several parts" if len(parts) > 1 else None
                    if any(len(t or "") > LONGEST_ATTRIBUTE for t in texts):
                        reason = "long attribute"
                    line = [dict(zip("xyzm", p)) for p in parts[0]] if len(parts) == 1 else None
                    rows.append((file_id, k, *texts, line, reason))
            out = pd.DataFrame(rows, columns=columns)
            yield out.astype({"record": "Int32"})

    survey = delivered.where(F.col("path").rlike(r"^survey/[^/]+\.zip$")).select("file_id", "content")
    texts = ", ".join(f"{c} string" for c in _FIELDS.values())
    return survey.mapInPandas(read, f"file_id long, record int, {texts}, geom {_LINE}, reason string")


def _first_of_each_path(delivered: DataFrame) -> DataFrame:
    """The earliest delivery of each path."""
    first = delivered.groupBy("path").agg(F.min(F.struct("delivered_at", "file_id"))["file_id"].alias("file_id"))
    return delivered.join(first, ["path", "file_id"], "left_semi").withColumn("name", F.element_at(F.split("path", "/"), -1))


def listed_sheets(delivered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Archive URLs (``url``, ``filename``) of all delivered feeds that the registry names, and the feeds not delivered."""
    first = _first_of_each_path(delivered).withColumn("text", F.col("content").cast("string"))
    code = "/*/*[local-name()='Query']/@*[contains(local-name(), 'spatial_dataset_identifier_code')]"
    feeds = first.where("path like 'terrain/registry/%'").select(F.explode(F.xpath("text", F.lit(code))).alias("url"))
    feeds = feeds.select("url", F.element_at(F.split("url", "/"), -1).alias("name")).distinct()
    given = first.where("path like 'terrain/feeds/%'").select("name", "text")
    href = "//*[local-name()='entry']/*[local-name()='link']/@href"
    links = feeds.join(given, "name").select(F.explode(F.xpath("text", F.lit(href))).alias("url")).distinct()
    return (
        links.select("url", F.element_at(F.split("url", "/"), -1).alias("filename")),
        feeds.join(given, "name", "left_anti").select("url"),
    )


def raster_files(delivered: DataFrame) -> DataFrame:
    """The delivered terrain rasters: ``name, content``."""
    return _first_of_each_path(delivered).where(F.col("path").rlike(r"^terrain/rasters/[^/]+\.tif$")).select("name", "content")


def sheet_archives(delivered: DataFrame) -> DataFrame:
    """The delivered sheet archives: ``sheet, file_id, content``."""
    sheets = _first_of_each_path(delivered).where(F.col("path").rlike(r"^terrain/sheets/[^/]+\.zip$"))
    return sheets.select(F.regexp_replace("name", r"\.zip$", "").alias("sheet"), "file_id", "content")


def _points_of(sheet: str, content: bytes) -> np.ndarray | None:
    """The points of a sheet's own file in its archive, or None if that can't be read."""
    las, xyz = f"{sheet}.las", f"{sheet}.xyz"
    try:
        found = _members(content, lambda name: name in (las, xyz))
        return files._las_points(found[las]) if las in found else files._xyz_points(found[xyz])
    except Exception:  # damaged archives fail in many ways
        return None


def read_sheet_points(archives: DataFrame) -> DataFrame:
    """All points of the readable ones of :func:`sheet_archives`: ``sheet, seq, x, y, z``, ``seq`` from 1."""
    ship_package(archives.sparkSession)

    def read(batches):
        for batch in batches:
            for sheet, content in zip(batch["sheet"], batch["content"]):
                points = _points_of(sheet, bytes(content))
                if points is not None and len(points):
                    yield pd.DataFrame({"sheet": sheet, "seq": np.arange(1, len(points) + 1), **dict(zip("xyz", points.T))})

    return archives.select("sheet", "content").mapInPandas(read, "sheet string, seq long, x double, y double, z double")


def _readable(archives: DataFrame) -> DataFrame:
    """``sheet`` and ``file_id`` of the archives whose own file can be read."""
    ship_package(archives.sparkSession)

    def read(batches):
        for batch in batches:
            good = [_points_of(sheet, bytes(content)) is not None for sheet, content in zip(batch["sheet"], batch["content"])]
            yield batch.loc[good, ["sheet", "file_id"]]

    return archives.mapInPandas(read, "sheet string, file_id long")


def load_sheets(store: TableStore, delivered: DataFrame) -> DataFrame:
    """Load the points of delivered sheets into ``sheet_points``, and account for every sheet.

    ``sheet_status`` keeps what became of each archive, and a later run skips all
    archives in it. Returns one row per sheet that is listed or delivered:
    ``sheet, listed, status`` (loaded, missing or unreadable) ``, n_points, min_z, max_z``.
    """
    archives = sheet_archives(delivered)
    if (known := store.read("sheet_status")) is not None:
        archives = archives.join(known.select("sheet", "file_id"), ["sheet", "file_id"], "left_anti")
    if not archives.isEmpty():
        keys = archives.select("sheet")
        store.replace_keys("sheet_points", read_sheet_points(archives), ["sheet"], keys)
        heights = store.read_near("sheet_points", keys).join(keys, "sheet", "left_semi").groupBy("sheet").agg(
            F.count("*").alias("n_points"), F.min("z").alias("min_z"), F.max("z").alias("max_z"))
        # Only archives that gave no point are read again, to tell empty ones from damaged ones.
        silent = archives.join(heights, "sheet", "left_anti")
        empty = _readable(silent).select("sheet", F.lit(True).alias("empty"))
        status = archives.select("sheet", "file_id").join(heights, "sheet", "left").join(empty, "sheet", "left").select(
            "sheet", "file_id",
            F.when(F.col("empty") | F.col("n_points").isNotNull(), "loaded").otherwise("unreadable").alias("status"),
            F.when(F.col("empty"), 0).otherwise(F.col("n_points")).cast("long").alias("n_points"), "min_z", "max_z")
        # Written last: after a stop, the same archives are loaded again.
        store.replace_keys("sheet_status", status, ["sheet"], keys)
    links, _ = listed_sheets(delivered)
    listed = links.select(F.regexp_replace("filename", r"\.zip$", "").alias("sheet"), F.lit(True).alias("listed")).distinct()
    known = store.read("sheet_status")
    if known is None:
        return listed.selectExpr("sheet", "listed", "'missing' status", "0L + null n_points", "0D + null min_z", "0D + null max_z")
    return listed.join(known, "sheet", "full").select(
        "sheet", F.coalesce("listed", F.lit(False)).alias("listed"), F.coalesce("status", F.lit("missing")).alias("status"),
        "n_points", "min_z", "max_z")
