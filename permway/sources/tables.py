"""Declared schemas of the raw input tables, and a reader for a folder of them.

Inputs are read with explicit schemas so that no job depends on inference and
column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LATLON = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])
POINT_ZM = T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
    T.StructField("m", T.DoubleType()),
])
POINT_XY = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
POINT_XYZ = T.StructType([
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
])
TAGS = T.MapType(T.StringType(), T.StringType())

RAIL_WAYS = T.StructType([
    T.StructField("way_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("edited_at", T.TimestampType()),
    T.StructField("tags", TAGS),
    T.StructField("geometry", T.ArrayType(LATLON)),
])

MEMBER = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("ref", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("geometry", T.ArrayType(LATLON)),
])

RAIL_RELATIONS = T.StructType([
    T.StructField("relation_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("tags", TAGS),
    T.StructField("members", T.ArrayType(MEMBER)),
])

STATION_NODES = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("tags", TAGS),
    T.StructField("fetched_at", T.TimestampType()),
])

SURVEY_ROUTES = T.StructType([
    T.StructField("feature_id", T.LongType()),
    T.StructField("route_id", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("survey_year", T.StringType()),
    T.StructField("abbrev", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("geom", T.ArrayType(T.ArrayType(POINT_ZM))),
])

LIDAR_POINTS = T.StructType([
    T.StructField("sheet", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("z", T.DoubleType()),
])

RASTER_TILES = T.StructType([
    T.StructField("rid", T.LongType()),
    T.StructField("ulx", T.DoubleType()),
    T.StructField("uly", T.DoubleType()),
    T.StructField("scale_x", T.DoubleType()),
    T.StructField("scale_y", T.DoubleType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])

SCHEMAS = {
    "rail_ways": RAIL_WAYS,
    "rail_relations": RAIL_RELATIONS,
    "station_nodes": STATION_NODES,
    "survey_routes": SURVEY_ROUTES,
    "lidar_points": LIDAR_POINTS,
    "dtm_tiles": RASTER_TILES,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table of a source folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class RawTables:
    """The raw inputs of one source folder, each read with its declared schema."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.source_dir, name)
        raise AttributeError(name)
