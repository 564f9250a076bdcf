"""Raw answers of the OSM services, unpacked into typed elements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_POINTS = "array<struct<lat:double,lon:double>>"
ELEMENT = (
    "struct<type:string,id:bigint,lat:double,lon:double,tags:map<string,string>,"
    f"geometry:{_POINTS},members:array<struct<type:string,ref:bigint,role:string,geometry:{_POINTS}>>>"
)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Each response with its ``elements``, or the ``reason`` why it can't be used.

    A body is read inside brackets, as a list that must hold one object: so text
    after the object makes it unreadable too.
    """
    read = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<struct<elements:array<{ELEMENT}>>>")
    rows = responses.withColumn("read", F.when(F.col("status") == 200, read))
    reason = (
        F.when(~F.coalesce(F.col("status") == 200, F.lit(False)), F.concat(F.lit("status "), F.coalesce(F.col("status").cast("string"), F.lit("unknown"))))
        .when(F.coalesce(F.size("read"), F.lit(-1)) != 1, "body is not one whole JSON object")
        .when(F.col("read")[0]["elements"].isNull(), "no elements")
    )
    return rows.select("response_id", "query", "fetched_at", F.get("read", F.lit(0))["elements"].alias("elements"), reason.alias("reason"))


def response_elements(responses: DataFrame) -> DataFrame:
    """One row per element of each usable response, in the order of the body."""
    usable = parse_responses(responses).where("reason is null")
    return usable.select("response_id", F.posexplode("elements").alias("pos", "element"), "fetched_at").select(
        "response_id", "pos", "fetched_at", "element.*"
    )


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses that can't be used, with the reason."""
    return parse_responses(responses).where("reason is not null").drop("elements")


def ways_of(elements: DataFrame) -> DataFrame:
    """Way elements as rows of the ways input; versions are unknown in these responses."""
    return elements.where("type = 'way'").select(
        F.col("id").alias("way_id"), "fetched_at", F.lit(None).cast("int").alias("version"),
        F.lit(None).cast("timestamp").alias("edited_at"), F.coalesce("tags", F.create_map().cast("map<string,string>")).alias("tags"), "geometry",
    )
