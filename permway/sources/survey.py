"""Surveyed track-axis routes: validation and choice of the current delivery.

A route may be delivered more than once; the latest delivery (by
``loaded_at``, then ``feature_id``) is current. Invalid features are
quarantined with every rule they break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEXT_MAX = 200


def validate_features(features: DataFrame, index: DataFrame) -> DataFrame:
    """Add ``reasons``: the failed rules of each feature (empty when valid)."""
    known = index.select("route_id", F.lit(True).alias("_known")).distinct()
    f = features.join(known, "route_id", "left")
    rules = [
        ("route_id_null", F.col("route_id").isNull()),
        ("route_unknown", F.col("route_id").isNotNull() & F.col("_known").isNull()),
        ("no_parts", F.coalesce(F.size("geom"), F.lit(0)) < 1),
        ("short_part", F.coalesce(F.exists("geom", lambda p: F.coalesce(F.size(p), F.lit(0)) < 2), F.lit(False))),
        ("description_too_long", F.coalesce(F.length("description") > TEXT_MAX, F.lit(False))),
        ("survey_year_too_long", F.coalesce(F.length("survey_year") > TEXT_MAX, F.lit(False))),
        ("abbrev_too_long", F.coalesce(F.length("abbrev") > TEXT_MAX, F.lit(False))),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda r: r.isNotNull()
    )
    return f.withColumn("reasons", reasons).drop("_known")


def current_routes(validated: DataFrame) -> DataFrame:
    """The processed routes table: the current valid feature of every route."""
    valid = validated.filter(F.size("reasons") == 0)
    best = valid.groupBy("route_id").agg(
        F.max_by(F.struct("feature_id", "loaded_at", "geom"), F.struct("loaded_at", "feature_id")).alias("_c")
    )
    return best.select(
        "route_id",
        F.col("_c.feature_id").alias("feature_id"),
        F.size("_c.geom").cast("int").alias("n_parts"),
        F.aggregate(F.col("_c.geom"), F.lit(0), lambda acc, p: acc + F.size(p)).cast("int").alias("n_points"),
        F.col("_c.geom").alias("geom"),
        F.col("_c.loaded_at").alias("loaded_at"),
    )


def quarantined(validated: DataFrame) -> DataFrame:
    return validated.filter(F.size("reasons") > 0).select("feature_id", "route_id", "loaded_at", "reasons")


def newer_than(candidate: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``candidate`` that are later deliveries than the stored row of their route."""
    s = stored.select("route_id", F.col("loaded_at").alias("_s_at"), F.col("feature_id").alias("_s_id"))
    j = candidate.join(s, "route_id", "left")
    later = F.col("_s_at").isNull() | (F.struct("loaded_at", "feature_id") > F.struct("_s_at", "_s_id"))
    return j.filter(later).drop("_s_at", "_s_id")
