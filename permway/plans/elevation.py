"""Height profiles: terrain sampling, draping, DTM repair, gradients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permway.functions import crs
from permway.operators.raster import sample_all_tiles, sample_first_tile
from permway.operators.sequence import (
    chunk_by,
    ordinal,
    running_sum,
    trailing_mean,
    with_neighbours,
)
from permway.plans.routes import assemble_line

DMR_PRECEDING = 30
DTM_PRECEDING = 10
MAX_HEIGHT_DIFF = 100.0
MIN_PLAUSIBLE_Z = 50.0
GRADIENT_WINDOW_M = 1000.0


def dmr_samples(points: DataFrame, tiles: DataFrame, grid: float | None = None) -> DataFrame:
    """Lowest covering 5-metre tile and pixel value under each point ``(route_id, idx, x, y)``."""
    return sample_first_tile(points, ["route_id", "idx"], tiles, ("x", "y"), grid)


def dtm_samples(points_wgs84: DataFrame, tiles: DataFrame, grid: float | None = None) -> DataFrame:
    """Every covering EU DTM tile under each point ``(route_id, idx, lon, lat)``, projected
    to ETRS89-LAEA; an uncovered point keeps one row with NULL ``rid`` and ``value``."""
    pts = crs.wgs84_to_laea(points_wgs84.select("route_id", "idx", "lon", "lat"), "lon", "lat")
    # Cut the projection's long expression chain before the joins, so that the
    # optimiser never propagates constraints through it.
    pts = pts.checkpoint(eager=True)
    s = sample_all_tiles(pts, ["route_id", "idx"], tiles, ("x3035", "y3035"), grid)
    return s.join(pts.select("route_id", "idx", "x3035", "y3035"), ["route_id", "idx"]).select(
        "route_id", "idx", "x3035", "y3035", "rid", "value")


def smooth(rows: DataFrame, order: list[Column], value: str, preceding: int) -> DataFrame:
    """Trailing mean of ``value`` over each row and the ``preceding`` rows before it, per route,
    in ``order`` (whose first column must be ``idx``)."""
    pos = ordinal(rows, ["route_id"], order, "_pos", chunk_by("idx"))
    return trailing_mean(pos, ["route_id"], "_pos", value, preceding, "rolling")


def drape(samples: DataFrame, points: DataFrame, preceding: int = DMR_PRECEDING,
          xy: tuple[str, str] = ("x", "y")) -> DataFrame:
    """Points ``(route_id, idx, x, y, z)`` with heights replaced by the trailing mean of sampled terrain.

    ``samples`` holds covered points only, so the frame spans uncovered ones.
    ``z`` is NULL where the frame has no height.
    """
    sm = smooth(samples.select("route_id", "idx", "value"), [F.col("idx")], "value", preceding)
    j = sm.join(points.select("route_id", "idx", F.col(xy[0]).alias("x"), F.col(xy[1]).alias("y")),
                ["route_id", "idx"])
    return j.select("route_id", "idx", "x", "y", F.col("rolling").alias("z"))


def draped_lines(points: DataFrame) -> DataFrame:
    """One line per route from its draped points with a height; an empty line if none has one."""
    lines = points.groupBy("route_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("z").isNotNull(), F.struct(
            F.col("idx").alias("_o"), "x", "y", "z")))).alias("_p"))
    return lines.select("route_id", F.size("_p").cast("int").alias("n_vertices"),
                        F.transform("_p", lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"),
                                                             p["z"].alias("z"))).alias("geom"))


def corrected_height(z: Column, value: Column,
                     max_diff: float = MAX_HEIGHT_DIFF, min_z: float = MIN_PLAUSIBLE_Z) -> Column:
    """Terrain height where the survey is implausible (far from terrain, or too low), else z.
    Without terrain, a low z becomes NULL."""
    return (
        F.when(value.isNotNull() & ((F.abs(z - value) > max_diff) | (z < min_z)), value)
        .when(value.isNull() & (z >= min_z), z)
        .when(value.isNull() & (z < min_z), F.lit(None).cast("double"))
        .otherwise(z)
    )


def repair_rows(samples: DataFrame, heights: DataFrame) -> DataFrame:
    """DTM sample rows with surveyed ``z`` and the ``corrected`` height."""
    j = samples.join(heights.select("route_id", "idx", "z"), ["route_id", "idx"])
    return j.withColumn("corrected", corrected_height(F.col("z"), F.col("value")))


def correct(rows: DataFrame, positions: DataFrame, preceding: int = DTM_PRECEDING,
            xy: tuple[str, str] = ("x", "y")) -> DataFrame:
    """Smooth repaired heights over (idx, rid) rows and build one line per route."""
    sm = smooth(rows.select("route_id", "idx", "rid", "corrected"),
                [F.col("idx"), F.col("rid").asc_nulls_last()], "corrected", preceding)
    j = sm.join(positions.select("route_id", "idx", F.col(xy[0]).alias("x"), F.col(xy[1]).alias("y")),
                ["route_id", "idx"])
    pts = j.filter(F.col("rolling").isNotNull()).select("route_id", "_pos", "x", "y", F.col("rolling").alias("z"))
    lines = assemble_line(pts, ["route_id"], "_pos", ["x", "y", "z"])
    every = rows.select("route_id").distinct()
    return every.join(lines, "route_id", "left").select(
        "route_id",
        F.coalesce("n_vertices", F.lit(0)).cast("int").alias("n_vertices"),
        F.coalesce("geom", F.array().cast("array<struct<x:double,y:double,z:double>>")).alias("geom"),
    )


def corrections_report(rows: DataFrame) -> DataFrame:
    """Vertices whose surveyed height the repair replaced or nulled, with the reason."""
    changed = rows.filter(~F.col("corrected").eqNullSafe(F.col("z")) | F.col("corrected").isNull())
    return changed.select(
        "route_id", "idx", "rid", "z", "value", "corrected",
        F.when(F.col("z") < MIN_PLAUSIBLE_Z, F.lit("low")).otherwise(F.lit("far")).alias("reason"),
    )


def gradient(draped_points: DataFrame) -> DataFrame:
    """Per consecutive pair of draped points: run, rise, gradient in per mille and chainage."""
    p = ordinal(draped_points, ["route_id"], [F.col("idx")], "_pos", chunk_by("idx"))
    p = with_neighbours(p, ["route_id"], "_pos", ["x", "y", "z"], prev=0, nxt=1)
    p = p.filter(F.col("next_x").isNotNull()).withColumns({
        "run_m": F.sqrt((F.col("next_x") - F.col("x")) ** 2 + (F.col("next_y") - F.col("y")) ** 2),
        "rise_m": F.col("next_z") - F.col("z"),
    })
    p = running_sum(p, ["route_id"], ["_pos"], F.col("run_m"), "chainage_m", F.floor(F.col("_pos") / (1 << 15)),
                    inclusive=False)
    return p.select(
        "route_id",
        (F.col("_pos") + 1).cast("int").alias("seq"),
        "run_m", "rise_m",
        F.when(F.col("run_m") != 0, 1000 * F.col("rise_m") / F.col("run_m")).alias("gradient_permille"),
        F.col("chainage_m").cast("double").alias("chainage_m"),
        F.col("z"),
        F.col("next_z"),
    )


def steepest(profile: DataFrame, top: int = 10, window_m: float = GRADIENT_WINDOW_M) -> DataFrame:
    """Routes with the steepest sustained gradient over any ``window_m`` stretch, top ``top``.

    For each point i, the first point j with chainage at least ``window_m``
    further is found with a running "last seen" over points and targets sorted
    by chainage, descending, which is linear in the number of points.
    """
    pts = profile.select("route_id", F.col("seq").alias("i"), F.col("chainage_m").alias("c"), "z")
    last = profile.groupBy("route_id").agg(F.max_by(F.struct(
        (F.col("seq") + 1).alias("i"), (F.col("chainage_m") + F.col("run_m")).alias("c"),
        F.col("next_z").alias("z")), "seq").alias("l")).select("route_id", "l.*")
    pts = pts.unionByName(last)
    data = pts.select("route_id", F.col("c").alias("key"), F.lit(1).alias("kind"), F.col("i").alias("j"),
                      F.col("c").alias("cj"), F.col("z").alias("zj"),
                      F.lit(None).cast("int").alias("i"), F.lit(None).cast("double").alias("ci"),
                      F.lit(None).cast("double").alias("zi"))
    queries = pts.select("route_id", (F.col("c") + window_m).alias("key"), F.lit(0).alias("kind"),
                         F.lit(None).cast("int").alias("j"), F.lit(None).cast("double").alias("cj"),
                         F.lit(None).cast("double").alias("zj"), "i", F.col("c").alias("ci"), F.col("z").alias("zi"))
    both = data.unionByName(queries)
    w = Window.partitionBy("route_id").orderBy(F.col("key").desc(), F.col("kind").desc(), F.col("j").desc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_hit", F.last(F.when(F.col("kind") == 1, F.struct("j", "cj", "zj")),
                                           ignorenulls=True).over(w))
    q = found.filter((F.col("kind") == 0) & F.col("_hit").isNotNull())
    q = q.withColumn("grade", 1000 * F.abs(F.col("_hit.zj") - F.col("zi")) / (F.col("_hit.cj") - F.col("ci")))
    worst = q.groupBy("route_id").agg(F.max_by(F.struct("grade", (-F.col("ci")).alias("neg_c")),
                                               F.struct("grade", (-F.col("ci")).alias("neg_c"))).alias("w"))
    ranked = worst.select("route_id", F.col("w.grade").alias("worst_permille"), (-F.col("w.neg_c")).alias("at_m"))
    topk = ranked.orderBy(F.col("worst_permille").desc(), F.col("route_id").asc()).limit(top)
    rw = Window.orderBy(F.col("worst_permille").desc(), F.col("route_id").asc())
    return topk.select(F.row_number().over(rw).cast("int").alias("rank"), "route_id", "worst_permille", "at_m")
