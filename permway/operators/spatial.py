"""Distributed spatial joins on a regular grid.

Spark has no spatial index, and a theta join on distance plans as a nested
loop. Every join here becomes an equi-join on grid cells followed by an exact
filter, so it shuffles by cell and scales with the data:

* :func:`radius_join`: all pairs within a distance, one side copied to its
  3 x 3 neighbourhood of cells.
* :func:`nearest_segment`: exact 1-nearest neighbour with no distance limit.
  It searches a 3 x 3 neighbourhood. Points without a segment that close go
  down a hierarchy of occupied cells and meet only the segments within reach.
* :func:`covering_tiles`: raster tiles whose closed footprint holds a point.
* :func:`points_in_polygon`: even-odd ray casting against polygon edges
  bucketed into horizontal bands.

Hot cells (a junction where many ways meet) are split by adaptive execution's
skew-join handling; no cell is ever collected into one row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permway.functions.geometry import planar_distance, point_segment_distance

# Relative widening of grid cells so that floating-point rounding in the
# cell division can never lose a pair that lies exactly at the radius.
CELL_MARGIN = 1e-9


def _neighbour_offsets() -> Column:
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                     for dx in (-1, 0, 1) for dy in (-1, 0, 1)])


def radius_join(
    left: DataFrame,
    right: DataFrame,
    radius: float,
    left_xy: tuple[str, str],
    right_xy: tuple[str, str],
    dist: str = "dist",
    extra: Callable[[DataFrame], Column] | None = None,
) -> DataFrame:
    """All pairs of rows with planar distance ``<= radius`` (boundary included).

    Columns of both sides must have distinct names. ``extra`` may add a join
    condition evaluated on the joined rows (for example ``id < other_id``).
    """
    size = radius * (1 + CELL_MARGIN)
    lx, ly = left_xy
    rx, ry = right_xy
    lcell = left.withColumns({
        "_cx": F.floor(F.col(lx) / size).cast("long"),
        "_cy": F.floor(F.col(ly) / size).cast("long"),
    })
    rcell = (
        right.withColumn("_off", F.explode(_neighbour_offsets()))
        .withColumns({
            "_cx": F.floor(F.col(rx) / size).cast("long") + F.col("_off.dx"),
            "_cy": F.floor(F.col(ry) / size).cast("long") + F.col("_off.dy"),
        })
        .drop("_off")
    )
    joined = lcell.join(rcell, ["_cx", "_cy"]).drop("_cx", "_cy")
    joined = joined.withColumn(dist, planar_distance(F.col(lx), F.col(ly), F.col(rx), F.col(ry)))
    cond = F.col(dist) <= radius
    if extra is not None:
        cond = cond & extra(joined)
    return joined.filter(cond)


def _segment_cells(size: float) -> Column:
    """Distinct grid cells touched by the segment (_ax,_ay)-(_bx,_by).

    The segment is cut into pieces no longer than a cell, so a long segment
    touches only the cells along it rather than every cell of its bounding box.
    """
    ax, ay, bx, by = F.col("_ax"), F.col("_ay"), F.col("_bx"), F.col("_by")
    length = planar_distance(ax, ay, bx, by)
    n = F.greatest(F.lit(1), F.ceil(length / size).cast("int"))
    eps = size * CELL_MARGIN

    def piece_cells(t):
        f0 = t / n
        f1 = (t + 1) / n
        x0, x1 = ax + (bx - ax) * f0, ax + (bx - ax) * f1
        y0, y1 = ay + (by - ay) * f0, ay + (by - ay) * f1
        cx0 = F.floor((F.least(x0, x1) - eps) / size).cast("long")
        cx1 = F.floor((F.greatest(x0, x1) + eps) / size).cast("long")
        cy0 = F.floor((F.least(y0, y1) - eps) / size).cast("long")
        cy1 = F.floor((F.greatest(y0, y1) + eps) / size).cast("long")
        return F.flatten(F.transform(
            F.sequence(cx0, cx1),
            lambda i: F.transform(F.sequence(cy0, cy1), lambda j: F.struct(i.alias("cx"), j.alias("cy"))),
        ))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.lit(0), n - 1), piece_cells)))


def _cells_in_reach(
    points: DataFrame, occupied: DataFrame, point_keys: list[str], match_keys: list[str],
    cell: float, growth: int, span: float, materialize: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    """Each point with the occupied cells that may hold its nearest segment.

    Starts from cells as large as the whole extent and goes down to their
    occupied parts, ``growth`` times smaller, until the cells have side
    ``cell``. At each step an occupied cell's far corner bounds the distance of
    the nearest segment, and cells beyond the smallest bound are left out.
    """
    levels, size = [occupied], cell
    while size < span:
        size *= growth
        up = levels[-1].select(*match_keys, *(F.floor(F.col(c) / growth).cast("long").alias(c) for c in ("_cx", "_cy")))
        levels.append(materialize("nearest_cells", up.distinct()))
    # The topmost cells, at most three by three for equal match keys, have one common parent.
    found = points.withColumns({"_ux": F.lit(0).cast("long"), "_uy": F.lit(0).cast("long")})
    for k, cells in reversed([*enumerate(levels)]):
        top = k == len(levels) - 1
        parent = {u: F.lit(0).cast("long") if top else F.floor(F.col(c) / growth).cast("long")
                  for u, c in (("_ux", "_cx"), ("_uy", "_cy"))}
        low_x, low_y = F.col("_cx") * size, F.col("_cy") * size
        dx0, dx1 = low_x - F.col("_px"), F.col("_px") - low_x - size
        dy0, dy1 = low_y - F.col("_py"), F.col("_py") - low_y - size
        near = F.hypot(F.greatest(dx0, dx1, F.lit(0.0)), F.greatest(dy0, dy1, F.lit(0.0)))
        far = F.hypot(F.greatest(F.abs(dx0), F.abs(dx1)), F.greatest(F.abs(dy0), F.abs(dy1)))
        # A segment is listed in all cells around a piece of it, so it may pass up to three small cells away.
        bound = F.min(far + 3 * cell).over(Window.partitionBy(*point_keys))
        found = (
            found.join(cells.withColumns(parent), [*match_keys, "_ux", "_uy"]).drop("_ux", "_uy")
            .withColumns({"_near": near, "_bound": bound})
            .filter(F.col("_near") <= F.col("_bound")).drop("_near", "_bound")
        )
        if k:
            found = found.withColumnsRenamed({"_cx": "_ux", "_cy": "_uy"})
            size /= growth
    return found


def nearest_segment(
    points: DataFrame,
    segments: DataFrame,
    point_keys: Sequence[str],
    point_xy: tuple[str, str],
    segment_ab: tuple[str, str, str, str],
    rank: Sequence[str],
    payload: Sequence[str] = (),
    match_keys: Sequence[str] = (),
    cell: float = 0.001,
    growth: int = 8,
    materialize: Callable[[str, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """For every point, its nearest segment by planar distance, with no distance limit.

    Returns ``point_keys`` + ``dist`` + ``rank`` + ``payload``. Ties in distance
    go to the smallest ``rank`` values. A degenerate segment (a = b) is a point.
    With ``match_keys``, a point only considers segments with equal keys.
    A point with no candidate at all (no segment shares its keys) is absent.

    A 3 x 3 neighbourhood of cells of side ``c`` holds every segment closer
    than ``c`` to the point, so a best distance ``< c`` is provably the
    nearest. The other points look for the occupied cells that may hold their
    nearest segment (:func:`_cells_in_reach`) and meet only the segments in
    those. Steps are materialised with ``materialize(name, df)`` (a written
    table), which cuts the lineage.
    """
    px, py = point_xy
    ax, ay, bx, by = segment_ab
    mk = list(match_keys)
    pts = points.select(*point_keys, *[k for k in mk if k not in point_keys],
                        F.col(px).alias("_px"), F.col(py).alias("_py"))
    segs = segments.select(*mk, *rank, *[c for c in payload if c not in rank],
                           F.col(ax).alias("_ax"), F.col(ay).alias("_ay"),
                           F.col(bx).alias("_bx"), F.col(by).alias("_by"))
    if materialize is None:
        def materialize(_name: str, df: DataFrame) -> DataFrame:
            return df.checkpoint(eager=True)

    ext = (
        pts.select(F.col("_px").alias("x"), F.col("_py").alias("y"))
        .unionByName(segs.select(F.least("_ax", "_bx").alias("x"), F.least("_ay", "_by").alias("y")))
        .unionByName(segs.select(F.greatest("_ax", "_bx").alias("x"), F.greatest("_ay", "_by").alias("y")))
        .agg(F.min("x"), F.max("x"), F.min("y"), F.max("y"))
        .first()
    )
    if ext is None or ext[0] is None:
        span = 0.0
    else:
        span = max(ext[1] - ext[0], ext[3] - ext[2])

    best_fields = ["_dist", *rank, *[c for c in payload if c not in rank]]
    segment_cells = (
        segs.withColumn("_cell", F.explode(_segment_cells(cell)))
        .select("*", F.col("_cell.cx").alias("_cx"), F.col("_cell.cy").alias("_cy"))
        .drop("_cell")
    )

    def best_in_cells(point_cells: DataFrame) -> DataFrame:
        found = point_cells.join(segment_cells, [*mk, "_cx", "_cy"]).withColumn(
            "_dist", point_segment_distance(F.col("_px"), F.col("_py"), F.col("_ax"), F.col("_ay"),
                                            F.col("_bx"), F.col("_by")))
        return found.groupBy(*point_keys).agg(F.min(F.struct(*best_fields)).alias("_best"))

    around = (
        pts.withColumn("_off", F.explode(_neighbour_offsets()))
        .withColumns({
            "_cx": F.floor(F.col("_px") / cell).cast("long") + F.col("_off.dx"),
            "_cy": F.floor(F.col("_py") / cell).cast("long") + F.col("_off.dy"),
        })
        .drop("_off")
    )
    out = materialize("nearest_close", best_in_cells(around))
    if cell < span and math.isfinite(span):
        out = out.filter(F.col("_best._dist") < cell)
        pending = materialize("nearest_pending", pts.join(out.select(*point_keys), list(point_keys), "left_anti"))
        if not pending.isEmpty():
            occupied = materialize("nearest_occupied", segment_cells.select(*mk, "_cx", "_cy").distinct())
            reach = _cells_in_reach(pending, occupied, list(point_keys), mk, cell, growth, span, materialize)
            out = out.unionByName(materialize("nearest_far", best_in_cells(reach)))
    return out.select(*point_keys, *[F.col(f"_best.{c}").alias("dist" if c == "_dist" else c)
                                     for c in best_fields])


def covering_tiles(
    points: DataFrame,
    tiles: DataFrame,
    point_xy: tuple[str, str],
    grid: float,
) -> DataFrame:
    """Pairs of point and tile whose closed footprint holds the point.

    ``tiles`` needs ``rid, ulx, uly, scale_x, scale_y, width, height``; only
    these footprint columns are shuffled, never the pixel arrays. ``grid`` is
    the cell size used to bucket footprints; the largest tile side keeps each
    tile in at most four cells.
    """
    px, py = point_xy
    eps = grid * CELL_MARGIN
    foot = tiles.select(
        F.col("rid").alias("_rid"),
        F.col("ulx").alias("_x0"),
        (F.col("ulx") + F.col("width") * F.col("scale_x")).alias("_x1"),
        (F.col("uly") + F.col("height") * F.col("scale_y")).alias("_y0"),
        F.col("uly").alias("_y1"),
    )
    tcell = (
        foot.withColumn("_cx", F.explode(F.sequence(F.floor((F.col("_x0") - eps) / grid).cast("long"),
                                                    F.floor((F.col("_x1") + eps) / grid).cast("long"))))
        .withColumn("_cy", F.explode(F.sequence(F.floor((F.col("_y0") - eps) / grid).cast("long"),
                                                F.floor((F.col("_y1") + eps) / grid).cast("long"))))
    )
    pcell = points.withColumns({
        "_cx": F.floor(F.col(px) / grid).cast("long"),
        "_cy": F.floor(F.col(py) / grid).cast("long"),
    })
    joined = pcell.join(tcell, ["_cx", "_cy"])
    inside = (
        (F.col("_x0") <= F.col(px)) & (F.col(px) <= F.col("_x1"))
        & (F.col("_y0") <= F.col(py)) & (F.col(py) <= F.col("_y1"))
    )
    return joined.filter(inside).drop("_cx", "_cy", "_x0", "_x1", "_y0", "_y1").withColumnRenamed("_rid", "rid")


def tile_grid_size(tiles: DataFrame) -> float:
    """The largest footprint side of a tile table, used as the bucketing grid."""
    row = tiles.agg(
        F.max(F.abs(F.col("width") * F.col("scale_x"))).alias("w"),
        F.max(F.abs(F.col("height") * F.col("scale_y"))).alias("h"),
    ).first()
    if row is None or row["w"] is None:
        return 1.0
    return float(max(row["w"], row["h"], 1e-6))


def pixel_value(x: Column, y: Column) -> Column:
    """Value of the pixel holding (x, y) in a joined tile row; NULL on the right or
    bottom edge (col = width or row = height) and for nodata pixels."""
    col = F.floor((x - F.col("ulx")) / F.col("scale_x")).cast("int")
    row = F.floor((F.col("uly") - y) / (-F.col("scale_y"))).cast("int")
    ok = (col >= 0) & (col < F.col("width")) & (row >= 0) & (row < F.col("height"))
    return F.when(ok, F.try_element_at(F.col("values"), row * F.col("width") + col + 1))


def points_in_polygon(
    points: DataFrame,
    edges: DataFrame,
    point_keys: Sequence[str],
    point_xy: tuple[str, str],
    bands: int = 1024,
) -> DataFrame:
    """Flag points inside a polygon by even-odd ray casting (points on an edge are inside).

    ``edges`` has ``x0, y0, x1, y1`` for every edge of every ring. Edges are
    bucketed into horizontal bands and each point meets only the edges of its
    band. ``point_keys`` must identify a point. Returns ``points`` with a
    boolean column ``inside``.
    """
    px, py = point_xy
    ext = edges.agg(F.min(F.least("y0", "y1")), F.max(F.greatest("y0", "y1"))).first()
    if ext is None or ext[0] is None:
        return points.withColumn("inside", F.lit(False))
    y_min, y_max = float(ext[0]), float(ext[1])
    height = max((y_max - y_min) / bands, 1e-12)
    e = edges.withColumn(
        "_band",
        F.explode(F.sequence(F.floor((F.least("y0", "y1") - y_min) / height).cast("long"),
                             F.floor((F.greatest("y0", "y1") - y_min) / height).cast("long"))),
    )
    keys = list(point_keys)
    p = points.withColumn("_band", F.floor((F.col(py) - y_min) / height).cast("long"))
    j = p.select(*keys, "_band", F.col(px).alias("_x"), F.col(py).alias("_y")).join(e, "_band")
    x, y = F.col("_x"), F.col("_y")
    x0, y0, x1, y1 = F.col("x0"), F.col("y0"), F.col("x1"), F.col("y1")
    crosses = ((y0 > y) != (y1 > y)) & (x < F.try_divide((x1 - x0) * (y - y0), y1 - y0) + x0)
    cross = (x1 - x0) * (y - y0) - (y1 - y0) * (x - x0)
    on_edge = (cross == 0) & (x >= F.least(x0, x1)) & (x <= F.greatest(x0, x1)) \
        & (y >= F.least(y0, y1)) & (y <= F.greatest(y0, y1))
    flags = j.groupBy(*keys).agg(
        (F.sum(F.when(crosses, 1).otherwise(0)) % 2 == 1).alias("_odd"),
        F.max(on_edge.cast("int")).alias("_on"),
    )
    out = p.join(flags, keys, "left").withColumn(
        "inside", F.coalesce(F.col("_odd") | (F.col("_on") == 1), F.lit(False)))
    return out.drop("_band", "_odd", "_on")
