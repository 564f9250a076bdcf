"""Raster operators: burning points into a grid, filling gaps, tiling, sampling, profiling.

A sheet's grid is held in squares of cells while it is built, one row each, or
given as cell rows ``(sheet, row, col, z)``. It is stored as tiles ``(rid, ulx, uly, scale_x, scale_y, width, height,
values)`` with a row-major ``values`` array (NULL = nodata) once cut. Each
sheet has its own grid origin, so tiles of different sheets may overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from permway.operators.numbering import Materialize, checkpointed, number_rows, running_offsets
from permway.operators.spatial import covering_tiles, pixel_value, tile_grid_size
from permway.session import small_arrow_rows

RESOLUTION = 5.0
TILE_SIZE = 32
FILL_DISTANCE = 100
#: Cells on a side of the squares that a grid is held in: whole tiles, and no less than ``FILL_DISTANCE``.
BLOCK = 128
#: A square's points are gathered in lots of so many consecutive ``seq``, which a 16-bit number tells apart.
LOT = 1 << 16
#: Points that a task holds at a time.
POINTS_AT_ONCE = 1 << 20


def sheet_grids(points: DataFrame, res: float = RESOLUTION) -> DataFrame:
    """Per sheet: origin (min x, max y) and grid size in pixels."""
    return points.groupBy("sheet").agg(
        F.min("x").alias("ulx"),
        F.max("y").alias("uly"),
        F.max("x").alias("_maxx"),
        F.min("y").alias("_miny"),
    ).select(
        "sheet", "ulx", "uly",
        (F.floor((F.col("_maxx") - F.col("ulx")) / res) + 1).cast("int").alias("width"),
        (F.floor((F.col("uly") - F.col("_miny")) / res) + 1).cast("int").alias("height"),
    )


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Points ``(square, seq, cell, z)`` packed into one row per square and lot, for every ``POINTS_AT_ONCE`` points."""
    def packed(points: pa.Table) -> pa.RecordBatch:
        square, cell = (points.column(c).to_numpy() for c in ("square", "cell"))
        # Points without a place in the order come before all others.
        seq = points.column("seq").fill_null(np.iinfo(np.int64).min).to_numpy()
        z, known = points.column("z").fill_null(0).to_numpy(), points.column("z").is_valid().to_numpy()
        lot = seq // LOT
        order = np.lexsort((lot, square))
        square, lot = square[order], lot[order]
        starts = np.flatnonzero(np.append(True, (square[1:] != square[:-1]) | (lot[1:] != lot[:-1])))
        columns = {"seq": (seq % LOT).astype(np.uint16), "cell": cell, "z": z, "known": known}
        ends = np.append(starts, len(order)).astype(np.int32)
        return pa.record_batch({"square": square[starts], "lot": lot[starts]} | {
            name: pa.Array.from_buffers(pa.binary(), len(starts), [
                None, pa.py_buffer(ends * values.itemsize), pa.py_buffer(np.ascontiguousarray(values[order]))])
            for name, values in columns.items()})

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= POINTS_AT_ONCE:
            yield packed(pa.Table.from_batches(held))
            held, n = [], 0
    if n:
        yield packed(pa.Table.from_batches(held))


def _once(lots: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Points ``[seq, cell, known, z]`` of one lot in order, repeats of a point once."""
    seq, cell, known, z = (np.concatenate(c) for c in zip(*lots))
    order = np.lexsort((z, known, cell, seq))
    seq, cell = seq[order], cell[order]
    last = np.append((seq[1:] != seq[:-1]) | (cell[1:] != cell[:-1]), True)[: len(seq)]
    return [seq[last], cell[last], known[order][last], z[order][last]]


def in_blocks(cells: DataFrame, grids: DataFrame, side: int = BLOCK, materialize: Materialize = checkpointed,
              at: tuple[Column, Column] | None = None) -> DataFrame:
    """Cell rows ``(sheet, row, col, z)`` gathered into squares of ``side`` x ``side`` cells.

    Every square of a sheet is one row, even an empty one: ``heights`` and
    ``n_points`` list its cells row by row, where a NULL height is nodata. With a
    column ``seq`` a cell may come several times: the highest ``seq`` gives its
    height and ``n_points`` counts them, exact repeats once. Points are packed by
    square and written before they are dealt out, so that few rows are sorted, and read lot
    by lot of ``seq``, so that no square's points need to fit in memory.
    ``at`` gives row and column by other columns of ``cells`` and ``grids``.
    Rows that are squares already stay as they are.
    """
    if "heights" in cells.columns:
        return cells
    # A square is one number while cells are dealt out and sorted: its sheet's number, then its place there.
    sheets = number_rows(grids, ["sheet"], "_sheet", materialize)
    across = F.floor((F.col("width") - 1) / side) + 1
    number = lambda down, right: (F.shiftleft("_sheet", 32) + down * across + right).cast("long").alias("square")
    seq = F.col("seq") if "seq" in cells.columns else F.lit(0)
    row, col = at or (F.col("row"), F.col("col"))
    placed = cells.join(F.broadcast(sheets), "sheet").select(
        row.alias("row"), col.alias("col"), "_sheet", "width", seq.cast("long").alias("seq"), F.col("z").cast("double").alias("z")
    ).select(
        number(F.floor(F.col("row") / side), F.floor(F.col("col") / side)), "seq",
        (F.col("row") % side * side + F.col("col") % side).cast("int").alias("cell"), "z")
    with small_arrow_rows(cells.sparkSession):
        lots = materialize("packed_cells", placed.mapInArrow(
            _pack, "square long, lot long, seq binary, cell binary, z binary, known binary"))
    # Each square has one row without a point, so that those without any point are there too.
    places = lambda length: F.sequence(F.lit(0), F.floor((F.col(length) - 1) / side).cast("int"))
    none = [F.lit(b"").alias(c) for c in ("seq", "cell", "z", "known")]
    empty = sheets.select("_sheet", "width", F.explode(places("height")).alias("br")).select(
        "*", F.explode(places("width")).alias("bc")).select(number(F.col("br"), F.col("bc")), F.lit(0).cast("long").alias("lot"), *none)
    dealt = lots.unionByName(empty).repartition("square").sortWithinPartitions("square", "lot")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, lot, held, n = None, None, [], 0

        def settle() -> None:
            # Of a cell's points the last one stays.
            _, cell, known, z = _once(held)
            heights[cell], valid[cell] = z, known
            counts[:] += np.bincount(cell, minlength=side * side).astype(np.int32)

        def block() -> pa.RecordBatch:
            return pa.record_batch({"square": pa.array([key]), "heights": _as_list(heights, valid), "n_points": _as_list(counts)})

        for batch in batches:
            squares, lots = batch.column("square").to_pylist(), batch.column("lot").to_pylist()
            columns = [(batch.column(c), kind) for c, kind in (("seq", np.uint16), ("cell", np.int32), ("known", bool), ("z", np.float64))]
            for k, place in enumerate(zip(squares, lots)):
                if place != (key, lot):
                    if held:
                        settle()
                    if place[0] != key:
                        if key is not None:
                            yield block()
                        heights, valid, counts = np.zeros(side * side), np.zeros(side * side, bool), np.zeros(side * side, np.int32)
                    (key, lot), held, n = place, [], 0
                held.append([np.frombuffer(column[k].as_buffer(), kind) for column, kind in columns])
                n += len(held[-1][0])
                if n > POINTS_AT_ONCE:
                    held, n = [_once(held)], 0
        if key is not None:
            settle()
            yield block()

    blocks = dealt.mapInArrow(gather, "square long, heights array<double>, n_points array<int>")
    place = F.col("square").bitwiseAND((1 << 32) - 1)
    return blocks.join(F.broadcast(sheets), F.shiftright("square", 32) == F.col("_sheet")).select(
        "sheet", F.floor(place / across).cast("int").alias("br"), (place % across).cast("int").alias("bc"),
        "width", "height", "heights", "n_points")


def _as_list(values: np.ndarray, valid: np.ndarray | None = None) -> pa.ListArray:
    """One list of all ``values``, row by row, with NULL where they are not ``valid``."""
    mask = None if valid is None else ~valid.ravel()
    return pa.ListArray.from_arrays(pa.array([0, values.size], pa.int32()), pa.array(values.ravel(), mask=mask))


def _square(heights: pa.ListScalar, side: int) -> tuple[np.ndarray, np.ndarray]:
    """The heights of a square, and which of its cells have one."""
    values = heights.values
    return (values.fill_null(0).to_numpy().reshape(side, side),
            values.is_valid().to_numpy(zero_copy_only=False).reshape(side, side))


def block_cells(blocks: DataFrame, side: int = BLOCK) -> DataFrame:
    """The cells of squares that hold a point ``(sheet, row, col, z, n_points)``."""
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                sheet, br, bc = (batch.column(c)[k].as_py() for c in ("sheet", "br", "bc"))
                counts = batch.column("n_points")[k].values.to_numpy()
                at = np.flatnonzero(counts)
                yield pa.record_batch({
                    "sheet": pa.repeat(pa.scalar(sheet, pa.string()), len(at)), "row": pa.array(at // side + br * side, pa.int32()),
                    "col": pa.array(at % side + bc * side, pa.int32()), "z": batch.column("heights")[k].values.take(pa.array(at)),
                    "n_points": pa.array(counts[at], pa.int32())})

    return blocks.select("sheet", "br", "bc", "heights", "n_points").mapInArrow(
        cells, "sheet string, row int, col int, z double, n_points int")


def rasterize(points: DataFrame, grids: DataFrame, res: float = RESOLUTION, as_blocks: bool = False,
              materialize: Materialize = checkpointed) -> DataFrame:
    """Cells holding points: the height of the point with the highest ``seq`` wins; 0 is nodata.

    Exact repeats of a point count once. One shuffle, keyed by square of cells;
    ``as_blocks`` returns these squares (:func:`in_blocks`) instead of cell rows.
    """
    heights = points.select("sheet", "seq", "x", "y", F.when(F.col("z") != 0, F.col("z")).alias("z"))
    blocks = in_blocks(heights, grids, materialize=materialize, at=(
        F.floor((F.col("uly") - F.col("y")) / res).cast("int"), F.floor((F.col("x") - F.col("ulx")) / res).cast("int")))
    return blocks if as_blocks else block_cells(blocks)


def _spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal out rows that are about to be exploded.

    The number of partitions is given, because adaptive execution would merge
    them by their size before the explosion.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def full_grid(grids: DataFrame) -> DataFrame:
    """Every (sheet, row, col) of every sheet's grid; the rows of a sheet spread over tasks."""
    rows = grids.select("sheet", "width", F.explode(F.sequence(F.lit(0), F.col("height") - 1)).alias("row"))
    return _spread(rows, "sheet", "row").select(
        "sheet", "row", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("col"))


def _nearest(z: np.ndarray, valid: np.ndarray, reach: int, steps: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each cell the weighted height and the weight of the nearest valid cell before it in its line.

    The last valid cell before the line begins lies ``steps`` away from its first
    cell and has the height ``before``; no steps mean that there is none.
    """
    place = np.arange(z.shape[1])
    at = np.maximum.accumulate(np.where(valid, place, -1), axis=1)
    outside = np.where(steps > 0, steps, np.inf)[:, None] + place
    distance = np.where(at < 0, outside, np.maximum(place - at, 1))
    near = distance <= reach
    value = np.where(at < 0, before[:, None], np.take_along_axis(z, np.maximum(at, 0), axis=1))
    return np.where(near, value / distance, 0.0), np.where(near, 1.0 / distance, 0.0)


def _border(z: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first valid cell of each line: how many steps it lies from outside the line (0: none), and its height."""
    first = valid.argmax(axis=1)
    return np.where(valid.any(axis=1), first + 1, 0), np.take_along_axis(z, first[:, None], axis=1)[:, 0]


def _views(a: np.ndarray) -> list[np.ndarray]:
    """Lines of a square as seen from its left, right, upper and lower side."""
    return [a, a[:, ::-1], a.T, a.T[:, ::-1]]


def fill_gaps(cells: DataFrame, grids: DataFrame, max_distance: int = FILL_DISTANCE, side: int = BLOCK,
              as_blocks: bool = False) -> DataFrame:
    """Fill empty cells by inverse-distance weighting of the nearest valid cell to the left,
    right, above and below, each at most ``max_distance`` pixels away.

    Only originally valid cells are sources; filling never crosses sheets. A
    sheet is filled in squares of ``side`` x ``side`` cells (:func:`in_blocks`), which
    ``cells`` may be already and which ``as_blocks`` returns. From each of the four
    squares beside it a square gets one cell per line, the nearest valid one.
    """
    reach, side = max_distance, max(side, max_distance)
    kinds = "sheet string, br int, bc int, width int, height int, kind int, steps array<int>, heights array<double>"

    def with_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                sheet, br, bc, width, height = (batch.column(c)[k].as_py() for c in ("sheet", "br", "bc", "width", "height"))
                z, valid = _square(batch.column("heights")[k], side)
                rows = [(br, bc, 4, np.zeros(0, np.int32), z, valid)]
                # What this square shows on one side is what its neighbour there finds on the other.
                for kind, (down, right) in enumerate(((0, -1), (0, 1), (-1, 0), (1, 0))):
                    to = br + down, bc + right
                    if 0 <= to[0] * side < height and 0 <= to[1] * side < width:
                        steps, heights = _border(_views(z)[kind], _views(valid)[kind])
                        rows.append((*to, kind ^ 1, steps.astype(np.int32), heights, steps > 0))
                for to_row, to_col, kind, steps, heights, given in rows:
                    yield pa.record_batch({
                        "sheet": pa.array([sheet], pa.string()),
                        **{c: pa.array([v], pa.int32()) for c, v in (("br", to_row), ("bc", to_col), ("width", width), ("height", height), ("kind", kind))},
                        "steps": _as_list(steps), "heights": _as_list(heights, given)})

    def fill(key: tuple[pa.Scalar, ...], part: pa.Table) -> pa.Table:
        sheet, br, bc = (k.as_py() for k in key)
        borders = [(np.zeros(side, np.int32), np.zeros(side))] * 4
        for kind, steps, heights in zip(*(part.column(c) for c in ("kind", "steps", "heights"))):
            if kind.as_py() == 4:
                z, given = _square(heights, side)
            else:
                borders[kind.as_py()] = steps.values.to_numpy(), heights.values.fill_null(0).to_numpy()
        found = [_nearest(a, b, reach, *border) for a, b, border in zip(_views(z), _views(given), borders)]
        back = [lambda a: a, lambda a: a[:, ::-1], lambda a: a.T, lambda a: a[:, ::-1].T]
        left, right, above, below = ([turn(a) for a in pair] for turn, pair in zip(back, found))
        total, weight = (left[k] + right[k] + above[k] + below[k] for k in (0, 1))
        width, height = (part.column(c)[0].as_py() for c in ("width", "height"))
        inside = np.zeros((side, side), bool)
        inside[: height - br * side, : width - bc * side] = True
        heights = np.where(given, z, total / np.where(weight > 0, weight, 1))
        return pa.table({
            "sheet": pa.array([sheet], pa.string()),
            **{c: pa.array([v], pa.int32()) for c, v in (("br", br), ("bc", bc), ("width", width), ("height", height))},
            "heights": _as_list(heights, inside & (given | (weight > 0))), "filled": _as_list(~given)})

    blocks = in_blocks(cells, grids, side).select("sheet", "br", "bc", "width", "height", "heights")
    filled = blocks.mapInArrow(with_borders, kinds).groupBy("sheet", "br", "bc").applyInArrow(
        fill, "sheet string, br int, bc int, width int, height int, heights array<double>, filled array<boolean>")
    if as_blocks:
        return filled

    def cells_with_height(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                sheet, br, bc = (batch.column(c)[k].as_py() for c in ("sheet", "br", "bc"))
                heights = batch.column("heights")[k].values
                at = np.flatnonzero(heights.is_valid().to_numpy(zero_copy_only=False))
                yield pa.record_batch({
                    "sheet": pa.repeat(pa.scalar(sheet, pa.string()), len(at)), "row": pa.array(at // side + br * side, pa.int32()),
                    "col": pa.array(at % side + bc * side, pa.int32()), "z": heights.take(pa.array(at)),
                    "filled": batch.column("filled")[k].values.take(pa.array(at))})

    return filled.select("sheet", "br", "bc", "heights", "filled").mapInArrow(
        cells_with_height, "sheet string, row int, col int, z double, filled boolean")


def tile(cells: DataFrame, grids: DataFrame, res: float = RESOLUTION, size: int = TILE_SIZE,
         materialize: Materialize = checkpointed) -> DataFrame:
    """Cut each sheet's grid into ``size`` x ``size`` tiles numbered from 1 by sheet, row, column.

    Every block is a tile, even an empty one. Tile numbers come from a
    per-sheet table, whose tile counts are added up in ranges of sheets. Cells
    are cut in squares of several tiles (:func:`in_blocks`), which ``cells`` may be already.
    """
    g = grids.withColumns({
        "nbr": F.ceil(F.col("height") / size).cast("int"),
        "nbc": F.ceil(F.col("width") / size).cast("int"),
    })
    g = running_offsets(g, ["sheet"], F.col("nbr") * F.col("nbc"), "_off", materialize)
    side = size * max(1, BLOCK // size)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                sheet, down, right, width, height = (batch.column(c)[k].as_py() for c in ("sheet", "br", "bc", "width", "height"))
                z, valid = _square(batch.column("heights")[k], side)
                high, wide = min(side, height - down * side), min(side, width - right * side)
                corners = [(r, c) for r in range(0, high, size) for c in range(0, wide, size)]
                spans = [(slice(r, min(r + size, high)), slice(c, min(c + size, wide))) for r, c in corners]
                values = pa.array(np.concatenate([z[s].ravel() for s in spans]), mask=~np.concatenate([valid[s].ravel() for s in spans]))
                ends = np.cumsum([0, *(z[s].size for s in spans)])
                yield pa.record_batch({
                    "sheet": pa.repeat(pa.scalar(sheet, pa.string()), len(corners)),
                    "br": pa.array([(down * side + r) // size for r, _ in corners], pa.int32()),
                    "bc": pa.array([(right * side + c) // size for _, c in corners], pa.int32()),
                    "values": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)})

    tiles = in_blocks(cells, grids, side).select("sheet", "br", "bc", "width", "height", "heights").mapInArrow(
        cut, "sheet string, br int, bc int, values array<double>")
    return tiles.join(F.broadcast(g), "sheet").select(
        (F.col("_off") + F.col("br") * F.col("nbc") + F.col("bc") + 1).cast("long").alias("rid"),
        "sheet",
        "br",
        "bc",
        (F.col("ulx") + res * size * F.col("bc")).alias("ulx"),
        (F.col("uly") - res * size * F.col("br")).alias("uly"),
        F.lit(res).alias("scale_x"),
        F.lit(-res).alias("scale_y"),
        F.least(F.lit(size), F.col("width") - size * F.col("bc")).cast("int").alias("width"),
        F.least(F.lit(size), F.col("height") - size * F.col("br")).cast("int").alias("height"),
        "values",
    )


def tile_profile(tiles: DataFrame, name: str) -> DataFrame:
    """One row describing a tiled raster: scales, sizes, alignment, extent, nodata, bad tiles."""
    first = tiles.agg(F.min_by(F.struct("ulx", "uly", "scale_x", "scale_y"), "rid").alias("f")).first()
    f = first["f"] if first is not None else None
    if f is None:
        whole = F.lit(True)
    else:
        rx = (F.col("ulx") - F.lit(f["ulx"])) / F.lit(f["scale_x"])
        ry = (F.col("uly") - F.lit(f["uly"])) / F.lit(f["scale_y"])
        whole = (F.abs(rx - F.round(rx)) < 1e-9) & (F.abs(ry - F.round(ry)) < 1e-9)
    j = tiles
    x_end = F.col("ulx") + F.col("width") * F.col("scale_x")
    y_end = F.col("uly") + F.col("height") * F.col("scale_y")
    nulls = F.aggregate("values", F.lit(0).cast("long"),
                        lambda acc, v: acc + F.when(v.isNull(), 1).otherwise(0))
    return j.agg(
        F.count(F.lit(1)).alias("n_tiles"),
        F.count_distinct("scale_x", "scale_y").cast("int").alias("n_scale"),
        F.max("width").alias("max_width"),
        F.max("height").alias("max_height"),
        F.coalesce(F.min(whole.cast("int")) == 1, F.lit(True)).alias("aligned"),
        F.min(F.least("ulx", x_end)).alias("min_x"),
        F.min(F.least("uly", y_end)).alias("min_y"),
        F.max(F.greatest("ulx", x_end)).alias("max_x"),
        F.max(F.greatest("uly", y_end)).alias("max_y"),
        F.coalesce(F.sum(F.size("values")), F.lit(0)).cast("long").alias("n_pixels"),
        F.coalesce(F.sum(nulls), F.lit(0)).cast("long").alias("n_nodata"),
        F.coalesce(F.sum(F.when(F.size("values") != F.col("width") * F.col("height"), 1).otherwise(0)),
                   F.lit(0)).cast("long").alias("n_bad"),
    ).select(F.lit(name).alias("raster"), "*")


def sample_first_tile(points: DataFrame, keys: list[str], tiles: DataFrame, xy: tuple[str, str],
                      grid: float | None = None) -> DataFrame:
    """For each point covered by a tile: the lowest covering ``rid`` and its pixel value
    (NULL on the right or bottom edge or at nodata). Uncovered points are absent.

    The cover join moves only footprints; pixel arrays meet each point once,
    in a join on ``rid``.
    """
    grid = grid or tile_grid_size(tiles)
    x, y = xy
    pts = points.select(*keys, x, y)
    cover = covering_tiles(pts, tiles.select("rid", "ulx", "uly", "scale_x", "scale_y", "width", "height"),
                           xy, grid)
    first = cover.groupBy(*keys).agg(F.min("rid").alias("rid"))
    j = pts.join(first, keys).join(tiles.select("rid", "ulx", "uly", "scale_x", "scale_y", "width",
                                                "height", "values"), "rid")
    return j.select(*keys, "rid", pixel_value(F.col(x), F.col(y)).alias("value"))


def sample_all_tiles(points: DataFrame, keys: list[str], tiles: DataFrame, xy: tuple[str, str],
                     grid: float | None = None) -> DataFrame:
    """One row per (point, covering tile) with the pixel value, and one row with NULL
    ``rid`` and ``value`` for an uncovered point."""
    grid = grid or tile_grid_size(tiles)
    x, y = xy
    pts = points.select(*keys, x, y)
    cover = covering_tiles(pts, tiles.select("rid", "ulx", "uly", "scale_x", "scale_y", "width", "height"),
                           xy, grid).select(*keys, "rid")
    j = pts.join(cover, keys, "left").join(
        tiles.select("rid", "ulx", "uly", "scale_x", "scale_y", "width", "height", "values"), "rid", "left")
    return j.select(*keys, "rid", pixel_value(F.col(x), F.col(y)).alias("value"))
