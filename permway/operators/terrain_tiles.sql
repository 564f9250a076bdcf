-- The filled 5 m grid cut into 32 x 32 tiles per sheet, numbered by sheet, block row, block column.
WITH filled AS ({filled_cells}),
g AS (
  SELECT sheet, min(x) AS ulx, max(y) AS uly,
         CAST(floor((max(x) - min(x)) / 5) AS INTEGER) + 1 AS w,
         CAST(floor((max(y) - min(y)) / 5) AS INTEGER) + 1 AS h
  FROM lidar_points GROUP BY sheet
),
blocks AS (
  SELECT g.sheet, g.ulx, g.uly, CAST(br.b AS INTEGER) AS br, CAST(bc.b AS INTEGER) AS bc,
         least(32, g.w - 32 * CAST(bc.b AS INTEGER)) AS tw, least(32, g.h - 32 * CAST(br.b AS INTEGER)) AS th
  FROM g, range(CAST(ceil(g.h / 32.0) AS INTEGER)) AS br(b), range(CAST(ceil(g.w / 32.0) AS INTEGER)) AS bc(b)
),
px AS (
  SELECT b.sheet, b.br, b.bc, CAST((f.row % 32) * b.tw + f.col % 32 AS INTEGER) AS pos, f.z
  FROM filled f JOIN blocks b ON b.sheet = f.sheet AND b.br = f.row // 32 AND b.bc = f.col // 32
),
slots AS (
  SELECT b.sheet, b.br, b.bc, CAST(p.i AS INTEGER) AS pos, b.tw FROM blocks b, range(b.tw * b.th) AS p(i)
),
vals AS (
  SELECT s.sheet, s.br, s.bc, list(px.z ORDER BY s.pos) AS "values"
  FROM slots s LEFT JOIN px USING (sheet, br, bc, pos)
  GROUP BY s.sheet, s.br, s.bc
)
SELECT CAST(row_number() OVER (ORDER BY b.sheet, b.br, b.bc) AS BIGINT) AS rid, b.sheet,
  b.ulx + 160.0 * b.bc AS ulx, b.uly - 160.0 * b.br AS uly, 5.0 AS scale_x, -5.0 AS scale_y,
  CAST(b.tw AS INTEGER) AS width, CAST(b.th AS INTEGER) AS height, v."values"
FROM blocks b JOIN vals v USING (sheet, br, bc)
