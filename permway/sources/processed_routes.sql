-- The current valid survey delivery of every indexed route.
WITH routes AS ({catalogue_routes}),
valid AS (
  SELECT s.* FROM survey_routes s
  WHERE s.route_id IN (SELECT route_id FROM routes WHERE status = 'ok')
    AND len(s.geom) >= 1
    AND NOT list_bool_or(list_transform(s.geom, lambda p: coalesce(len(p), 0) < 2))
    AND coalesce(length(s.description), 0) <= 200
    AND coalesce(length(s.survey_year), 0) <= 200
    AND coalesce(length(s.abbrev), 0) <= 200
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY loaded_at DESC, feature_id DESC) AS rn FROM valid
)
SELECT route_id, feature_id, CAST(len(geom) AS INTEGER) AS n_parts,
       CAST(list_sum(list_transform(geom, lambda p: len(p))) AS INTEGER) AS n_points, geom
FROM ranked WHERE rn = 1
