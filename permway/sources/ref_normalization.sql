-- Refs that normalisation changes or nulls, over chosen non-abandoned routes.
WITH routes AS ({catalogue_routes})
SELECT route_id, raw_ref, ref,
  CASE WHEN raw_ref IS NULL THEN 'missing' WHEN raw_ref = '-' THEN 'dash'
       WHEN ref IS NOT NULL THEN 'parsed' ELSE 'failed' END AS outcome
FROM routes
WHERE status IN ('ok', 'no_name', 'too_long') AND (raw_ref IS NULL OR raw_ref = '-' OR strpos(raw_ref, ' ') > 0)
