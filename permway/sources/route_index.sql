-- The route index: accepted catalogue routes with normalised refs.
WITH routes AS ({catalogue_routes})
SELECT route_id, ref, name FROM routes WHERE status = 'ok'
