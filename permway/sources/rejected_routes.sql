-- Catalogue routes left out of the index, with the first rule they break.
WITH routes AS ({catalogue_routes})
SELECT route_id, status AS reason FROM routes WHERE status <> 'ok'
