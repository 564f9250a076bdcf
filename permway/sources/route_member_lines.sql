-- One WGS 84 line per way member of each indexed route, in way-member order.
WITH routes AS ({catalogue_routes}),
ways AS (
  SELECT route_id, list_filter(members, lambda m: m.type = 'way') AS wm FROM routes WHERE status = 'ok'
)
SELECT route_id, CAST(i - 1 AS INTEGER) AS member_pos, wm[i].ref AS way_id,
       list_transform(coalesce(wm[i].geometry, []), lambda p: {'x': p.lon, 'y': p.lat}) AS geom
FROM ways, range(1, len(wm) + 1) AS t(i)
