-- References to routes absent from the route index: survey features and catalogue members.
WITH routes AS ({catalogue_routes}),
idx AS (SELECT route_id FROM routes WHERE status = 'ok'),
survey AS (SELECT route_id AS ref_id FROM survey_routes WHERE route_id IS NOT NULL),
cat AS (
  SELECT m.ref AS ref_id
  FROM (SELECT unnest(members) AS m FROM rail_relations WHERE relation_id = 1000000000007)
  WHERE m.type = 'relation' AND m.ref IS NOT NULL
)
SELECT 'survey' AS source, ref_id, count(*)::BIGINT AS n_refs FROM survey
WHERE ref_id NOT IN (SELECT route_id FROM idx) GROUP BY ref_id
UNION ALL
SELECT 'catalogue', ref_id, count(*)::BIGINT FROM cat
WHERE ref_id NOT IN (SELECT route_id FROM idx) GROUP BY ref_id
