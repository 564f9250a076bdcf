-- Every catalogue route with its earliest row, normalised ref and status (shared by the route oracles).
WITH refs AS (
  SELECT DISTINCT m.ref AS route_id
  FROM (SELECT unnest(members) AS m FROM rail_relations WHERE relation_id = 1000000000007)
  WHERE m.type = 'relation' AND m.ref IS NOT NULL
),
ranked AS (
  SELECT r.*, row_number() OVER (PARTITION BY relation_id ORDER BY fetched_at) AS rn
  FROM rail_relations r WHERE relation_id IN (SELECT route_id FROM refs)
),
chosen AS (SELECT * FROM ranked WHERE rn = 1),
norm AS (
  SELECT f.route_id, c.fetched_at, c.members,
         c.tags['ref'] AS raw_ref, c.tags['name'] AS name, c.tags['abandoned'] AS abandoned,
         CASE WHEN c.tags['ref'] IS NULL OR c.tags['ref'] = '-' THEN NULL
              WHEN strpos(c.tags['ref'], ' ') > 0 THEN
                CASE WHEN regexp_matches(replace(c.tags['ref'], ' ', ''), '^[+-]?[0-9]+$')
                     THEN CAST(TRY_CAST(replace(c.tags['ref'], ' ', '') AS BIGINT) AS VARCHAR) END
              ELSE c.tags['ref'] END AS ref
  FROM refs f LEFT JOIN chosen c ON c.relation_id = f.route_id
)
SELECT *,
  CASE WHEN fetched_at IS NULL THEN 'absent'
       WHEN abandoned IS NOT DISTINCT FROM 'yes' THEN 'abandoned'
       WHEN name IS NULL THEN 'no_name'
       WHEN coalesce(length(ref), 0) > 6 OR length(name) > 200 THEN 'too_long'
       ELSE 'ok' END AS status
FROM norm
