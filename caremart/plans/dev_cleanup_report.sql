WITH live AS (
  SELECT upper(schema_name) AS s, upper(name) AS n, upper(kind) AS k FROM warehouse_objects
  WHERE (ends_with(upper(schema_name), '_STAGING') OR ends_with(upper(schema_name), '_INT')
         OR ends_with(upper(schema_name), '_MARTS') OR ends_with(upper(schema_name), '_SNAPSHOTS'))
    AND upper(kind) IN ('BASE TABLE', 'VIEW', 'MATERIALIZED VIEW')
    AND database_name = (SELECT database_name FROM warehouse_objects WHERE database_name IS NOT NULL
                         GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)),
exp AS (
  SELECT upper(schema_name) AS s, upper(coalesce(alias, name)) AS n FROM manifest_nodes
  WHERE database_name = (SELECT database_name FROM warehouse_objects WHERE database_name IS NOT NULL
                         GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    AND package_name = (SELECT package_name FROM manifest_nodes WHERE package_name IS NOT NULL
                        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AND resource_type IN ('model', 'snapshot')),
ex AS (SELECT upper(schema_name) || '.' || upper(object_name) AS key FROM cleanup_allowlist)
SELECT s AS schema_name, n AS name, k AS kind FROM live
WHERE NOT EXISTS (SELECT 1 FROM exp WHERE exp.s = live.s AND exp.n = live.n)
  AND NOT EXISTS (SELECT 1 FROM ex WHERE ex.key = live.s || '.' || live.n)
