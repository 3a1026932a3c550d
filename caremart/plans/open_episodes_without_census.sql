WITH open_eps AS (
  SELECT DISTINCT episode_id_table_admissions AS episode_id FROM table_admissions
  WHERE episode_id_table_admissions IS NOT NULL AND datedischarge_table_admissions IS NULL)
SELECT o.episode_id, (SELECT max(datedoc_table_census) FROM table_census c WHERE c.episode_id_table_census = o.episode_id) AS last_census_day
FROM open_eps o
WHERE NOT EXISTS (SELECT 1 FROM table_census c WHERE c.episode_id_table_census = o.episode_id
                  AND c.datedoc_table_census BETWEEN DATE '2025-12-31' - INTERVAL 13 DAY AND DATE '2025-12-31')
