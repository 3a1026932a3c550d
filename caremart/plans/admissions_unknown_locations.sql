WITH ids AS (
  SELECT 'table_admissions' AS source_table, location_id_table_admissions AS location_id FROM table_admissions
  UNION ALL
  SELECT 'table_census', location_id_table_census FROM table_census)
SELECT source_table, location_id, count(*) AS rows FROM ids
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id_table_locations FROM table_locations WHERE id_table_locations IS NOT NULL)
GROUP BY 1, 2
