WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY table_census_precog_key ORDER BY precog_delta_version_table_census DESC NULLS LAST) AS rn
    FROM table_census) WHERE rn = 1)
SELECT episode_id_table_census AS episode_id, payor_table_census AS payor, count(DISTINCT datedoc_table_census) AS days,
       min(datedoc_table_census) AS first_day, max(datedoc_table_census) AS last_day
FROM cur WHERE episode_id_table_census IS NOT NULL AND datedoc_table_census IS NOT NULL GROUP BY 1, 2
