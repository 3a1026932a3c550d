WITH stays AS (
  SELECT episode_id_table_census AS episode_id, min(mrn_table_census) AS mrn, min(datedoc_table_census) AS first_day,
         max(datedoc_table_census) AS last_day, count(DISTINCT datedoc_table_census) AS days_present,
         count(*) AS census_rows
  FROM (SELECT DISTINCT * FROM table_census WHERE episode_id_table_census IS NOT NULL) GROUP BY 1)
SELECT * FROM stays
