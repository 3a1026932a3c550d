WITH stays AS (
  SELECT episode_id_table_census AS episode_id, min(mrn_table_census) AS mrn, min(datedoc_table_census) AS first_day,
         max(datedoc_table_census) AS last_day, count(DISTINCT datedoc_table_census) AS days_present,
         count(*) AS census_rows
  FROM (SELECT DISTINCT * FROM table_census WHERE episode_id_table_census IS NOT NULL) GROUP BY 1),
s AS (SELECT * FROM stays WHERE mrn IS NOT NULL AND first_day IS NOT NULL)
SELECT e.episode_id, e.mrn, e.first_day, max(p.last_day) AS prior_last_day,
       CAST(e.first_day - max(p.last_day) AS INTEGER) AS gap_days
FROM s e JOIN s p ON p.mrn = e.mrn AND p.episode_id <> e.episode_id AND p.first_day < e.first_day
  AND p.last_day <= e.first_day AND p.last_day >= e.first_day - 30
GROUP BY e.episode_id, e.mrn, e.first_day
