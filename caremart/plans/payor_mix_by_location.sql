WITH pairs AS (
  SELECT DISTINCT location_id_table_census AS l, payor_table_census AS p, episode_id_table_census AS e
  FROM table_census WHERE episode_id_table_census IS NOT NULL),
per_payor AS (SELECT l, p, count(*) AS n FROM pairs GROUP BY 1, 2),
per_loc AS (SELECT l, count(DISTINCT e) AS t FROM pairs GROUP BY 1)
SELECT per_payor.l AS location_id, p AS payor, n AS episodes, n / t AS share
FROM per_payor JOIN per_loc ON per_payor.l IS NOT DISTINCT FROM per_loc.l
