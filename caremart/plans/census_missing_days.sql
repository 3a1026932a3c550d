WITH days AS (
  SELECT DISTINCT episode_id_table_census AS e, datedoc_table_census AS d FROM table_census
  WHERE episode_id_table_census IS NOT NULL AND datedoc_table_census IS NOT NULL),
span AS (SELECT e, min(d) AS f, max(d) AS l, count(*) AS n FROM days GROUP BY e),
all_days AS (SELECT e, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS d FROM span),
gaps AS (SELECT a.e, min(a.d) AS g FROM all_days a LEFT JOIN days x ON a.e = x.e AND a.d = x.d WHERE x.d IS NULL GROUP BY a.e)
SELECT span.e AS episode_id, f AS first_day, l AS last_day, CAST((l - f + 1) - n AS BIGINT) AS missing_days, g AS first_gap
FROM span JOIN gaps ON span.e = gaps.e
