WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY table_census_precog_key ORDER BY precog_delta_version_table_census DESC NULLS LAST) AS rn
    FROM table_census) WHERE rn = 1),
r AS (SELECT DISTINCT episode_id_table_census AS e, datedoc_table_census AS d, payor_table_census AS p FROM cur
      WHERE episode_id_table_census IS NOT NULL AND datedoc_table_census IS NOT NULL AND payor_table_census IS NOT NULL),
multi AS (SELECT e, count(DISTINCT p) AS payors FROM r GROUP BY e HAVING count(DISTINCT p) >= 2),
ch AS (SELECT x.e, min(x.d) AS fc FROM r x JOIN r y ON x.e = y.e AND y.d < x.d AND y.p <> x.p GROUP BY x.e)
SELECT multi.e AS episode_id, payors, fc AS first_change FROM multi LEFT JOIN ch ON multi.e = ch.e
