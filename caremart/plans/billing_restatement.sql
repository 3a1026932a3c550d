WITH rows_ AS (
  SELECT table_census_precog_key AS k, precog_delta_version_table_census AS v, payor_table_census AS payor, updated_at_table_census AS u,
         CAST(date_trunc('month', datedoc_table_census) AS DATE) AS month, coalesce(billedamount_table_census, 0) AS billed FROM table_census),
reported AS (SELECT max(month) AS until FROM rows_),
now_ AS (SELECT * FROM rows_ QUALIFY row_number() OVER (PARTITION BY k ORDER BY v DESC) = 1),
then_ AS (SELECT * FROM rows_ WHERE u <= (SELECT until FROM reported) QUALIFY row_number() OVER (PARTITION BY k ORDER BY v DESC) = 1),
both_ AS (
  SELECT n.k, n.payor AS np, n.month AS nm, n.billed AS nb, t.k IS NOT NULL AS had, t.payor AS tp, t.month AS tm, t.billed AS tb,
         t.k IS NOT NULL AND n.payor IS NOT DISTINCT FROM t.payor AND n.month IS NOT DISTINCT FROM t.month AS stayed
  FROM now_ n LEFT JOIN then_ t ON n.k = t.k),
moves AS (
  SELECT np AS payor, nm AS month, CASE WHEN stayed THEN tb ELSE 0 END AS billed_then, CASE WHEN had THEN 0 ELSE nb END AS added,
         CASE WHEN had AND NOT stayed THEN nb ELSE 0 END AS moved_in, 0 AS moved_out, CASE WHEN stayed THEN nb - tb ELSE 0 END AS corrected, nb AS billed_now FROM both_
  UNION ALL SELECT tp, tm, tb, 0, 0, tb, 0, 0 FROM both_ WHERE had AND NOT stayed)
SELECT payor, month, round(sum(billed_then), 2) AS billed_then, round(sum(added), 2) AS added, round(sum(moved_in), 2) AS moved_in,
       round(sum(moved_out), 2) AS moved_out, round(sum(corrected), 2) AS corrected, round(sum(billed_now), 2) AS billed_now
FROM moves WHERE month IS NOT NULL GROUP BY ALL
