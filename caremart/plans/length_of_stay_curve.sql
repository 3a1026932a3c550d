WITH ends AS (
  SELECT episode_id_table_admissions AS e, max(datedischarge_table_admissions) AS last_end, bool_or(datedischarge_table_admissions IS NULL) AS is_open
  FROM table_admissions WHERE episode_id_table_admissions IS NOT NULL GROUP BY 1),
seen AS (
  SELECT episode_id_table_census AS e, min(datedoc_table_census) AS d0, max(datedoc_table_census) AS d1, min(pgmname_table_census) AS pgmname
  FROM table_census WHERE episode_id_table_census IS NOT NULL GROUP BY 1),
stays AS (
  SELECT pgmname, is_open, CASE WHEN is_open THEN d1 ELSE last_end END - d0 + 1 AS days FROM ends JOIN seen USING (e) WHERE d0 IS NOT NULL),
steps AS (
  SELECT l.pgmname, l.days, (SELECT count(*) FROM stays s WHERE s.pgmname IS NOT DISTINCT FROM l.pgmname AND s.days >= l.days) AS at_risk, l.ended
  FROM (SELECT pgmname, days, count(*) AS ended FROM stays WHERE NOT is_open AND days > 0 GROUP BY 1, 2) l)
SELECT pgmname, CAST(days AS BIGINT) AS days, at_risk, ended,
       product(1 - ended / at_risk) OVER (PARTITION BY pgmname ORDER BY days) AS still_in_care
FROM steps
