WITH v AS (
  SELECT DISTINCT table_census_precog_key AS k, precog_delta_version_table_census AS ver,
         episode_id_table_census AS episode_id, datedoc_table_census AS datedoc, payor_table_census AS payor
  FROM table_census),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY ver ASC) AS r_first,
            row_number() OVER (PARTITION BY k ORDER BY ver DESC) AS r_last,
            count(DISTINCT ver) OVER (PARTITION BY k) AS versions
  FROM v)
SELECT l.k AS table_census_precog_key, l.episode_id, l.datedoc, f.payor AS first_payor, l.payor AS current_payor,
       l.versions
FROM ranked l JOIN ranked f ON f.k = l.k AND f.r_first = 1
WHERE l.r_last = 1 AND f.payor IS DISTINCT FROM l.payor
