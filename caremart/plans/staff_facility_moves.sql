WITH w AS (
  SELECT staff_id, valid_from, primary_facility_id,
         lag(primary_facility_id) OVER (PARTITION BY staff_id ORDER BY valid_from) AS prev,
         row_number() OVER (PARTITION BY staff_id ORDER BY valid_from) AS k
  FROM staff_history),
m AS (SELECT *, k > 1 AND primary_facility_id IS DISTINCT FROM prev AS moved FROM w)
SELECT staff_id, count(*) AS versions, count(*) FILTER (WHERE moved) AS moves,
       max(valid_from) FILTER (WHERE moved) AS last_move
FROM m GROUP BY staff_id
