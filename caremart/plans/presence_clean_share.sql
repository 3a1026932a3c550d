WITH a AS (SELECT DISTINCT audit_id, facility_id, ts, is_clean FROM staff_presence)
SELECT facility_id, CAST(ts AS DATE) - CAST(isodow(ts) - 1 AS INTEGER) AS week, count(*) AS audits,
       count(*) FILTER (WHERE is_clean) AS clean, count(*) FILTER (WHERE is_clean) / count(*) AS share
FROM a GROUP BY 1, 2
