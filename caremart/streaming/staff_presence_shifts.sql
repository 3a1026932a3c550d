WITH audits AS (SELECT DISTINCT audit_id, staff_id, facility_id, ts FROM staff_presence WHERE is_clean),
marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w < INTERVAL 4 HOUR THEN 0 ELSE 1 END AS starts FROM audits
  WINDOW w AS (PARTITION BY staff_id, facility_id ORDER BY ts, audit_id)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY staff_id, facility_id ORDER BY ts, audit_id) AS shift FROM marked)
SELECT staff_id, facility_id, min(ts) AS shift_start, max(ts) AS shift_end, count(*) AS audits
FROM numbered GROUP BY staff_id, facility_id, shift
