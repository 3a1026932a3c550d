WITH a AS (SELECT DISTINCT audit_id, facility_id, ts, recorded_at FROM staff_presence)
SELECT facility_id, CAST(ts AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(recorded_at) - epoch_us(ts) > CAST(86400000000 AS BIGINT)) AS late,
       CAST(max((epoch_us(recorded_at) - epoch_us(ts)) // 1000000) AS BIGINT) AS max_delay_seconds
FROM a GROUP BY 1, 2
