WITH z AS (
  SELECT id_table_locations AS facility_id, min(tz_table_locations) AS tz FROM table_locations
  WHERE id_table_locations IS NOT NULL AND tz_table_locations IN (SELECT name FROM pg_timezone_names()) GROUP BY 1),
hrs AS (
  SELECT DISTINCT staff_id, CAST(timezone(z.tz, p.ts AT TIME ZONE 'UTC') AS DATE) AS day,
         hour(timezone(z.tz, p.ts AT TIME ZONE 'UTC')) AS hr
  FROM staff_presence p JOIN z ON p.facility_id = z.facility_id WHERE p.is_clean),
h AS (SELECT * FROM hrs WHERE hr >= 8 AND hr < 20)
SELECT staff_id, day, count(*) AS hours FROM h GROUP BY 1, 2
