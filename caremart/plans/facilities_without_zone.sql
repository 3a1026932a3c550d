SELECT id_table_locations AS id, name_table_locations AS name, tz_table_locations AS tz,
       CASE WHEN tz_table_locations IS NULL THEN 'missing' ELSE 'unknown' END AS reason
FROM table_locations
WHERE tz_table_locations IS NULL OR tz_table_locations NOT IN (SELECT name FROM pg_timezone_names())
