WITH d AS (SELECT staff_id, name_norm FROM staff_history WHERE valid_to IS NULL),
names AS (SELECT name_norm, min(staff_id) AS sid FROM d WHERE name_norm IS NOT NULL AND name_norm <> ''
          GROUP BY 1 HAVING count(DISTINCT staff_id) = 1),
c AS (SELECT id_table_census AS id, staff_id_table_census AS staff_id, pricouns_table_census AS pricouns,
             trim(regexp_replace(regexp_replace(lower(pricouns_table_census), '[^\p{L}\p{M}\p{Nd}\s\pZ\x0B\x85]', '', 'g'), '[\s\pZ\x0B\x85]+', ' ', 'g'), ' ') AS cn FROM table_census)
SELECT c.id, c.staff_id, c.pricouns,
       CASE WHEN c.staff_id IS NOT NULL THEN (SELECT max(staff_id) FROM d WHERE d.staff_id = c.staff_id)
            ELSE names.sid END AS matched_staff_id,
       CASE WHEN c.staff_id IS NOT NULL THEN CASE WHEN EXISTS (SELECT 1 FROM d WHERE d.staff_id = c.staff_id) THEN 'id' END
            WHEN names.sid IS NOT NULL THEN 'name' END AS matched_by
FROM c LEFT JOIN names ON c.staff_id IS NULL AND c.cn = names.name_norm
