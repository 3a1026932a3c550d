SELECT location_id_table_census AS location_id, datedoc_table_census AS datedoc,
       count(DISTINCT episode_id_table_census) AS patients, count(*) AS census_rows
FROM table_census WHERE datedoc_table_census IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT episode_id_table_census) > 0
