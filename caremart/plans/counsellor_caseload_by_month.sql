WITH r AS (
  SELECT DISTINCT staff_id_table_census AS staff_id, CAST(date_trunc('month', datedoc_table_census) AS DATE) AS month,
         episode_id_table_census AS e, datedoc_table_census AS d
  FROM table_census WHERE staff_id_table_census IS NOT NULL AND episode_id_table_census IS NOT NULL
    AND datedoc_table_census IS NOT NULL)
SELECT staff_id, month, count(DISTINCT e) AS episodes, count(*) AS patient_days FROM r GROUP BY 1, 2
