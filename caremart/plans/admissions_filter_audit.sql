WITH adm AS (
  SELECT id_table_admissions AS id, episode_id_table_admissions AS episode_id, mrn_table_admissions AS mrn,
         program_table_admissions AS program, fname_table_admissions AS fname, lname_table_admissions AS lname,
         datedischarge_table_admissions AS datedischarge, dctype_table_admissions AS dctype,
         dcreason_table_admissions AS dcreason, location_id_table_admissions AS location_id,
         eie_table_admissions AS eie, updated_at_table_admissions AS updated_at
  FROM table_admissions)
SELECT location_id, rule, count(*) AS rows FROM (
  SELECT location_id,
         CASE WHEN fname IS NULL THEN 'missing_first_name'
              WHEN lname IS NULL OR lower(fname) LIKE '%test%' OR lower(lname) LIKE '%test%' THEN 'test_name'
              WHEN dctype IS NULL OR dctype = 'Transfer' THEN 'transfer_or_no_type'
              WHEN eie = 1 THEN 'entered_in_error'
              ELSE 'kept' END AS rule
  FROM adm) GROUP BY 1, 2
