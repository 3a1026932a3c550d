WITH adm AS (
  SELECT id_table_admissions AS id, episode_id_table_admissions AS episode_id, mrn_table_admissions AS mrn,
         program_table_admissions AS program, fname_table_admissions AS fname, lname_table_admissions AS lname,
         datedischarge_table_admissions AS datedischarge, dctype_table_admissions AS dctype,
         dcreason_table_admissions AS dcreason, location_id_table_admissions AS location_id,
         eie_table_admissions AS eie, updated_at_table_admissions AS updated_at
  FROM table_admissions)
SELECT episode_id, id, datedischarge, admission_rows FROM (
  SELECT episode_id, id, datedischarge, count(*) OVER (PARTITION BY episode_id) AS admission_rows,
         row_number() OVER (PARTITION BY episode_id ORDER BY datedischarge DESC NULLS FIRST, id DESC NULLS LAST) AS rn
  FROM adm) WHERE rn = 1
