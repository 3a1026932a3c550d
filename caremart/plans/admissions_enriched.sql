WITH adm AS (
  SELECT id_table_admissions AS id, episode_id_table_admissions AS episode_id, mrn_table_admissions AS mrn,
         program_table_admissions AS program, fname_table_admissions AS fname, lname_table_admissions AS lname,
         datedischarge_table_admissions AS datedischarge, dctype_table_admissions AS dctype,
         dcreason_table_admissions AS dcreason, location_id_table_admissions AS location_id,
         eie_table_admissions AS eie, updated_at_table_admissions AS updated_at
  FROM table_admissions),
loc AS (
  SELECT id_table_locations AS id, min(name_table_locations) AS name
  FROM table_locations WHERE id_table_locations IS NOT NULL GROUP BY 1)
SELECT a.episode_id, a.mrn, loc.name AS location_name, c.payor_table_census AS payor, c.pricouns_table_census AS pricouns,
       a.program, a.fname, a.lname, a.datedischarge, a.dctype, a.dcreason, a.eie
FROM adm a LEFT JOIN loc ON a.location_id = loc.id
LEFT JOIN table_census c ON a.episode_id = c.episode_id_table_census
