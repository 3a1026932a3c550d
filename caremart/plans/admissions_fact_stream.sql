WITH adm AS (
  SELECT id_table_admissions AS id, episode_id_table_admissions AS episode_id, mrn_table_admissions AS mrn,
         program_table_admissions AS program, fname_table_admissions AS fname, lname_table_admissions AS lname,
         datedischarge_table_admissions AS datedischarge, dctype_table_admissions AS dctype,
         dcreason_table_admissions AS dcreason, location_id_table_admissions AS location_id,
         eie_table_admissions AS eie, updated_at_table_admissions AS updated_at
  FROM table_admissions),
loc AS (
  SELECT id_table_locations AS id, min(name_table_locations) AS name
  FROM table_locations WHERE id_table_locations IS NOT NULL GROUP BY 1),
cen AS (
  SELECT episode_id, payor, pricouns FROM (
    SELECT episode_id_table_census AS episode_id, payor_table_census AS payor, pricouns_table_census AS pricouns,
           row_number() OVER (PARTITION BY episode_id_table_census
                              ORDER BY datedoc_table_census DESC NULLS LAST, payor_table_census ASC NULLS LAST,
                                       pricouns_table_census ASC NULLS LAST) AS rn
    FROM table_census WHERE episode_id_table_census IS NOT NULL) WHERE rn = 1),
kept AS (
  SELECT * FROM adm
  WHERE fname IS NOT NULL AND NOT (lower(fname) LIKE '%test%') AND NOT (lower(lname) LIKE '%test%')
    AND dctype <> 'Transfer' AND coalesce(eie, 0) <> 1),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY episode_id ORDER BY datedischarge DESC NULLS FIRST, id DESC NULLS LAST) AS rn
    FROM kept) WHERE rn = 1),
fact AS (
  SELECT l.episode_id, l.mrn, loc.name AS location_name, l.program, l.fname, l.lname, l.datedischarge, l.dctype,
         l.dcreason, cen.payor, cen.pricouns
  FROM latest l LEFT JOIN loc ON l.location_id = loc.id LEFT JOIN cen ON l.episode_id = cen.episode_id)
SELECT * FROM fact
