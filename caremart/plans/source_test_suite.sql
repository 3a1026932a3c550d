WITH adm AS (
  SELECT id_table_admissions AS id, episode_id_table_admissions AS episode_id, mrn_table_admissions AS mrn,
         program_table_admissions AS program, fname_table_admissions AS fname, lname_table_admissions AS lname,
         datedischarge_table_admissions AS datedischarge, dctype_table_admissions AS dctype,
         dcreason_table_admissions AS dcreason, location_id_table_admissions AS location_id,
         eie_table_admissions AS eie, updated_at_table_admissions AS updated_at
  FROM table_admissions),
su AS (
  SELECT id_table_users AS user_id, lower(trim(email_table_users, ' ')) AS email, trim(name_table_users, ' ') AS name,
         lower(trim(title_table_users, ' ')) AS title, lower(trim(role_table_users, ' ')) AS role,
         CASE WHEN lower(isactive_table_users) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN lower(isactive_table_users) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS is_active, updated_at_table_users AS updated_at_text,
         CASE WHEN NOT lower(isactive_table_users) IN ('true', 't', 'yes', 'y', 'on', '1', 'false', 'f', 'no', 'n', 'off', '0') THEN isactive_table_users END AS rejected_flag
  FROM table_users),
uc AS (
  SELECT user_id, email, name, title, role, is_active, updated_at_ntz, rejected_flag FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at_ntz DESC NULLS LAST, name ASC NULLS LAST,
             email ASC NULLS LAST, title ASC NULLS LAST, role ASC NULLS LAST, is_active ASC NULLS LAST,
             rejected_flag ASC NULLS LAST) AS rn
    FROM (SELECT *, CASE WHEN regexp_full_match(updated_at_text, '\d{1,12}') THEN make_timestamp(CAST(updated_at_text AS BIGINT) * 1000000)
     WHEN regexp_full_match(updated_at_text, '\d{2}/\d{2}/\d{4}') THEN try_strptime(updated_at_text, '%m/%d/%Y')
     WHEN regexp_full_match(updated_at_text, '\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?')
       THEN TRY_CAST(regexp_extract(updated_at_text, '^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)?', 0) AS TIMESTAMP) END AS updated_at_ntz FROM su)) WHERE rn = 1),
ss AS (
  SELECT staff_id_table_stafflocations AS staff_id, location_id_table_stafflocations AS facility_id,
         trim(name_table_stafflocations, ' ') AS facility_name,
         CASE WHEN isprimary_table_stafflocations IS NULL THEN NULL ELSE isprimary_table_stafflocations <> 0 END AS is_primary,
         CASE WHEN isactive_table_stafflocations IS NULL THEN NULL ELSE isactive_table_stafflocations <> 0 END AS is_active,
         updated_at_table_stafflocations AS updated_at_text, datedoc_table_stafflocations AS datedoc_text
  FROM table_stafflocations),
dd AS (
  SELECT staff_id, facility_id, facility_name, is_primary, is_active, updated_at_ntz, datedoc_ntz FROM (
    SELECT *, row_number() OVER (PARTITION BY staff_id, facility_id ORDER BY updated_at_ntz DESC NULLS LAST,
             datedoc_ntz DESC NULLS LAST, facility_name ASC NULLS LAST, is_primary ASC NULLS LAST,
             is_active ASC NULLS LAST) AS rn
    FROM (SELECT staff_id, facility_id, facility_name, is_primary, is_active,
                 CASE WHEN regexp_full_match(updated_at_text, '\d{1,12}') THEN make_timestamp(CAST(updated_at_text AS BIGINT) * 1000000)
     WHEN regexp_full_match(updated_at_text, '\d{2}/\d{2}/\d{4}') THEN try_strptime(updated_at_text, '%m/%d/%Y')
     WHEN regexp_full_match(updated_at_text, '\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?')
       THEN TRY_CAST(regexp_extract(updated_at_text, '^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)?', 0) AS TIMESTAMP) END AS updated_at_ntz,
                 CASE WHEN regexp_full_match(datedoc_text, '\d{1,12}') THEN make_timestamp(CAST(datedoc_text AS BIGINT) * 1000000)
     WHEN regexp_full_match(datedoc_text, '\d{2}/\d{2}/\d{4}') THEN try_strptime(datedoc_text, '%m/%d/%Y')
     WHEN regexp_full_match(datedoc_text, '\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?')
       THEN TRY_CAST(regexp_extract(datedoc_text, '^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)?', 0) AS TIMESTAMP) END AS datedoc_ntz
          FROM ss)) WHERE rn = 1),
pf AS (
  SELECT staff_id, facility_id AS primary_facility_id, facility_name AS primary_facility,
         updated_at_ntz AS primary_facility_updated_at_ntz FROM (
    SELECT *, row_number() OVER (PARTITION BY staff_id ORDER BY CASE WHEN is_primary THEN 1 ELSE 0 END DESC,
             updated_at_ntz DESC NULLS LAST, facility_name ASC NULLS LAST, facility_id ASC NULLS LAST) AS rn
    FROM dd WHERE is_active) WHERE rn = 1),
sv AS (
  SELECT pf.staff_id, uc.user_id, uc.email, uc.name, trim(regexp_replace(regexp_replace(lower(uc.name), '[^\p{L}\p{M}\p{Nd}\s\pZ\x0B\x85]', '', 'g'), '[\s\pZ\x0B\x85]+', ' ', 'g'), ' ') AS name_norm, uc.title, uc.role, uc.is_active, uc.rejected_flag,
         pf.primary_facility, pf.primary_facility_id, pf.primary_facility_updated_at_ntz
  FROM pf JOIN uc ON pf.staff_id = uc.user_id WHERE pf.primary_facility_id IS NOT NULL),
orph AS (SELECT * FROM pf WHERE staff_id IS NULL OR staff_id NOT IN (SELECT user_id FROM uc WHERE user_id IS NOT NULL)),
dim AS (SELECT * FROM staff_history WHERE valid_to IS NULL),
checks AS (
  SELECT 'stg_admissions' AS model, 'not_null' AS check, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS failures, 'error' AS severity FROM adm
  UNION ALL SELECT 'stg_admissions' AS model, 'not_null' AS check, 'dcreason' AS column_name, count(*) FILTER (WHERE dcreason IS NULL) AS failures, 'warn' AS severity FROM adm
  UNION ALL SELECT 'stg_admissions', 'unique', 'id', (SELECT count(*) FROM (SELECT id FROM adm WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), 'error'
  UNION ALL SELECT 'stg_admissions', 'unique', 'dcreason', (SELECT count(*) FROM (SELECT dcreason FROM adm WHERE dcreason IS NOT NULL GROUP BY dcreason HAVING count(*) > 1)), 'warn'
  UNION ALL SELECT 'stg_staff_locations' AS model, 'not_null' AS check, 'staff_id' AS column_name, count(*) FILTER (WHERE staff_id IS NULL) AS failures, 'error' AS severity FROM ss
  UNION ALL SELECT 'stg_staff_locations' AS model, 'not_null' AS check, 'facility_id' AS column_name, count(*) FILTER (WHERE facility_id IS NULL) AS failures, 'error' AS severity FROM ss
  UNION ALL SELECT 'stg_staff_locations' AS model, 'not_null' AS check, 'facility_name' AS column_name, count(*) FILTER (WHERE facility_name IS NULL) AS failures, 'error' AS severity FROM ss
  UNION ALL SELECT 'stg_staff_locations' AS model, 'not_null' AS check, 'is_primary' AS column_name, count(*) FILTER (WHERE is_primary IS NULL) AS failures, 'error' AS severity FROM ss
  UNION ALL SELECT 'stg_staff_locations' AS model, 'not_null' AS check, 'is_active' AS column_name, count(*) FILTER (WHERE is_active IS NULL) AS failures, 'error' AS severity FROM ss
  UNION ALL SELECT 'stg_staff_locations', 'accepted_values', 'is_primary', (SELECT count(DISTINCT is_primary) FROM ss WHERE is_primary IS NOT NULL AND is_primary NOT IN (true, false)), 'error'
  UNION ALL SELECT 'stg_staff_locations', 'accepted_values', 'is_active', (SELECT count(DISTINCT is_active) FROM ss WHERE is_active IS NOT NULL AND is_active NOT IN (true, false)), 'error'
  UNION ALL SELECT 'stg_staff_locations', 'relationship', 'staff_id', (SELECT count(*) FROM ss WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT user_id FROM su WHERE user_id IS NOT NULL)), 'warn'
  UNION ALL SELECT 'stg_users' AS model, 'not_null' AS check, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS failures, 'error' AS severity FROM su
  UNION ALL SELECT 'stg_users', 'unique', 'user_id', (SELECT count(*) FROM (SELECT user_id FROM su WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)), 'error'
  UNION ALL SELECT 'stg_users' AS model, 'not_null' AS check, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS failures, 'error' AS severity FROM su
  UNION ALL SELECT 'staff_facilities_dedup' AS model, 'not_null' AS check, 'staff_id' AS column_name, count(*) FILTER (WHERE staff_id IS NULL) AS failures, 'error' AS severity FROM dd
  UNION ALL SELECT 'staff_facilities_dedup' AS model, 'not_null' AS check, 'facility_id' AS column_name, count(*) FILTER (WHERE facility_id IS NULL) AS failures, 'error' AS severity FROM dd
  UNION ALL SELECT 'staff_facilities_dedup', 'accepted_values', 'is_primary', (SELECT count(DISTINCT is_primary) FROM dd WHERE is_primary IS NOT NULL AND is_primary NOT IN (true, false)), 'error'
  UNION ALL SELECT 'staff_facilities_dedup', 'accepted_values', 'is_active', (SELECT count(DISTINCT is_active) FROM dd WHERE is_active IS NOT NULL AND is_active NOT IN (true, false)), 'error'
  UNION ALL SELECT 'staff_primary_facility' AS model, 'not_null' AS check, 'staff_id' AS column_name, count(*) FILTER (WHERE staff_id IS NULL) AS failures, 'error' AS severity FROM pf
  UNION ALL SELECT 'staff_primary_facility', 'unique', 'staff_id', (SELECT count(*) FROM (SELECT staff_id FROM pf WHERE staff_id IS NOT NULL GROUP BY staff_id HAVING count(*) > 1)), 'error'
  UNION ALL SELECT 'staff_primary_facility', 'unique_combination', 'staff_id', (SELECT count(*) FROM (SELECT staff_id FROM pf GROUP BY staff_id HAVING count(*) > 1)), 'error'
  UNION ALL SELECT 'users_current' AS model, 'not_null' AS check, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS failures, 'error' AS severity FROM uc
  UNION ALL SELECT 'users_current', 'unique', 'user_id', (SELECT count(*) FROM (SELECT user_id FROM uc WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)), 'error'
  UNION ALL SELECT 'users_current', 'accepted_values', 'is_active', (SELECT count(DISTINCT rejected_flag) FROM uc), 'error'
  UNION ALL SELECT 'staff_valid' AS model, 'not_null' AS check, 'staff_id' AS column_name, count(*) FILTER (WHERE staff_id IS NULL) AS failures, 'error' AS severity FROM sv
  UNION ALL SELECT 'staff_valid' AS model, 'not_null' AS check, 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS failures, 'error' AS severity FROM sv
  UNION ALL SELECT 'staff_valid' AS model, 'not_null' AS check, 'primary_facility_id' AS column_name, count(*) FILTER (WHERE primary_facility_id IS NULL) AS failures, 'error' AS severity FROM sv
  UNION ALL SELECT 'staff_valid', 'unique_combination', 'staff_id', (SELECT count(*) FROM (SELECT staff_id FROM sv GROUP BY staff_id HAVING count(*) > 1)), 'error'
  UNION ALL SELECT 'staff_valid', 'accepted_values', 'is_active', (SELECT count(DISTINCT rejected_flag) FROM sv), 'error'
  UNION ALL SELECT 'staff_valid', 'relationship', 'staff_id', (SELECT count(*) FROM sv WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT user_id FROM uc WHERE user_id IS NOT NULL)), 'error'
  UNION ALL SELECT 'staff_facilities_orphans' AS model, 'not_null' AS check, 'staff_id' AS column_name, count(*) FILTER (WHERE staff_id IS NULL) AS failures, 'error' AS severity FROM orph
  UNION ALL SELECT 'staff_facilities_orphans', 'unique_combination', 'staff_id,primary_facility_id', (SELECT count(*) FROM (SELECT staff_id,primary_facility_id FROM orph GROUP BY staff_id,primary_facility_id HAVING count(*) > 1)), 'error'
  UNION ALL SELECT 'dim_staff' AS model, 'not_null' AS check, 'staff_id' AS column_name, count(*) FILTER (WHERE staff_id IS NULL) AS failures, 'error' AS severity FROM dim
  UNION ALL SELECT 'dim_staff' AS model, 'not_null' AS check, 'name' AS column_name, count(*) FILTER (WHERE name IS NULL) AS failures, 'error' AS severity FROM dim
  UNION ALL SELECT 'dim_staff' AS model, 'not_null' AS check, 'name_norm' AS column_name, count(*) FILTER (WHERE name_norm IS NULL) AS failures, 'error' AS severity FROM dim
  UNION ALL SELECT 'dim_staff', 'unique', 'staff_id', (SELECT count(*) FROM (SELECT staff_id FROM dim WHERE staff_id IS NOT NULL GROUP BY staff_id HAVING count(*) > 1)), 'error'
  UNION ALL SELECT 'dim_staff', 'accepted_values', 'is_active', (SELECT count(DISTINCT is_active) FROM dim WHERE is_active IS NOT NULL AND is_active NOT IN (true, false)), 'error')
SELECT model, "check", column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM checks
