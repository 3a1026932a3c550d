WITH su AS (
  SELECT id_table_users AS user_id, lower(trim(email_table_users, ' ')) AS email, trim(name_table_users, ' ') AS name,
         lower(trim(title_table_users, ' ')) AS title, lower(trim(role_table_users, ' ')) AS role,
         CASE WHEN lower(isactive_table_users) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN lower(isactive_table_users) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS is_active, updated_at_table_users AS updated_at_text
  FROM table_users),
uc AS (
  SELECT user_id, email, name, title, role, is_active, updated_at_ntz FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at_ntz DESC NULLS LAST, name ASC NULLS LAST,
             email ASC NULLS LAST, title ASC NULLS LAST, role ASC NULLS LAST, is_active ASC NULLS LAST) AS rn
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
  SELECT pf.staff_id, uc.user_id, uc.email, uc.name, trim(regexp_replace(regexp_replace(lower(uc.name), '[^\p{L}\p{M}\p{Nd}\s\pZ\x0B\x85]', '', 'g'), '[\s\pZ\x0B\x85]+', ' ', 'g'), ' ') AS name_norm, uc.title, uc.role, uc.is_active,
         pf.primary_facility, pf.primary_facility_id, pf.primary_facility_updated_at_ntz
  FROM pf JOIN uc ON pf.staff_id = uc.user_id WHERE pf.primary_facility_id IS NOT NULL)
SELECT * FROM pf WHERE staff_id IS NULL OR staff_id NOT IN (SELECT user_id FROM uc WHERE user_id IS NOT NULL)
