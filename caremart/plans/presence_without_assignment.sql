WITH ss AS (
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
ev AS (SELECT staff_id, facility_id, count(DISTINCT audit_id) AS audits, min(ts) AS first_seen, max(ts) AS last_seen
       FROM staff_presence WHERE is_clean AND facility_id IS NOT NULL GROUP BY 1, 2)
SELECT * FROM ev WHERE NOT EXISTS (
  SELECT 1 FROM dd WHERE dd.staff_id = ev.staff_id AND dd.facility_id = ev.facility_id AND dd.is_active)
