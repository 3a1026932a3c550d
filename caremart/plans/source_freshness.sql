WITH m AS (
  SELECT 'table_users' AS source_table, max(CASE WHEN regexp_full_match(updated_at_table_users, '\d{1,12}') THEN make_timestamp(CAST(updated_at_table_users AS BIGINT) * 1000000)
     WHEN regexp_full_match(updated_at_table_users, '\d{2}/\d{2}/\d{4}') THEN try_strptime(updated_at_table_users, '%m/%d/%Y')
     WHEN regexp_full_match(updated_at_table_users, '\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?')
       THEN TRY_CAST(regexp_extract(updated_at_table_users, '^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)?', 0) AS TIMESTAMP) END) AS max_loaded_at FROM table_users
  UNION ALL
  SELECT 'table_stafflocations', max(CASE WHEN regexp_full_match(updated_at_table_stafflocations, '\d{1,12}') THEN make_timestamp(CAST(updated_at_table_stafflocations AS BIGINT) * 1000000)
     WHEN regexp_full_match(updated_at_table_stafflocations, '\d{2}/\d{2}/\d{4}') THEN try_strptime(updated_at_table_stafflocations, '%m/%d/%Y')
     WHEN regexp_full_match(updated_at_table_stafflocations, '\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?')
       THEN TRY_CAST(regexp_extract(updated_at_table_stafflocations, '^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)?', 0) AS TIMESTAMP) END) FROM table_stafflocations)
SELECT source_table, max_loaded_at,
       age AS age_seconds,
       CASE WHEN max_loaded_at IS NULL THEN 'error' WHEN age <= 48 * 3600 THEN 'pass'
            WHEN age <= 72 * 3600 THEN 'warn' ELSE 'error' END AS status
FROM (SELECT *, CAST((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(max_loaded_at)) // 1000000 AS BIGINT) AS age FROM m)
