WITH t AS (
  SELECT updated_at_table_users AS text FROM table_users
  UNION SELECT updated_at_table_stafflocations FROM table_stafflocations
  UNION SELECT datedoc_table_stafflocations FROM table_stafflocations)
SELECT text, CASE WHEN regexp_full_match(text, '\d{1,12}') THEN make_timestamp(CAST(text AS BIGINT) * 1000000)
     WHEN regexp_full_match(text, '\d{2}/\d{2}/\d{4}') THEN try_strptime(text, '%m/%d/%Y')
     WHEN regexp_full_match(text, '\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?')
       THEN TRY_CAST(regexp_extract(text, '^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)?', 0) AS TIMESTAMP) END AS parsed FROM t WHERE text IS NOT NULL
