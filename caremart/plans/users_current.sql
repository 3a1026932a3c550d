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
       THEN TRY_CAST(regexp_extract(updated_at_text, '^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)?', 0) AS TIMESTAMP) END AS updated_at_ntz FROM su)) WHERE rn = 1)
SELECT * FROM uc
