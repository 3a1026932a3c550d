WITH su AS (
  SELECT id_table_users AS user_id, lower(trim(email_table_users, ' ')) AS email, trim(name_table_users, ' ') AS name,
         lower(trim(title_table_users, ' ')) AS title, lower(trim(role_table_users, ' ')) AS role,
         CASE WHEN lower(isactive_table_users) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN lower(isactive_table_users) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS is_active, updated_at_table_users AS updated_at_text
  FROM table_users),
v AS (SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(updated_at_text, '\d{1,12}') THEN make_timestamp(CAST(updated_at_text AS BIGINT) * 1000000)
     WHEN regexp_full_match(updated_at_text, '\d{2}/\d{2}/\d{4}') THEN try_strptime(updated_at_text, '%m/%d/%Y')
     WHEN regexp_full_match(updated_at_text, '\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?')
       THEN TRY_CAST(regexp_extract(updated_at_text, '^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)?', 0) AS TIMESTAMP) END AS valid_from FROM su) WHERE valid_from IS NOT NULL),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, valid_from ORDER BY name ASC NULLS LAST,
          email ASC NULLS LAST, title ASC NULLS LAST, role ASC NULLS LAST, is_active ASC NULLS LAST) AS rn FROM v) WHERE rn = 1),
w AS (SELECT *, lag(email) OVER o AS pe, lag(name) OVER o AS pn, lag(title) OVER o AS pt, lag(role) OVER o AS pr,
             lag(is_active) OVER o AS pa, row_number() OVER o AS k
      FROM one WINDOW o AS (PARTITION BY user_id ORDER BY valid_from)),
kept AS (SELECT * FROM w WHERE k = 1 OR NOT (email IS NOT DISTINCT FROM pe AND name IS NOT DISTINCT FROM pn
          AND title IS NOT DISTINCT FROM pt AND role IS NOT DISTINCT FROM pr AND is_active IS NOT DISTINCT FROM pa))
SELECT user_id, email, name, title, role, is_active, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS valid_to
FROM kept
