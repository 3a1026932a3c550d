SELECT raw, CASE WHEN lower(raw) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN lower(raw) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS value,
       raw IS NULL OR lower(raw) IN ('true', 't', 'yes', 'y', 'on', '1', 'false', 'f', 'no', 'n', 'off', '0') AS valid
FROM (SELECT DISTINCT isactive_table_users AS raw FROM table_users)
