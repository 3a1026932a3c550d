SELECT id_table_users AS user_id, lower(trim(email_table_users, ' ')) AS email, trim(name_table_users, ' ') AS name,
       lower(trim(title_table_users, ' ')) AS title, lower(trim(role_table_users, ' ')) AS role,
       CASE WHEN lower(isactive_table_users) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN lower(isactive_table_users) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END AS is_active, updated_at_table_users AS updated_at_text,
       CASE WHEN isactive_table_users IS NOT NULL AND (CASE WHEN lower(isactive_table_users) IN ('true', 't', 'yes', 'y', 'on', '1') THEN true WHEN lower(isactive_table_users) IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END) IS NULL
            THEN ['is_active'] ELSE CAST([] AS VARCHAR[]) END AS failed_columns
FROM table_users
