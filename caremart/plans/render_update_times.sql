SELECT id_table_admissions AS id, strftime(updated_at_table_admissions, '%Y-%m-%d %H:%M:%S.%g') AS updated_at_text
FROM table_admissions
