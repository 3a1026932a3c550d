SELECT id_table_users AS user_id, count(*) AS n FROM table_users
WHERE id_table_users IS NOT NULL GROUP BY 1 HAVING count(*) > 1
