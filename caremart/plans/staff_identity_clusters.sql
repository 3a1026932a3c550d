WITH RECURSIVE e AS (
  SELECT DISTINCT id_table_users AS u, lower(trim(email_table_users, ' ')) AS m FROM table_users
  WHERE id_table_users IS NOT NULL AND email_table_users IS NOT NULL AND lower(trim(email_table_users, ' ')) <> ''),
pairs AS (SELECT DISTINCT a.u AS x, b.u AS y FROM e a JOIN e b ON a.m = b.m),
reach(x, y) AS (SELECT x, y FROM pairs UNION SELECT r.x, p.y FROM reach r JOIN pairs p ON r.y = p.x),
ids AS (SELECT DISTINCT id_table_users AS user_id FROM table_users),
lab AS (SELECT ids.user_id, coalesce((SELECT min(y) FROM reach WHERE reach.x = ids.user_id), ids.user_id) AS cluster_id FROM ids)
SELECT user_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lab
