SELECT 'table_admissions' AS table_name, (SELECT count(*) FROM table_admissions) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM table_admissions)) AS distinct_rows,
       (SELECT count(*) FROM table_admissions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM table_admissions)) AS duplicate_rows
UNION ALL SELECT 'table_census', (SELECT count(*) FROM table_census), (SELECT count(*) FROM (SELECT DISTINCT * FROM table_census)),
       (SELECT count(*) FROM table_census) - (SELECT count(*) FROM (SELECT DISTINCT * FROM table_census))
UNION ALL SELECT 'table_users', (SELECT count(*) FROM table_users), (SELECT count(*) FROM (SELECT DISTINCT * FROM table_users)),
       (SELECT count(*) FROM table_users) - (SELECT count(*) FROM (SELECT DISTINCT * FROM table_users))
UNION ALL SELECT 'table_stafflocations', (SELECT count(*) FROM table_stafflocations),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM table_stafflocations)),
       (SELECT count(*) FROM table_stafflocations) - (SELECT count(*) FROM (SELECT DISTINCT * FROM table_stafflocations))
