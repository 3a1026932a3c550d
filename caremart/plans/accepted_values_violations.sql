SELECT 'isprimary' AS column_name, CAST(isprimary_table_stafflocations AS INTEGER) AS value, count(*) AS n
FROM table_stafflocations WHERE isprimary_table_stafflocations NOT IN (0, 1) GROUP BY 1, 2
UNION ALL
SELECT 'isactive', CAST(isactive_table_stafflocations AS INTEGER), count(*)
FROM table_stafflocations WHERE isactive_table_stafflocations NOT IN (0, 1) GROUP BY 1, 2
