SELECT staff_id_table_stafflocations AS staff_id, location_id_table_stafflocations AS facility_id, count(*) AS n
FROM table_stafflocations GROUP BY 1, 2 HAVING count(*) > 1
