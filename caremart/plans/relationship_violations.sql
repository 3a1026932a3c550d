SELECT staff_id_table_stafflocations AS staff_id, location_id_table_stafflocations AS facility_id,
       trim(name_table_stafflocations, ' ') AS facility_name, updated_at_table_stafflocations AS updated_at_text
FROM table_stafflocations
WHERE staff_id_table_stafflocations IS NOT NULL
  AND staff_id_table_stafflocations NOT IN (SELECT id_table_users FROM table_users WHERE id_table_users IS NOT NULL)
