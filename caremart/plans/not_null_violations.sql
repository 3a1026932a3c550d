WITH ss AS (
  SELECT staff_id_table_stafflocations AS staff_id, location_id_table_stafflocations AS facility_id,
         trim(name_table_stafflocations, ' ') AS facility_name,
         CASE WHEN isprimary_table_stafflocations IS NULL THEN NULL ELSE isprimary_table_stafflocations <> 0 END AS is_primary,
         CASE WHEN isactive_table_stafflocations IS NULL THEN NULL ELSE isactive_table_stafflocations <> 0 END AS is_active,
         updated_at_table_stafflocations AS updated_at_text, datedoc_table_stafflocations AS datedoc_text
  FROM table_stafflocations)
SELECT 'staff_id' AS column_name, staff_id, facility_id, facility_name, updated_at_text FROM ss WHERE staff_id IS NULL
UNION ALL SELECT 'facility_id', staff_id, facility_id, facility_name, updated_at_text FROM ss WHERE facility_id IS NULL
UNION ALL SELECT 'facility_name', staff_id, facility_id, facility_name, updated_at_text FROM ss WHERE facility_name IS NULL
UNION ALL SELECT 'is_primary', staff_id, facility_id, facility_name, updated_at_text FROM ss WHERE is_primary IS NULL
UNION ALL SELECT 'is_active', staff_id, facility_id, facility_name, updated_at_text FROM ss WHERE is_active IS NULL
