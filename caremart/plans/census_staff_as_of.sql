SELECT c.id_table_census AS id, c.datedoc_table_census AS datedoc, c.staff_id_table_census AS staff_id,
       h.name, h.title, h.primary_facility_id, h.valid_from
FROM table_census c LEFT JOIN staff_history h
  ON h.staff_id = c.staff_id_table_census AND h.valid_from <= CAST(c.datedoc_table_census AS TIMESTAMP)
 AND (h.valid_to IS NULL OR CAST(c.datedoc_table_census AS TIMESTAMP) < h.valid_to)
