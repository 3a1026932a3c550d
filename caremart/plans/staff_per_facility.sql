SELECT primary_facility_id, is_active, count(DISTINCT staff_id) AS staff
FROM staff_history WHERE valid_to IS NULL GROUP BY 1, 2
