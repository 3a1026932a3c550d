SELECT staff_id, name, name_norm, email, title, role, is_active, primary_facility, primary_facility_id
FROM staff_history WHERE valid_to IS NULL
