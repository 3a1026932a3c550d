WITH writes AS (
  SELECT *, run_ts AS written, 0 AS logged FROM staff_history_runs
  UNION ALL BY NAME SELECT * EXCLUDE (written_at), written_at AS written, 1 AS logged FROM staff_history_log)
SELECT staff_id, name, name_norm, email, title, role, is_active, primary_facility, primary_facility_id, valid_from, valid_to
FROM writes QUALIFY row_number() OVER (PARTITION BY staff_id, valid_from ORDER BY written DESC, logged DESC) = 1
