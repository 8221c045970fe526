-- Source versions in [mark + 1 s, first run_ts).
SELECT unique_key, complaint_type, complaint_description, owning_department, source, status, created_date, last_update_date, close_date, city FROM request_versions
WHERE last_update_date >= (SELECT max(last_update_date) FROM request_current) + INTERVAL 1 SECOND
  AND last_update_date < (SELECT run_ts FROM run_schedule ORDER BY run_id LIMIT 1)
