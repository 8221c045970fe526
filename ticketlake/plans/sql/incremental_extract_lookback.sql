-- Source versions in [mark - 30 days, first run_ts) not already stored in current or history.
WITH held AS (
  SELECT rtrim(unique_key, ' ') AS k, last_update_date AS v FROM request_current
  UNION SELECT rtrim(unique_key, ' '), last_update_date FROM request_backlog
)
SELECT unique_key, complaint_type, complaint_description, owning_department, source, status, created_date, last_update_date, close_date, city FROM request_versions s
WHERE last_update_date >= (SELECT max(last_update_date) FROM request_current) - INTERVAL 30 DAY
  AND last_update_date < (SELECT run_ts FROM run_schedule ORDER BY run_id LIMIT 1)
  AND NOT EXISTS (SELECT 1 FROM held WHERE held.k = s.unique_key AND held.v = s.last_update_date)
