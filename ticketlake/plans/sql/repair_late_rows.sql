-- Current after adding the source versions up to its mark that were never stored.
WITH held AS (
  SELECT rtrim(unique_key, ' ') AS k, last_update_date AS v FROM request_current
  UNION SELECT rtrim(unique_key, ' '), last_update_date FROM request_backlog
), late AS (
  SELECT rtrim(unique_key, ' ') AS unique_key, nullif(complaint_type, '') AS complaint_type,
         nullif(complaint_description, '') AS complaint_description, nullif(owning_department, '') AS owning_department,
         nullif(source, '') AS source, nullif(status, '') AS status, created_date, last_update_date, close_date,
         nullif(city, '') AS city
  FROM request_versions AS s
  WHERE unique_key <> '' AND last_update_date <= (SELECT max(last_update_date) FROM request_current)
    AND NOT EXISTS (FROM held WHERE k = rtrim(s.unique_key, ' ') AND v = s.last_update_date)
), stored AS (
  SELECT * REPLACE (rtrim(unique_key, ' ') AS unique_key) FROM request_current
  UNION ALL
  SELECT * FROM late
  WHERE length(unique_key) <= 12 AND coalesce(length(rtrim(complaint_type, ' ')), 0) <= 15
    AND coalesce(length(rtrim(city, ' ')), 0) <= 50
    AND greatest(length(rtrim(complaint_description, ' ')), length(rtrim(owning_department, ' ')),
                 length(rtrim(source, ' ')), length(rtrim(status, ' ')), 0) <= 255
)
SELECT * FROM stored
QUALIFY unique_key IS NULL OR last_update_date IS NULL
     OR last_update_date = max(last_update_date) OVER (PARTITION BY unique_key)
