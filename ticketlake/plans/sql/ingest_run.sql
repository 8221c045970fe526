-- One daily load: extract above current's mark up to the first run, drop too-wide rows,
-- append to current and keep rows no strictly newer version supersedes (keys trimmed).
WITH e AS (
  SELECT nullif(unique_key, '') AS unique_key, nullif(complaint_type, '') AS complaint_type,
         nullif(complaint_description, '') AS complaint_description, nullif(owning_department, '') AS owning_department,
         nullif(source, '') AS source, nullif(status, '') AS status, created_date, last_update_date, close_date,
         nullif(city, '') AS city FROM request_versions
  WHERE last_update_date >= (SELECT max(last_update_date) FROM request_current) + INTERVAL 1 SECOND
    AND last_update_date < (SELECT run_ts FROM run_schedule ORDER BY run_id LIMIT 1)
), u AS (
  SELECT rtrim(unique_key, ' ') AS unique_key, complaint_type, complaint_description, owning_department, source, status, created_date, last_update_date, close_date, city FROM request_current
  UNION ALL
  SELECT rtrim(unique_key, ' ') AS unique_key, complaint_type, complaint_description, owning_department, source, status, created_date, last_update_date, close_date, city FROM e WHERE NOT (coalesce(length(rtrim(unique_key, ' ')) > 12, false) OR coalesce(length(rtrim(complaint_type, ' ')) > 15, false)
   OR coalesce(length(rtrim(complaint_description, ' ')) > 255, false) OR coalesce(length(rtrim(owning_department, ' ')) > 255, false)
   OR coalesce(length(rtrim(source, ' ')) > 255, false) OR coalesce(length(rtrim(status, ' ')) > 255, false)
   OR coalesce(length(rtrim(city, ' ')) > 50, false))
)
SELECT u.* FROM u WHERE NOT EXISTS (
  SELECT 1 FROM u AS w WHERE w.unique_key = u.unique_key AND w.last_update_date > u.last_update_date)
