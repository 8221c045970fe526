-- First load into empty tables: all versions from start date - 1 day up to the first run.
WITH run1 AS (SELECT * FROM run_schedule ORDER BY run_id LIMIT 1), e AS (
  SELECT nullif(unique_key, '') AS unique_key, nullif(complaint_type, '') AS complaint_type,
         nullif(complaint_description, '') AS complaint_description, nullif(owning_department, '') AS owning_department,
         nullif(source, '') AS source, nullif(status, '') AS status, created_date, last_update_date, close_date,
         nullif(city, '') AS city FROM request_versions, run1
  WHERE last_update_date >= CAST(run1.start_date - INTERVAL 1 DAY AS TIMESTAMP) AND last_update_date < run1.run_ts
), u AS (
  SELECT unique_key, complaint_type, complaint_description, owning_department, source, status, created_date, last_update_date, close_date, city FROM e WHERE NOT (coalesce(length(rtrim(unique_key, ' ')) > 12, false) OR coalesce(length(rtrim(complaint_type, ' ')) > 15, false)
   OR coalesce(length(rtrim(complaint_description, ' ')) > 255, false) OR coalesce(length(rtrim(owning_department, ' ')) > 255, false)
   OR coalesce(length(rtrim(source, ' ')) > 255, false) OR coalesce(length(rtrim(status, ' ')) > 255, false)
   OR coalesce(length(rtrim(city, ' ')) > 50, false))
)
SELECT u.* FROM u WHERE NOT EXISTS (
  SELECT 1 FROM u AS w WHERE w.unique_key = u.unique_key AND w.last_update_date > u.last_update_date)
