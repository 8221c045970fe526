-- The legacy landing lines of the first run's extract: ten fields joined by '|', NULL as 'None'
-- in the first six, times with six fraction digits only when the fraction is non-zero.
WITH e AS (
  SELECT * FROM request_versions
  WHERE last_update_date >= (SELECT max(last_update_date) FROM request_current) + INTERVAL 1 SECOND
    AND last_update_date < (SELECT run_ts FROM run_schedule ORDER BY run_id LIMIT 1)
), f AS (
  SELECT *,
    strftime(created_date, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(created_date) % 1000000 <> 0
      THEN '.' || lpad(CAST(microsecond(created_date) % 1000000 AS VARCHAR), 6, '0') ELSE '' END AS c7,
    strftime(last_update_date, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(last_update_date) % 1000000 <> 0
      THEN '.' || lpad(CAST(microsecond(last_update_date) % 1000000 AS VARCHAR), 6, '0') ELSE '' END AS c8,
    strftime(close_date, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(close_date) % 1000000 <> 0
      THEN '.' || lpad(CAST(microsecond(close_date) % 1000000 AS VARCHAR), 6, '0') ELSE '' END AS c9
  FROM e
)
SELECT concat_ws('|', coalesce(unique_key, 'None'), coalesce(complaint_type, 'None'),
                 coalesce(complaint_description, 'None'), coalesce(owning_department, 'None'),
                 coalesce(source, 'None'), coalesce(status, 'None'), coalesce(c7, ''), coalesce(c8, ''),
                 coalesce(c9, ''), coalesce(city, '')) AS line
FROM f
