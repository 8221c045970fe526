-- New staging: current rows in the settling window of the first run date.
WITH lagv AS (
  SELECT CAST(trunc(sum(m * 100)::BIGINT / (count(*) * 100.0)) AS INTEGER) AS lag_days FROM (
    SELECT coalesce(CASE WHEN count(d) > 0 THEN CAST(sign(sum(d)::BIGINT) * ((200 * abs(sum(d)::BIGINT) + count(d)) // (2 * count(d))) * 0.01 AS DECIMAL(12,2)) END, 0) AS m
    FROM (SELECT CAST(created_date AS DATE) AS k, trunc((epoch_us(close_date) - epoch_us(created_date)) / 86400000000.0) AS d FROM request_current) GROUP BY k)
), run1 AS (SELECT * FROM run_schedule ORDER BY run_id LIMIT 1),
bounds AS (
  SELECT coalesce((SELECT max(last_update_date) FROM request_staging),
                  (SELECT min(last_update_date) FROM request_current) + INTERVAL 1 SECOND) AS lo,
         CAST(run1.run_date - (SELECT lag_days FROM lagv) * INTERVAL 1 DAY AS TIMESTAMP) AS hi
  FROM run1
)
SELECT unique_key, complaint_type, complaint_description, owning_department, source, status, created_date, last_update_date, close_date, city FROM request_current, bounds
WHERE last_update_date >= bounds.lo AND last_update_date < bounds.hi
