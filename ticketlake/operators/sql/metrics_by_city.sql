-- Lifecycle metrics per upper-cased city.
WITH ticket AS (
  SELECT upper(city) AS city, close_date IS NULL AS is_active,
         close_date IS NULL AND created_date = last_update_date AS is_untouched,
         trunc(date_diff('microsecond', created_date, close_date) / 86400000000)::HUGEINT AS days
  FROM request_current
), summary AS (
  SELECT city, count(*) AS total,
         count(*) FILTER (is_active) AS active,
         count(*) FILTER (NOT is_active) AS closed,
         count(*) FILTER (is_untouched) AS never_opened,
         (CASE WHEN count(days) = 0 THEN 0
       ELSE sign(sum(days)) * ((200 * abs(sum(days)) + count(days)) // (2 * count(days))) / 100 END)::DECIMAL(12,2) AS mean_days
  FROM ticket GROUP BY city
)
SELECT city, total AS total_reports, active AS reports_active, closed AS reports_closed,
       never_opened AS reports_never_opened, mean_days AS average_num_days_open
FROM summary WHERE city IS NOT NULL
UNION ALL  -- tickets without a city: their number and mean
SELECT 'NULL', total, 0, 0, 0, mean_days FROM summary WHERE city IS NULL
UNION ALL  -- and a row for each count that is not 0
SELECT 'NULL', NULL, if(part = 1, active, 0), if(part = 2, closed, 0), if(part = 3, never_opened, 0), 0
FROM summary, range(1, 4) AS parts(part)
WHERE city IS NULL AND [active, closed, never_opened][part] > 0
ORDER BY city, total_reports NULLS LAST
