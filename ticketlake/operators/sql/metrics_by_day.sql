-- Lifecycle metrics per creation day.
WITH ticket AS (
  SELECT created_date::DATE AS date, close_date IS NULL AS is_active,
         close_date IS NULL AND created_date = last_update_date AS is_untouched,
         trunc(date_diff('microsecond', created_date, close_date) / 86400000000)::HUGEINT AS days
  FROM request_current
), summary AS (
  SELECT date, count(*) AS total,
         count(*) FILTER (is_active) AS active,
         count(*) FILTER (NOT is_active) AS closed,
         count(*) FILTER (is_untouched) AS never_opened,
         (CASE WHEN count(days) = 0 THEN 0
       ELSE sign(sum(days)) * ((200 * abs(sum(days)) + count(days)) // (2 * count(days))) / 100 END)::DECIMAL(12,2) AS mean_days
  FROM ticket GROUP BY date
)
SELECT date, total AS total_reports, active AS reports_active, closed AS reports_closed,
       never_opened AS reports_never_opened, mean_days AS average_num_days_open
FROM summary ORDER BY date
