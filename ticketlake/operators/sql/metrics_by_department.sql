-- Lifecycle metrics per department. Tickets without one count in no column but have a mean.
WITH ticket AS (
  SELECT owning_department AS department, close_date IS NULL AS is_active,
         close_date IS NULL AND created_date = last_update_date AS is_untouched,
         trunc(date_diff('microsecond', created_date, close_date) / 86400000000)::HUGEINT AS days
  FROM request_current
), summary AS (
  SELECT department, count(*) AS total,
         count(*) FILTER (is_active) AS active,
         count(*) FILTER (NOT is_active) AS closed,
         count(*) FILTER (is_untouched) AS never_opened,
         (CASE WHEN count(days) = 0 THEN 0
       ELSE sign(sum(days)) * ((200 * abs(sum(days)) + count(days)) // (2 * count(days))) / 100 END)::DECIMAL(12,2) AS mean_days
  FROM ticket GROUP BY department
)
SELECT department, total AS total_reports, active AS reports_active, closed AS reports_closed,
       never_opened AS reports_never_opened, mean_days AS average_num_days_open
FROM summary WHERE department IS NOT NULL
UNION ALL
SELECT NULL, 0, 0, 0, 0, mean_days FROM summary WHERE department IS NULL
UNION ALL  -- an empty row for each kind of ticket among them
SELECT NULL, NULL, 0, 0, 0, 0
FROM summary, range(1, 4) AS parts(part)
WHERE department IS NULL AND [active, closed, never_opened][part] > 0
ORDER BY department NULLS LAST, total_reports NULLS LAST
