-- Lifecycle metrics per intake channel. A channel's mean is the sum of its sources' rounded means;
-- tickets without a source add only their mean.
WITH ticket AS (
  SELECT source, close_date IS NULL AS is_active,
         close_date IS NULL AND created_date = last_update_date AS is_untouched,
         trunc(date_diff('microsecond', created_date, close_date) / 86400000000)::HUGEINT AS days
  FROM request_current
), summary AS (
  SELECT source, count(*) AS total,
         count(*) FILTER (is_active) AS active,
         count(*) FILTER (NOT is_active) AS closed,
         count(*) FILTER (is_untouched) AS never_opened,
         (CASE WHEN count(days) = 0 THEN 0
       ELSE sign(sum(days)) * ((200 * abs(sum(days)) + count(days)) // (2 * count(days))) / 100 END)::DECIMAL(12,2) AS mean_days
  FROM ticket GROUP BY source
)
SELECT if(source IN ('Phone', 'Spot311 Interface'), source, 'Other') AS report_source,
       sum(if(source IS NULL, 0, total))::BIGINT AS total_reports,
       sum(if(source IS NULL, 0, active))::BIGINT AS reports_active,
       sum(if(source IS NULL, 0, closed))::BIGINT AS reports_closed,
       sum(if(source IS NULL, 0, never_opened))::BIGINT AS reports_never_opened,
       sum(mean_days)::DECIMAL(22,2) AS average_num_days_open
FROM summary GROUP BY 1 ORDER BY 1 DESC
