-- Share of tickets still open after each number of days per department, open tickets counted as at risk.
WITH lives AS (
  SELECT owning_department AS department, close_date IS NOT NULL AS closed, created_date,
         coalesce(close_date, (SELECT max(last_update_date) FROM request_current)) AS ended
  FROM request_current
), days AS (
  SELECT department, closed, datediff('microsecond', created_date, ended) // 86400000000 AS days
  FROM lives WHERE ended >= created_date
), closings AS (
  SELECT department, days, count(*) AS closed_reports FROM days WHERE closed GROUP BY ALL
), risks AS (
  SELECT c.department, c.days, count(*) AS at_risk, any_value(closed_reports) AS closed_reports
  FROM closings c JOIN days d ON d.department IS NOT DISTINCT FROM c.department AND d.days >= c.days
  GROUP BY c.department, c.days
)
SELECT department, days, at_risk, closed_reports,
       product(1 - closed_reports / at_risk) OVER (PARTITION BY department ORDER BY days) AS share_still_open
FROM risks
