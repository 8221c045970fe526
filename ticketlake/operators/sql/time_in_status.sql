-- Stays of tickets in a department and status, and their lengths.
WITH state AS (
  SELECT unique_key, last_update_date AS updated, owning_department, status FROM request_versions
  WHERE unique_key IS NOT NULL AND last_update_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY unique_key, last_update_date
    ORDER BY complaint_type DESC NULLS LAST, complaint_description DESC NULLS LAST, owning_department DESC NULLS LAST,
             source DESC NULLS LAST, status DESC NULLS LAST) = 1
), start AS (
  SELECT * FROM state
  WINDOW w AS (PARTITION BY unique_key ORDER BY updated)
  QUALIFY lag(updated) OVER w IS NULL OR owning_department IS DISTINCT FROM lag(owning_department) OVER w
       OR status IS DISTINCT FROM lag(status) OVER w
), stay AS (
  SELECT *, date_diff('microsecond', updated, lead(updated) OVER (PARTITION BY unique_key ORDER BY updated)) / 3600000000 AS hours FROM start
)
SELECT owning_department AS department, status, count(DISTINCT unique_key) AS tickets, count(hours) AS ended_stays,
       count(*) - count(hours) AS last_stays, avg(hours) AS mean_hours, max(hours) AS longest_hours
FROM stay GROUP BY ALL
