-- Each ticket's stored version(s) newest just before 2019-01-01, from current and history.
WITH s AS (
  SELECT rtrim(unique_key, ' ') AS unique_key, complaint_type, complaint_description, owning_department, source, status,
         created_date, last_update_date, close_date, city FROM request_current
  UNION ALL
  SELECT rtrim(unique_key, ' '), complaint_type, complaint_description, owning_department, source, status,
         created_date, last_update_date, close_date, city FROM request_backlog
), f AS (
  SELECT * FROM s WHERE unique_key IS NOT NULL AND last_update_date < TIMESTAMP '2019-01-01 00:00:00'
)
SELECT f.* FROM f JOIN (SELECT unique_key AS k, max(last_update_date) AS m FROM f GROUP BY 1) g
  ON f.unique_key = g.k AND f.last_update_date = g.m
