-- Every distinct stored version with the time it became and stopped being newest.
WITH s AS (
  SELECT DISTINCT rtrim(unique_key, ' ') AS unique_key, complaint_type, complaint_description, owning_department,
         source, status, created_date, last_update_date, close_date, city, true AS c FROM request_current
  UNION ALL
  SELECT DISTINCT rtrim(unique_key, ' '), complaint_type, complaint_description, owning_department,
         source, status, created_date, last_update_date, close_date, city, false FROM request_backlog
), r AS (
  SELECT unique_key, complaint_type, complaint_description, owning_department, source, status,
         created_date, last_update_date, close_date, city, bool_or(c) AS is_current
  FROM s WHERE unique_key IS NOT NULL AND last_update_date IS NOT NULL GROUP BY ALL
), v AS (
  SELECT unique_key, last_update_date, lead(last_update_date) OVER (PARTITION BY unique_key ORDER BY last_update_date) AS valid_to
  FROM (SELECT DISTINCT unique_key, last_update_date FROM r)
)
SELECT r.unique_key, r.status, r.owning_department, r.close_date, r.last_update_date AS valid_from, v.valid_to, r.is_current
FROM r JOIN v USING (unique_key, last_update_date)
