-- How many current rows equal some source version.
WITH c AS (
  SELECT rtrim(unique_key, ' ') AS unique_key, complaint_type, complaint_description, owning_department, source, status,
         created_date, last_update_date, close_date, city FROM request_current
), m AS (
  SELECT c.*, EXISTS (
    SELECT 1 FROM request_versions v WHERE v.unique_key IS NOT DISTINCT FROM c.unique_key
      AND v.complaint_type IS NOT DISTINCT FROM c.complaint_type
      AND v.complaint_description IS NOT DISTINCT FROM c.complaint_description
      AND v.owning_department IS NOT DISTINCT FROM c.owning_department
      AND v.source IS NOT DISTINCT FROM c.source AND v.status IS NOT DISTINCT FROM c.status
      AND v.created_date IS NOT DISTINCT FROM c.created_date
      AND v.last_update_date IS NOT DISTINCT FROM c.last_update_date
      AND v.close_date IS NOT DISTINCT FROM c.close_date AND v.city IS NOT DISTINCT FROM c.city) AS ok
  FROM c
)
SELECT count(*) AS current_rows, count(*) FILTER (WHERE ok) AS matched_rows, count(*) FILTER (WHERE NOT ok) AS unmatched_rows,
       (count(DISTINCT unique_key) FILTER (WHERE NOT ok) + max(CASE WHEN NOT ok AND unique_key IS NULL THEN 1 ELSE 0 END))::BIGINT AS unmatched_keys
FROM m
