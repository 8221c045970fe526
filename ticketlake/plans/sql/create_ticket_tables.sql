-- Rows that each ticket table takes, and rows that break a width or a key.
WITH given AS (
  SELECT 'current' AS table_name, NULL AS id, * FROM request_current
  UNION ALL SELECT 'staging', NULL, * FROM request_staging
  UNION ALL SELECT 'settled', rtrim(unique_key, ' '), * FROM request_settled
  UNION ALL SELECT 'history', id::VARCHAR, * EXCLUDE (id, backlog_ts) FROM request_backlog
), checked AS (
  SELECT table_name,
         greatest(length(rtrim(unique_key, ' ')) - 12, length(rtrim(complaint_type, ' ')) - 15, length(rtrim(city, ' ')) - 50,
                  length(rtrim(complaint_description, ' ')) - 255, length(rtrim(owning_department, ' ')) - 255,
                  length(rtrim(source, ' ')) - 255, length(rtrim(status, ' ')) - 255, 0) > 0
         OR (table_name IN ('settled', 'history') AND (id IS NULL OR count(*) OVER (PARTITION BY table_name, id) > 1)) AS broken
  FROM given
)
SELECT table_name, count(*) FILTER (NOT broken) AS row_count, count(*) FILTER (broken) AS rejected_rows
FROM checked GROUP BY table_name
