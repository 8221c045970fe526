-- Oldest and newest version and rows of each ticket table.
SELECT 'request_versions' AS table_name, min(last_update_date) AS oldest_update_date, max(last_update_date) AS newest_update_date, count(*) AS row_count FROM request_versions
UNION ALL SELECT 'request_current', min(last_update_date), max(last_update_date), count(*) FROM request_current
UNION ALL SELECT 'request_backlog', min(last_update_date), max(last_update_date), count(*) FROM request_backlog
UNION ALL SELECT 'request_staging', min(last_update_date), max(last_update_date), count(*) FROM request_staging
UNION ALL SELECT 'request_settled', min(last_update_date), max(last_update_date), count(*) FROM request_settled
