-- Newest version and number of rows per ticket of the source.
SELECT unique_key, max(last_update_date) AS newest_update_date, count(*) AS version_count
FROM request_versions WHERE unique_key IS NOT NULL GROUP BY 1
